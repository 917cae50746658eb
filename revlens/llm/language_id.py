"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts up to ``ORDER`` long, learned from a bounded sample of labelled documents. A
byte is predicted in its longest context seen; if it never followed there, an escape probability leads to the next
shorter one, and from the empty one to all 256 bytes alike. As the statistics are frozen, every language's code length of
each string of bytes in the tree is worked out once, and a text's exact code length is a sum of table entries. The
shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import documents

ORDER = 3
# The trees learn from at most so many documents of each language, those with the smallest hash of their id.
SAMPLE_DOCUMENTS = 400
# Bytes of a text that are looked up at a time.
BLOCK = 1 << 18
UNKNOWN = "und"


def training_sample(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(lang, text) of at most ``per_language`` rows of ``docs`` (doc_id, text, lang) for each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    known = docs.where("text is not null and lang is not null").select("lang", "doc_id", "text", F.row_number().over(order).alias("place"))
    return known.where(F.col("place") <= F.lit(per_language)).select("lang", "text")


def grams(text: str) -> Iterator[np.ndarray]:
    """Each byte of ``text``, A-Z lower-cased, and of the space after it, with the ``ORDER`` bytes before it, the last one lowest."""
    data = np.frombuffer(b" " * ORDER + text.encode("utf-8").lower() + b" ", np.uint8)
    for start in range(ORDER, len(data), BLOCK):
        part = data[start - ORDER:start + BLOCK].astype(np.uint32)
        size = len(part) - ORDER
        codes = np.zeros(size, np.uint32)
        for k in range(ORDER + 1):
            codes = codes << 8 | part[k:k + size]
        yield codes


def counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different grams of ``texts`` in order, and how often each occurs."""
    codes = [np.unique(part, return_counts=True) for text in texts for part in grams(text)]
    return summed(np.concatenate([c for c, _ in codes]), np.concatenate([n for _, n in codes]))


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kinds, at = np.unique(codes, return_inverse=True)
    return kinds, np.bincount(at, counts, len(kinds))


def find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``codes`` stand in the sorted ``known``, and whether they do."""
    if not len(known):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


class LanguageModel:
    """Code lengths in all ``languages``, one column each. For each length of context there are those of every byte seen in a
    context by any language, and what an escape from each context costs (escape method C)."""

    def __init__(self, sample: pd.DataFrame):
        texts = {str(lang): group.tolist() for lang, group in sample.groupby("lang")["text"]}
        self.languages = list(texts)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        longest = [counted(group) for group in texts.values()]
        for order in range(ORDER + 1 if texts else 0):
            seen = [summed(codes & np.uint32(256 ** (order + 1) - 1), n) for codes, n in longest]
            codes = np.unique(np.concatenate([c for c, _ in seen]))
            contexts, of = np.unique(codes >> 8, return_inverse=True)
            bits, escapes = self.code_lengths(codes, order - 1), np.zeros((len(contexts), len(texts)))
            for k, (own, n) in enumerate(seen):
                at = np.searchsorted(codes, own)
                total, kinds = np.bincount(of[at], n, len(contexts)), np.bincount(of[at], minlength=len(contexts))
                known = total > 0
                escapes[known, k] = np.log2((total + kinds)[known] / kinds[known])
                bits[:, k] += escapes[of, k]
                bits[at, k] = np.log2((total + kinds)[of[at]] / n)
            self.levels.append((codes, bits, contexts, escapes))

    def code_lengths(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that each language spends on the last byte of each of ``codes`` after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0)
        codes = codes & np.uint32(256 ** (order + 1) - 1)
        known, bits, contexts, escapes = self.levels[order]
        at, hit = find(known, codes)
        if hit.all():
            return bits[at]
        out, new = np.empty((len(codes), len(self.languages))), codes[~hit]
        out[hit] = bits[at[hit]]
        context, seen = find(contexts, new >> 8)
        out[~hit] = self.code_lengths(new, order - 1) + np.where(seen[:, None], escapes[context], 0)
        return out

    def text_bits(self, text: str) -> np.ndarray:
        """The length of ``text`` in each language's code."""
        return sum(self.code_lengths(part).sum(axis=0) for part in grams(text))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, and its share of probability among all languages."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.text_bits(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held, lang_pred, score) from (doc_id, held, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [shared.value.predict(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "held_out": b["held_out"], "lang_pred": [x for x, _ in found],
                                "score": [x for _, x in found]})

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        run, "doc_id bigint, held_out boolean, lang_pred string, score double")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its predicted language. A third of the documents, by a checksum of the id, is held out of learning.
    Texts that are null or have no letter get ``und``."""
    docs = documents(spark, root, "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1)
    model = LanguageModel(training_sample(docs.where("not held_out")).toPandas())
    return predicted(docs, model)
