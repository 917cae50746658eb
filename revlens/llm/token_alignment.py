"""Aligning the tokens of two tokenizers, to carry labels, scores or embeddings from one vocabulary to the other.

Both token sequences of a text cover the same bytes. Where tokens of both end at the same byte, the text is cut into groups,
and the tokens of a group are linked. The common ends are found by a galloping intersection: the next ends of the shorter list
are searched in the longer one from the last place on, by doubling steps and then by halving them. How many documents link a
pair of tokens tells which token of the other vocabulary is its usual counterpart.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm.common import documents, staged
from revlens.llm.token_counts import REMEMBERED_LENGTH, REMEMBERED_WORDS, WORD_START, vocabulary_path

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Token pairs whose counts every task holds, some 20 bytes each; counts of all rarer pairs are joined.
FREQUENT_PAIRS = 300_000
# Groups that link more tokens are counted by distinct tokens instead of being written out.
LINKS_WRITTEN_OUT = 4096
# Ends that the galloping search looks up together.
SEARCHED_AT_ONCE = 256
# A word that has the same tokens wherever it stands between others.
PLAIN_WORD = re.compile(" [!-~À-ɏ]+")


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the ascending lists ``a`` and ``b`` of the values that both hold."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    places, at = np.zeros(len(short), np.int64), 0
    for k in range(0, len(short), SEARCHED_AT_ONCE):
        values = short[k:k + SEARCHED_AT_ONCE]
        step = len(values)
        while at + step < len(long) and long[at + step] < values[-1]:
            step += step
        places[k:k + len(values)] = at + np.searchsorted(long[at:at + step + 1], values)
        at = places[k + len(values) - 1]
    hit = np.flatnonzero(np.append(long, -1)[places] == short)
    return (hit, places[hit]) if short is a else (places[hit], hit)


def linked_pairs(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked pairs, as ``a``'s id * 2^32 + ``b``'s, and how often each is linked. ``in_a`` and ``in_b`` are the
    numbers of tokens of each group."""
    start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    small = in_a * in_b <= LINKS_WRITTEN_OUT
    links = (in_a * in_b)[small]
    k = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    width = np.repeat(in_b[small], links)
    pairs = [(a[np.repeat(start_a[small], links) + k // width] << 32) + b[np.repeat(start_b[small], links) + k % width]]
    times = [np.ones(len(k), np.int64)]
    for g in np.flatnonzero(~small):
        (x, n), (y, m) = (np.unique(t[s:s + c], return_counts=True) for t, s, c in ((a, start_a[g], in_a[g]), (b, start_b[g], in_b[g])))
        pairs.append(((x[:, None] << 32) + y).ravel())
        times.append((n[:, None] * m).ravel())
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(times), len(distinct)).astype(np.int64)


def described(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> bytes:
    """All groups as text: ids joined by commas, ``|`` between the two sides, ``;`` between groups."""
    group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a
    ids[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b
    marks[np.cumsum(in_a) + np.cumsum(in_b) - in_b - 1] = ord("|")
    marks[np.cumsum(in_a) + np.cumsum(in_b) - 1] = ord(";")
    text = decimals(int(ids.max()).bit_length())[ids]
    text[:, -1] = marks
    return text.tobytes().replace(b"\0", b"")[:-1]


@cache
def decimals(bits: int) -> np.ndarray:
    """The digits of all numbers of so many bits, a row for each, with a free last column."""
    width = len(str(1 << bits))
    return np.arange(1 << bits).astype(f"S{width + 1}").view(np.uint8).reshape(-1, width + 1)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens. ``first`` is the JSON text of a byte-level vocabulary,
    ``second`` the content of a SentencePiece model."""

    def __init__(self, first: str, second: bytes):
        self.first, self.second = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        # Strings of special tokens inside texts are ordinary text.
        self.first.encode_special_tokens = True
        # The byte-level alphabet: visible Latin-1 characters stand for their own byte, characters from U+0100 on for the rest.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [x for x in range(256) if x not in visible]
        byte = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(hidden)}
        special = {t["id"]: t["content"].encode("utf-8") for t in json.loads(first)["added_tokens"]}
        entries = {i: t for t, i in self.first.get_vocab(True).items()}
        self.first_bytes = [special[i] if i in special else bytes(byte[c] for c in entries[i]) for i in range(len(entries))]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, x)), np.int64) for x in (self.first_bytes, self.second_bytes)]
        # Words can be encoded one by one if no piece reaches from one into the next.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        # The ids of each remembered word as bytes, for both vocabularies.
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}

    def encoded(self, spaced: str) -> list[np.ndarray] | None:
        """Both token sequences of a text that starts with a space, or None where a tokenizer does not give its bytes back."""
        a, b, raw = self.first.encode(spaced, add_special_tokens=False).ids, self.second.encode(spaced[1:]), spaced.encode("utf-8")
        same = b"".join([self.first_bytes[x] for x in a]) == raw == b"".join([self.second_bytes[x] for x in b])
        return [np.array(x, np.uint32) for x in (a, b)] if same else None

    def learn(self, words: list[str]) -> bool:
        """Remember the tokens of ``words``, which are encoded as one text; False where their bytes do not come back."""
        both = self.encoded("".join(words)) if words else None
        if both is not None:
            ends = np.cumsum([len(w.encode("utf-8")) for w in words])
            for known, size, ids in zip(self.known, self.sizes, both):
                cuts, raw = [0, *(4 * np.searchsorted(np.cumsum(size[ids]), ends) + 4).tolist()], ids.tobytes()
                known.update(zip(words, map(raw.__getitem__, map(slice, cuts, cuts[1:]))))
        return both is not None or not words

    def word_by_word(self, spaced: str) -> list[np.ndarray] | None:
        """As ``encoded``, with the tokens of short words remembered."""
        if len(self.known[0]) >= REMEMBERED_WORDS:
            self.known = {}, {}
        words = WORD_START.split(spaced)
        new = set(words).difference(self.known[0])
        plain = [w for w in new if PLAIN_WORD.fullmatch(w)]
        if not (self.learn(plain) and all(self.learn([w]) for w in new.difference(plain))):
            return self.encoded(spaced)
        both = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for known in self.known]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                for known in self.known:
                    del known[word]
        return both

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both token sequences of ``text`` and the numbers of tokens of each group; all are empty where a tokenizer does not
        give the text's own bytes back."""
        both = (self.word_by_word if self.by_word else self.encoded)(" " + text) if text else None
        if both is None:
            return (np.zeros(0, np.int64),) * 4
        a, b = (x.astype(np.int64) for x in both)
        ends = common_ends(*(np.cumsum(size[x]) for size, x in zip(self.sizes, (a, b))))
        return a, b, *(np.diff(e, prepend=-1) for e in ends)


@lru_cache(maxsize=2)
def aligner(first: str, second: bytes) -> Aligner:
    """One aligner for each Python worker, whatever the number of tasks it runs."""
    return Aligner(first, second)


SUMMARY = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
LINKS = "pairs array<bigint>, times array<bigint>"


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per row of ``docs`` with its token and group counts and its distinct linked ``pairs``, each linked so many
    ``times``. Null and empty texts have no tokens, nor has a text that one of the tokenizers changes."""
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(*files.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                a, b, in_a, in_b = both.tokens(text or "")
                if len(a):
                    pairs, times = linked_pairs(a, b, in_a, in_b)
                    rows.append((doc_id, len(a), len(b), len(in_a), times.sum(), hashlib.sha256(described(a, b, in_a, in_b)).hexdigest(), pairs, times))
                else:
                    rows.append((doc_id, 0, 0, 0, 0, "", a, a))
            yield pd.DataFrame(rows, columns=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.select("doc_id", "text").mapInPandas(run, f"{SUMMARY}, {LINKS}")


def pair_counts(found: DataFrame) -> DataFrame:
    """(pair, docs, best): in how many documents each pair is linked, and whether no other pair of the same first token is
    linked in more. A token's pairs are at most as many as the other vocabulary has tokens."""
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    of_token = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(of_token))


def with_counterparts(found: DataFrame) -> DataFrame:
    """``found`` with n_best, the links that join a token to its most usual counterpart, and count_sum, the sum of the
    document counts of all links."""
    counts = staged(pair_counts(found))
    frequent = counts.orderBy(F.col("docs").desc(), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    # The last entry is no pair, so that every search ends at an entry.
    shared = found.sparkSession.sparkContext.broadcast((
        np.append(frequent["pair"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(frequent["docs"].to_numpy(np.int64), 0),
        np.append(frequent["best"].to_numpy(bool), False)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, docs, best = shared.value
        for batch in batches:
            rows = []
            for pairs, times in zip(batch["pairs"], batch["times"]):
                at = np.searchsorted(known, pairs)
                hit = known[at] == pairs
                at, often = at[hit], times[hit]
                rows.append(((often * best[at]).sum(), (often * docs[at]).sum(), pairs[~hit], times[~hit]))
            yield pd.concat([batch.drop(columns=["pairs", "times"]).reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_best", "count_sum", "pairs", "times"])], axis=1)

    part = staged(found.mapInPandas(run, f"{SUMMARY}, n_best bigint, count_sum bigint, {LINKS}").withColumn("key", F.monotonically_increasing_id()))
    rest = part.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("key", "x.pairs", "x.times")
    rare = rest.join(counts, F.col("pairs") == F.col("pair")).groupBy(F.col("key").alias("of")).agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("rare_best"), F.sum(F.col("times") * F.col("docs")).alias("rare_sum"))
    return part.join(rare, F.col("key") == F.col("of"), "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))
    }).select(*[c for c in found.columns if c not in ("pairs", "times")], "n_best", "count_sum")


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its tokens under both vocabularies, the groups they form, and how usual its links are."""
    found = staged(aligned(documents(spark, root, "doc_id", "text"), vocabulary_path(FIRST), vocabulary_path(SECOND)))
    return with_counterparts(found).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
