"""Removing word passages that an earlier document already holds.

Every passage of ``PASSAGE_WORDS`` words that occurs again is found by sorting, group by group. Only passages near an
anchor that repeats (see ``repeats``) can be equal; they are grouped by that anchor. Where an anchor has too many for
memory, they are grouped by a hash of the whole passage. Of equal passages, the one with the smallest doc_id keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, row_key, staged
from revlens.llm.repeats import anchored_runs, merged, repeated_anchors, with_spans

PASSAGE_WORDS = 13
ANCHOR_WORDS = 8
# Stretches of text in one subtree; beyond that, prefixes are lengthened.
GROUP_ROWS = 20_000
# Rows a task hands on together, and contexts it remembers having sent.
ROWS_AT_ONCE = 10_000
CONTEXTS_KNOWN = 500_000
NO_ID = 2**63 - 1


def word_symbols(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def unknown(group: Iterator[tuple], known: set[tuple]) -> Iterator[tuple]:
    """The stretches of ``group`` (prefix, doc_id, anchor, context, start, words), which come in order of doc_id, without
    those of a context met before: its later places lose everything whatever the trees find."""
    for _, *stretch in group:
        place = tuple(stretch[1:4])
        if place not in known:
            if len(known) >= CONTEXTS_KNOWN:
                known.clear()
            known.add(place)
            yield tuple(stretch)


def deep_nodes(stretches: list[tuple], smallest: dict[bytes, int], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, context, start, end, least) of passages below a deep node whose smallest doc_id, ``least``, is smaller.

    ``stretches`` are (doc_id, anchor, context, start, words) of one group. ``smallest`` keeps the smallest doc_id of each
    node for the group's further stretches, which follow in order of doc_id.
    """
    suffixes = []
    for doc_id, anchor, context, start, text in stretches:
        words = text.split(b" ")
        suffixes += [(b" ".join(words[k:k + length]), doc_id, anchor, context, start + k) for k in range(len(words) - length + 1)]
    suffixes.sort()
    for node, members in groupby(suffixes, key=lambda s: s[0]):
        for _, doc_id, anchor, context, start in members:
            if (least := smallest.setdefault(node, doc_id)) < doc_id:
                yield anchor, context, start, start + length, least


def earlier_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(key, start, end): words of ``docs`` (key, doc_id, text) in passages that a smaller doc_id also holds.

    Copies of a text give the same stretch of words, its context. A task sends a context on to the trees only with ever
    smaller doc_ids, and every place of it by number. The place with the smallest doc_id loses what the trees find, all later ones everything.
    """
    hits = staged(repeated_anchors(docs, word_symbols, length, ANCHOR_WORDS))
    large = hits.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > GROUP_ROWS).select(F.col("anchor").alias("large"))
    columns = ["anchor", "context", "doc_id", "key", "start", "size", "words"]
    found_columns = ["anchor", "context", "start", "end", "least"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent, rows = {}, []
        for b in batches:
            for key, doc_id, text, wanted in zip(b["key"], b["doc_id"], b["text"], b["anchors"]):
                words = text.encode("utf-8").split()
                hashes, _, first, last = anchored_runs(word_symbols(text), length, ANCHOR_WORDS)
                for k in np.flatnonzero(np.isin(hashes, wanted)):
                    stretch = b" ".join(words[first[k]:last[k] + length])
                    context = xxhash.xxh64_intdigest(stretch) - 2**63
                    new = doc_id < sent.get(context, NO_ID + 1)
                    rows.append((int(hashes[k]), context, doc_id, key, int(first[k]), int(last[k] - first[k]) + length, stretch if new else None))
                    if new:
                        sent[context] = doc_id
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                if len(sent) >= CONTEXTS_KNOWN:
                    sent.clear()
        yield pd.DataFrame(rows, columns=columns)

    def lengthen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for anchor, context, doc_id, text in b.itertuples(index=False, name=None):
                words = text.split(b" ")
                for k in range(len(words) - length + 1):
                    passage = b" ".join(words[k:k + length])
                    rows.append((xxhash.xxh64_intdigest(passage) - 2**63, doc_id, anchor, context, k, passage))
            yield pd.DataFrame(rows, columns=["prefix", "doc_id", "anchor", "context", "start", "words"])

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in b.itertuples(index=False, name=None))
        found = []
        for _, group in groupby(rows, key=lambda r: r[0]):
            smallest: dict[bytes, int] = {}
            known: set[tuple] = set()
            while part := list(islice(unknown(group, known), GROUP_ROWS)):
                for node in deep_nodes(part, smallest, length):
                    found.append(node)
                    if len(found) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(found, columns=found_columns)
                        found = []
        yield pd.DataFrame(found, columns=found_columns)

    places = staged(docs.join(hits, F.col("key") == F.col("hit")).select("key", "doc_id", "text", "anchors").mapInPandas(
        cut, "anchor bigint, context bigint, doc_id bigint, key bigint, start bigint, size bigint, words binary"))
    copied = staged(places.groupBy("anchor", "context").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("anchor", "context", "first"))
    sent, large = places.where("words is not null"), staged(large)
    short = sent.join(large, F.col("anchor") == F.col("large"), "left_anti").select(
        F.col("anchor").alias("prefix"), "doc_id", "anchor", "context", F.lit(0).cast("bigint").alias("start"), "words")
    longer = sent.join(large, F.col("anchor") == F.col("large"), "left_semi").select("anchor", "context", "doc_id", "words").mapInPandas(
        lengthen, "prefix bigint, doc_id bigint, anchor bigint, context bigint, start bigint, words binary")
    nodes = short.unionByName(longer).repartition("prefix").sortWithinPartitions("prefix", "doc_id").mapInPandas(
        grow, "anchor bigint, context bigint, start bigint, end bigint, least bigint")
    nodes = staged(nodes.withColumnRenamed("start", "from"))
    marked = places.select("anchor", "context", "doc_id", "key", "start", "size").join(copied, ["anchor", "context"], "left")
    later = marked.where("doc_id > first").select("key", "start", (F.col("start") + F.col("size")).alias("end"))
    first = marked.where("first is null or doc_id = first").join(nodes, ["anchor", "context"]).where("doc_id > least").select(
        "key", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("end")).alias("end"))
    return later.unionByName(first)


def without_earlier_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of ``docs`` (doc_id, text): ``kept`` are the words outside passages of smaller
    ids, joined by spaces. Null text has no words; rows without an id come last."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", row_key())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, spans in zip(b["text"], b["spans"]):
                words = text.encode("utf-8").split()
                cuts = [] if spans is None else merged(np.array(spans.tolist(), np.int64)).tolist()
                edges = [0, *[x for cut in cuts for x in cut], len(words)]
                kept = [w for i, j in zip(edges[::2], edges[1::2]) for w in words[i:j]]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])], axis=1)

    numbered = keyed.select("key", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return with_spans(keyed, earlier_passages(numbered, length)).select("doc_id", "text", "spans").mapInPandas(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its words, those removed, and a digest of what is left."""
    return without_earlier_passages(documents(spark, root, "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
