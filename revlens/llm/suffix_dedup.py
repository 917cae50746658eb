"""Removing byte passages that occur more than once, by induced suffix sorting.

Suffixes are sorted only where a repeated anchor stands (see ``repeats``); the suffixes before it are induced: a suffix
sorts by its first byte and then as the suffix after it does. Starting from an anchor's suffixes in sorted order, each
with the length of the prefix it shares with its predecessor, stepping left splits them by the byte before and carries
the shared lengths along. A suffix repeats a passage if it shares enough with a neighbour. The pending groups wait in a
priority queue, and large ones wait on disk, so a passage with very many copies does not need to fit in memory.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, row_key, staged
from revlens.llm.repeats import anchored_runs, merged, repeated_anchors, with_spans

PASSAGE_BYTES = 400
ANCHOR_BYTES = 64
# Suffixes of one group kept in memory.
IN_MEMORY = 50_000
# Rows a task hands on together, and contexts it remembers having sent.
ROWS_AT_ONCE = 10_000
CONTEXTS_KNOWN = 500_000

BYTE_HASHES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)


def byte_symbols(text: str | None) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer((text or "").encode("utf-8"), np.uint8)]


class Suffixes:
    """A list of suffix tuples that moves to a temporary file as it grows."""

    def __init__(self):
        self.recent, self.file, self.size = [], None, 0

    def append(self, suffix: tuple) -> None:
        self.recent.append(suffix)
        self.size += 1
        if len(self.recent) >= IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            pickle.dump(self.recent, self.file)
            self.recent = []

    def __iter__(self) -> Iterator[tuple]:
        if self.file:
            at, end = 0, self.file.seek(0, 2)
            while at < end:
                self.file.seek(at)
                part = pickle.load(self.file)
                at = self.file.tell()
                yield from part
        yield from self.recent


def shared_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def repeated_spans(suffixes: Iterable[tuple[int, int, int, bytes, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(key, start, end) of the bytes in passages of ``length`` that more than one suffix's surroundings hold.

    ``suffixes`` are (key, position, nearest, before, text) of one anchor, sorted by text: ``before`` are the bytes before
    the position read backwards, and passages start ``nearest`` to ``len(before)`` bytes before it.
    """
    group, last = Suffixes(), b""
    for key, at, nearest, before, text in suffixes:
        group.append((key, at, nearest, before, shared_prefix(last, text) if group.size else 0))
        last = text
    order = count()
    queue = [(0, next(order), group)] if group.size > 1 else []
    while queue:
        depth, _, group = heappop(queue)
        low = high = None
        for s in group:
            low, high = (s[3], s[3]) if low is None else (min(low, s[3]), max(high, s[3]))
        reach = shared_prefix(low, high)
        children: dict[int, list] = {}
        waiting = None
        for s in group:
            if waiting:
                yield from _span(waiting, max(waiting[4], s[4]), depth, reach, length)
            waiting = s
            for child in children.values():
                child[1] = min(child[1], s[4])
            if len(s[3]) > reach:
                child = children.setdefault(s[3][reach], [Suffixes(), 0, 0])
                child[0].append((*s[:4], child[1]))
                child[2] = max(child[2], child[1])
                child[1] = length
        yield from _span(waiting, waiting[4], depth, reach, length)
        for members, _, most in children.values():
            if members.size > 1 and most:
                heappush(queue, (reach + 1, next(order), members))


def _span(suffix: tuple, shared: int, depth: int, reach: int, length: int) -> Iterator[tuple[int, int, int]]:
    """The bytes of those passages that start ``depth`` to ``reach`` bytes before a suffix sharing ``shared`` bytes."""
    key, at, nearest, before, _ = suffix
    near, far = max(depth, nearest, length - shared), min(reach, len(before))
    if near <= far:
        yield key, at - far, at - near + length


def repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """(key, start, end): bytes of ``docs`` (key, text) in passages of ``length`` bytes that also start elsewhere.

    Copies of a text give an anchor the same surroundings, its context. A task sends each context on for sorting once,
    and every place of it only by number; places that share a context are repeated as a whole.
    """
    hits = staged(repeated_anchors(docs, byte_symbols, length, ANCHOR_BYTES))
    columns = ["anchor", "context", "key", "at", "nearest", "farthest", "before", "text"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent, rows = set(), []
        for b in batches:
            for key, text, wanted in zip(b["key"], b["text"], b["anchors"]):
                raw = text.encode("utf-8")
                hashes, at, first, last = anchored_runs(byte_symbols(text), length, ANCHOR_BYTES)
                for k in np.flatnonzero(np.isin(hashes, wanted)):
                    m, lo, hi = int(at[k]), int(first[k]), int(last[k])
                    context = xxhash.xxh64_intdigest(raw[lo:hi + length], m - hi) - 2**63
                    new = context not in sent
                    rows.append((int(hashes[k]), context, key, m, m - hi, m - lo, *((raw[lo:m][::-1], raw[m:hi + length]) if new else (None, None))))
                    sent.add(context)
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                if len(sent) >= CONTEXTS_KNOWN:
                    sent.clear()
        yield pd.DataFrame(rows, columns=columns)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in b.itertuples(index=False, name=None))
        found = []
        for anchor, group in groupby(rows, key=lambda r: r[0]):
            for context, start, end in repeated_spans(((r[1], 0, *r[2:]) for r in group), length):
                found.append((anchor, context, start, end))
                if len(found) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(found, columns=["anchor", "context", "start", "end"])
                    found = []
        yield pd.DataFrame(found, columns=["anchor", "context", "start", "end"])

    places = staged(docs.join(hits, F.col("key") == F.col("hit")).select("key", "text", "anchors").mapInPandas(
        cut, "anchor bigint, context bigint, key bigint, at bigint, nearest bigint, farthest bigint, before binary, text binary"))
    copied = staged(places.groupBy("anchor", "context", "nearest", "farthest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "anchor", "context", (-F.col("farthest")).alias("start"), (length - F.col("nearest")).alias("end")))
    similar = places.where("text is not null").select("anchor", "context", "nearest", "before", "text").repartition(
        "anchor").sortWithinPartitions("anchor", "text").mapInPandas(sort, "anchor bigint, context bigint, start bigint, end bigint")
    spans = staged(copied.unionByName(similar.join(copied, ["anchor", "context"], "left_anti")))
    return places.select("anchor", "context", "key", "at").join(spans, ["anchor", "context"]).select(
        "key", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of ``docs`` (doc_id, text): ``kept`` are the bytes outside repeated
    passages. Null text is empty. Rows equal in id and text are copies of each other and lose their passages."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", row_key())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, spans in zip(b["text"], b["spans"]):
                raw = text.encode("utf-8")
                cuts = [] if spans is None else merged(np.array(spans.tolist(), np.int64)).tolist()
                edges = [0, *[x for cut in cuts for x in cut], len(raw)]
                kept = b"".join(raw[i:j] for i, j in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), len(cuts), kept))
            yield pd.concat([b[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    return with_spans(keyed, repeated_passages(keyed, length)).select("doc_id", "text", "spans").mapInPandas(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def suffix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its bytes, those removed, the removed runs and a digest of what is left."""
    return without_repeats(documents(spark, root, "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
