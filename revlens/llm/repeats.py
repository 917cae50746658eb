"""Where repeated passages can lie: a lossless first cut for exact deduplication of long passages.

A text is a sequence of symbols (bytes or words), a window is ``length`` of them. Every window picks as its anchor the run
of ``gram`` symbols inside it with the smallest hash, leftmost on ties. The choice depends on the window's content alone,
so equal windows have equal anchors at equal distance: a window whose anchor occurs only once in all texts is unique.
Neighbouring windows mostly share their anchor, so few anchors need counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import staged

ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Hash of each run of ``gram`` symbols (a power of two), put together from halves."""
    h, size = symbols, 1
    while size < gram and len(h) > size:
        h = h[:-size] * ODD_A + h[size:] * ODD_B
        h ^= h >> np.uint64(29)
        size *= 2
    return h * ODD_B


def anchored_runs(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, anchor, first, last): each anchor's hash and position and the starts of the windows that pick it."""
    if len(symbols) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = gram_hashes(symbols, gram)
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    size, width = 1, length - gram + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    last = np.concatenate((first[1:], [len(at)])) - 1
    return hashes[at[first]].view(np.int64), at[first], first, last


def repeated_anchors(docs: DataFrame, symbols: Callable[[str], np.ndarray], length: int, gram: int) -> DataFrame:
    """(hit, anchors): per key of ``docs`` (key, text) the hashes of its anchors that occur more than once anywhere."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "anchors": [anchored_runs(symbols(t), length, gram)[0] for t in b["text"]]})

    found = staged(docs.select("key", "text").mapInPandas(run, "key bigint, anchors array<bigint>"))
    each = found.select("key", F.explode("anchors").alias("anchor"))
    repeated = staged(each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    return each.join(repeated, "anchor", "left_semi").groupBy(F.col("key").alias("hit")).agg(F.collect_set("anchor").alias("anchors"))


def merged(spans: np.ndarray) -> np.ndarray:
    """``spans`` (start, end) sorted, with those that touch or overlap joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.stack((spans[new, 0], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(spans) - 1]))]), axis=1)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (key, ...) with ``spans``: all (start, end) found for the key, or null."""
    by_key = spans.groupBy(F.col("key").alias("hit")).agg(F.collect_set(F.array("start", "end")).alias("spans"))
    return docs.join(staged(by_key), F.col("key") == F.col("hit"), "left").drop("hit")
