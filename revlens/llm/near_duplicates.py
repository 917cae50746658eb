"""Near-duplicate documents by SimHash, compared with bit-sliced counters.

Texts within ``RADIUS`` differing fingerprint bits are linked, and linked texts form groups. A fingerprint has eight
bytes; two that differ in two bits agree in at least six of them, so distinct fingerprints are bucketed by every choice
of six bytes. A bucket's members can then only differ in the two others, which bounds it at 65,536 fingerprints however
many copies a text has. Inside a bucket all distances are updated at once on vertical bit planes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, packed, row_key, staged
from revlens.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text`` with A-Z lower-cased, as a signed 64-bit number; no words give 0."""
    w = (text or "").encode("utf-8").lower().split()
    if not w:
        return 0
    runs = [b" ".join(x) for x in zip(*[w[k:] for k in range(shingle)])] if len(w) >= shingle else [b" ".join(w)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in runs), np.uint64, len(runs))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs)).view(np.int64)[0])


def near_groups(fingerprints: Sequence[int], radius: int = RADIUS) -> list[int]:
    """For each of the distinct ``fingerprints`` the position of the first member of its group, where links of at most
    ``radius`` differing bits connect.

    Plane ``b`` holds bit ``b`` of all fingerprints, one per bit of a Python integer. For one fingerprint, the planes
    are added into vertical counters by carry-save steps; a counter that overflows has passed the radius, and the
    comparison is abandoned once all have. Members found are taken out of later comparisons.
    """
    n = len(fingerprints)
    values = np.array(fingerprints, np.int64).view(np.uint64)
    differ = int(np.bitwise_or.reduce(values ^ values[0]))
    planes = {b: int.from_bytes(np.packbits((values >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").tobytes(), "little")
              for b in range(64) if differ >> b & 1}
    width, every = (radius + 1).bit_length(), (1 << n) - 1
    start = (1 << width) - 1 - radius
    first, left = list(range(n)), every
    for seed in range(n):
        if not left >> seed & 1:
            continue
        left ^= 1 << seed
        queue = [seed]
        while queue and left:
            value = int(values[at := queue.pop()])
            first[at] = seed
            counters, far = [every if start >> k & 1 else 0 for k in range(width)], every ^ left
            for b, plane in planes.items():
                carry = plane ^ every if value >> b & 1 else plane
                for k in range(width):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                far |= carry
                if far == every:
                    break
            near = every ^ far
            left ^= near
            while near:
                low = near & -near
                queue.append(low.bit_length() - 1)
                near ^= low
        for at in queue:
            first[at] = seed
    return first


def near_components(texts: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) from (doc_id, fingerprint): the smallest doc_id reachable over links. Rows
    without an id have no component. ``radius`` may be at most 2, which the buckets are made for."""
    if radius > 2:
        raise ValueError("buckets by six of eight bytes find links of at most 2 bits")
    distinct = staged(texts.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    masks = [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(8), 6)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for t, m in enumerate(signed)])
    buckets = (distinct.select("fingerprint", "id", F.explode(keys).alias("key")).groupBy("key")
               .agg(F.collect_list("fingerprint").alias("fingerprints"), F.collect_list("id").alias("ids"))
               .where(F.size("ids") > 1))

    @F.pandas_udf("array<bigint>")
    def linked(fingerprints: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([i[np.array(near_groups(f, radius))] for f, i in zip(fingerprints, ids)])

    links = (buckets.select("ids", linked("fingerprints", "ids").alias("to"))
             .select(F.explode(F.arrays_zip("ids", "to")).alias("x")).select(F.col("x.ids").alias("src"), F.col("x.to").alias("dst"))
             .where("src <> dst").distinct())
    components = connected_components(distinct.select("id"), staged(links))
    labels = staged(distinct.join(components, "id").select(F.col("fingerprint").alias("of"), F.col("component").alias("component_id")))
    return texts.join(labels, F.col("fingerprint") == F.col("of"), "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row; a null text has no words."""
    simhash = F.pandas_udf(lambda texts: texts.map(fingerprint), "bigint")
    return staged(docs.select("doc_id", simhash(F.coalesce("text", F.lit(""))).alias("fingerprint")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest doc_id of its group."""
    found = near_components(fingerprinted(documents(spark, root, "doc_id", "text")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id, rows without an id last. Of
    rows that repeat its id and text, the one whose other columns come first stays. Null and empty texts are one group."""
    simhash = F.pandas_udf(lambda texts: texts.map(fingerprint), "bigint")
    rows = staged(docs.select("doc_id", row_key().alias("key"), simhash(F.coalesce("text", F.lit(""))).alias("fingerprint")))
    # Texts are linked by fingerprint, so it stands for the id here.
    groups = near_components(rows.select(F.col("fingerprint").alias("doc_id"), "fingerprint").distinct()).select(
        F.col("fingerprint").alias("of"), "component_id")
    chosen = rows.join(groups, F.col("fingerprint") == F.col("of")).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("chosen"))
    kept = packed(docs).select("row", row_key().alias("key"), F.struct(*[F.col("row")[c].cast("string") for c in docs.columns if c != "text"]).alias("order"))
    kept = kept.join(staged(chosen), F.col("key") == F.col("chosen"), "left_semi").groupBy("key").agg(F.min_by("row", "order").alias("row"))
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
