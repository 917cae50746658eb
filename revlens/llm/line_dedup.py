"""Removing boilerplate lines: lines that many different sites publish.

How widely a line is spread is estimated with one HyperLogLog sketch of its sites per line, merged by aggregation.
Lines whose estimate is near the threshold get an exact distinct count. Of a boilerplate line only the first
occurrence (smallest doc_id) stays, so text copied across sites survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, packed, row_key, staged, with_text

MIN_SITES = 6
SKETCH_LOG_K = 10
# Estimates within this factor of the threshold are counted exactly; it is over ten standard errors.
NEAR = 1.5

# Blank lines part paragraphs; every other line holds a word and can be boilerplate, however short it is.
WORD = "[^\\x20\\x09-\\x0D]"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first) of each line published by at least ``min_sites`` sites, from (line, site, place)."""
    site = F.coalesce(F.xxhash64("site"), F.lit(0))
    sketched = staged(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, SKETCH_LOG_K)).alias("sites"), F.min("place").alias("first"))
        .where(F.col("sites") >= min_sites / NEAR))
    near = sketched.where(F.col("sites") <= min_sites * NEAR)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", site.alias("site")).distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites))
    return (near.join(exact, "line", "left_semi").unionByName(sketched.where(F.col("sites") > min_sites * NEAR))
            .select("line", "first"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) as (row, kept, n_lines, n_removed), where ``kept`` is the text
    without boilerplate lines. Null text stays null; a document left without lines keeps its row with empty text.
    A null source counts as one site."""
    rows = packed(docs).withColumn("key", row_key())
    lines = staged(rows.select("key", "doc_id", F.col("row")["source"].alias("site"), F.posexplode(text_lines(F.col("text"))))
                   .where(F.col("col").rlike(WORD))
                   .select("key", "site", "pos", F.struct(F.xxhash64("col").alias("a"), F.hash("col").alias("b")).alias("line"),
                           F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "key", "pos").alias("place")))
    boilerplate = staged(spread_lines(lines, min_sites))
    drop = staged(lines.join(boilerplate, "line").where(F.col("place") != F.col("first"))
                  .groupBy(F.col("key").alias("hit")).agg(F.collect_set("pos").alias("drop")))
    parts = text_lines(F.col("text"))
    kept = F.array_join(F.filter(parts, lambda x, i: ~F.array_contains("drop", i)), "\n")
    # The places to drop grow with the texts, so they are dealt out with them and never broadcast, however few a small corpus has.
    return rows.join(drop.hint("merge"), F.col("key") == F.col("hit"), "left").select(
        "row", F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept).alias("kept"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("bigint").alias("n_removed"))


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its lines, how many of them were removed as boilerplate, and the text that is left."""
    out = without_boilerplate(documents(spark, root, "doc_id", "text", "source"))
    return out.select(F.col("row")["doc_id"].alias("doc_id"), "n_lines", "n_removed", F.col("kept").alias("text"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text."""
    return without_boilerplate(docs).select(*with_text(docs.columns, F.col("kept")))
