"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. ``run`` writes each result as a table and reads it
back as the next stage's input, so every stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import decontamination, line_dedup, mixing, near_duplicates, quality_rules
from revlens.llm.common import documents, staged
from revlens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many sites share out of the texts."""
    return line_dedup.drop_boilerplate(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of the benchmark under ``root`` out of the texts."""
    return decontamination.decontaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the ``documents`` table under ``root``."""
    docs = documents(spark, root)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, root))
    return docs
