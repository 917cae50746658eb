"""Loading the raw collections from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read collection ``name`` under ``root`` with its declared schema (no inference).

    Column pruning and filters reach the Parquet scan, because the read is a plain ``spark.read.parquet``.
    """
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(root, name))
