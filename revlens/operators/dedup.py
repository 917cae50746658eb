"""Keeping one row per key: first or latest by an ordering column, and latest-wins merges.

These are aggregations (``min_by`` / ``max_by`` of a struct of the row) rather than windows, so Spark
combines map-side before the shuffle and a hot key never ships all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Column | str, smallest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.col(order) if isinstance(order, str) else order
    row = F.struct(*[F.col(c) for c in rest])
    pick = F.min_by(row, order) if smallest else F.max_by(row, order)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (rows equal in ``order`` must be copies,
    or the order must be made unique, e.g. a struct of several columns)."""
    return _pick(df, keys, order, smallest=True)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the largest ``order``."""
    return _pick(df, keys, order, smallest=False)


def merge_latest(target: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``batch`` into ``target``: per ``key`` the row with the largest ``version`` wins.

    A batch row replaces the stored one only when its version is larger, inserts when the key is new, and is
    ignored otherwise; applying the same batch again changes nothing.
    """
    return last_per_key(target.unionByName(batch.select(*target.columns)), [key], version)
