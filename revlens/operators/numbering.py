"""Dense numbering 0..n-1 in sort order, without a global single-partition window.

The rows are range-partitioned and sorted, tagged with ``monotonically_increasing_id`` (partition index in the
upper bits, row index within the partition in the lower 33 bits) and checkpointed, because range boundaries
come from sampling and must not change if a task is re-run. Per-partition counts then give offsets: one row per
partition, a table whose size is bounded by the partition count and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.workspace import checkpoint

_LOW_BITS = (1 << 33) - 1


def number_sorted(df: DataFrame, order_by: Sequence[Column | str], col: str = "idx") -> DataFrame:
    """Add ``col``: the row's 0-based position in ``order_by`` order (a bijection onto 0..n-1)."""
    tagged = checkpoint(df.orderBy(*order_by).withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mono", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(col, F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)))
    return out.drop("_mono", "_part", "_offset")


def dense_ids(ids: DataFrame, id_col: str, idx_col: str = "idx") -> DataFrame:
    """Distinct values of ``id_col`` numbered 0..n-1 in ascending byte order."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return number_sorted(distinct, [F.col(id_col)], idx_col)
