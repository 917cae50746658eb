"""Top-k per group and global top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``k``; ties are kept.

    ``rank() <= k`` with a literal ``k`` plans a ``WindowGroupLimit`` before the shuffle, so a hot group
    sends only its leading rows (and their ties) through the exchange.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= F.lit(k))


def top_n(df: DataFrame, order_by: Sequence[Column], n: int | None, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n (all rows when ``n`` is None).

    With a bound ``n`` the sort is a per-partition top-n followed by one small merge. Without one, the rows
    are numbered by a global sort with per-partition offsets (see ``numbering.number_sorted``).
    """
    if n is None:
        from revlens.operators.numbering import number_sorted

        numbered = number_sorted(df, order_by, "_pos")
        return numbered.withColumn(position_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
    limited = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return limited.withColumn(position_col, F.row_number().over(w).cast("int"))
