"""A stored table kept as numbered Parquet snapshots, for merges without a table format such as Delta.

Each commit writes a whole new snapshot ``v<version>-<attempt>`` next to the old ones and never deletes
anything; readers take the highest version whose write finished (its ``_SUCCESS`` marker exists). Committing a
version that already has a finished snapshot is a no-op, so a replayed micro-batch cannot change the table, and
a write cut short by a failure leaves only an unfinished folder that readers ignore.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SNAPSHOT = re.compile(r"^v(\d{12})-([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def finished_snapshots(spark: SparkSession, path: str) -> dict[int, str]:
    """version -> folder of its first finished snapshot."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.setdefault(int(m.group(1)), f"{path.rstrip('/')}/{name}")
    return found


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = finished_snapshots(spark, path)
    return max(versions) if versions else None


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest finished snapshot, or an empty table of ``schema`` when there is none."""
    versions = finished_snapshots(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[max(versions)])


def commit(df: DataFrame, path: str, version: int) -> bool:
    """Write ``df`` as snapshot ``version`` unless that version is already finished; True when written."""
    spark = df.sparkSession
    if version in finished_snapshots(spark, path):
        return False
    df.write.parquet(f"{path.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex[:12]}")
    return True


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int) -> DataFrame:
    """The finished snapshot ``version``."""
    return spark.read.schema(schema).parquet(finished_snapshots(spark, path)[version])


def read_all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every finished snapshot of ``path`` together, for tables whose snapshots hold only each commit's changed
    rows (readers then keep the latest row per key)."""
    versions = finished_snapshots(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[versions[v] for v in sorted(versions)])
