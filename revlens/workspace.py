"""Where jobs write their tables and checkpoints.

All outputs go below the shared folder the session names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), so every executor sees them and a lost executor's work can be recomputed from them.
Only a local-mode session without any setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="revlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """Stable output folder of ``job`` run over the tables in ``root``; a rerun replaces its tables."""
    tag = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/revlens/{tag}/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run used, for round trips and scratch tables."""
    return f"{shared_dir(spark)}/revlens/scratch/{job}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier run's table) and return the table as read back."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, time of change) of every file under ``path``, in order; none where it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed, found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True), []
    while listed.hasNext():
        status = listed.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)
