"""Latest-wins upserts into stored snapshot tables: reviews by review_id, user profiles by user_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.dedup import last_per_key, merge_latest
from revlens.sources import schemas, snapshots
from revlens.sources.ingest import valid_reviews

PROFILE = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("review_count", T.LongType()),
    T.StructField("average_stars", T.DoubleType()), T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()), T.StructField("cool", T.LongType()), T.StructField("fans", T.LongType()),
    T.StructField("loaded_id", T.StringType()),
])


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, key: str, version_col: str,
                  schema: T.StructType, version: int | None = None) -> DataFrame:
    """Merge ``batch`` into the stored table at ``table``: per ``key`` the row with the largest ``version_col``
    wins, so a batch row replaces the stored one only when it is newer, inserts when the key is new, and is
    ignored otherwise. Repeats within the batch resolve the same way. Returns the table after the merge.

    ``version`` numbers the commit (default: one past the latest); committing a version twice is a no-op, which
    makes replaying a micro-batch under its batch id idempotent.
    """
    current = snapshots.read_current(spark, table, schema)
    merged = merge_latest(current, batch.select(*schema.fieldNames()), key, version_col)
    if version is None:
        latest = snapshots.latest_version(spark, table)
        version = 0 if latest is None else latest + 1
    snapshots.commit(merged, table, version)
    return snapshots.read_current(spark, table, schema)


def review_batch(raw: DataFrame) -> DataFrame:
    """The valid rows of a batch of raw review documents, in the clean layout."""
    return valid_reviews(raw)


def upsert_reviews(spark: SparkSession, table: str, raw_batch: DataFrame, version: int | None = None) -> DataFrame:
    """Merge a batch of raw review documents into the clean review table at ``table``."""
    return upsert_latest(spark, table, review_batch(raw_batch), "review_id", "loaded_id", schemas.CLEAN_REVIEW,
                         version)


def profile_batch(raw: DataFrame) -> DataFrame:
    """Profile rows with a user_id, in the stored layout, the document id kept as ``loaded_id``."""
    rows = raw.where(F.col("user_id").isNotNull())
    return rows.select(*[f.name for f in PROFILE.fields if f.name != "loaded_id"], F.col("_id").alias("loaded_id"))


def upsert_profiles(spark: SparkSession, table: str, raw_batch: DataFrame, version: int | None = None
                    ) -> DataFrame:
    """Apply later profile snapshots: per user_id the profile document with the largest _id wins."""
    return upsert_latest(spark, table, profile_batch(raw_batch), "user_id", "loaded_id", PROFILE, version)


def latest_profiles(raw: DataFrame) -> DataFrame:
    """The result all profile upserts converge to: per user_id the document with the largest _id."""
    return last_per_key(profile_batch(raw), ["user_id"], "loaded_id")
