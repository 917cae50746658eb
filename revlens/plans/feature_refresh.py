"""Keeping the stored feature records of the rating models current after a load of reviews.

A user's record depends only on their own reviews and a business's record only on its own, so a load concerns just the users and
businesses of the reviews it added or changed. Only their records are built again and committed; readers take each one's latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import features as FE
from revlens.operators.dedup import last_per_key
from revlens.plans import common
from revlens.plans.features import parsed
from revlens.sources import snapshots
from revlens.workspace import checkpoint

RECORD = T.StructType([T.StructField("side", T.StringType()), T.StructField("id", T.StringType()),
                       T.StructField("features", T.ArrayType(T.DoubleType()))])
STORED = T.StructType([*RECORD.fields, T.StructField("version", T.LongType())])


def changed_reviews(before: DataFrame, after: DataFrame) -> DataFrame:
    """(user_id, business_id) of the reviews in ``after`` that ``before`` lacks or holds from an earlier load, as they stand in
    either. Both are current reviews, one row per review_id."""
    old, new = (x.select("review_id", F.struct("loaded_id", "user_id", "business_id").alias(name)) for x, name in ((before, "old"), (after, "new")))
    both = new.join(old, "review_id", "left").where(F.col("old").isNull() | (F.col("old")["loaded_id"] != F.col("new")["loaded_id"]))
    return both.select(F.explode(F.array_compact(F.array("old", "new"))).alias("x")).select("x.user_id", "x.business_id")


def feature_records(spark: SparkSession, root: str, reviews: DataFrame, concerned: DataFrame | None = None) -> DataFrame:
    """(side, id, features) from ``reviews``, of all users and businesses or only of those in ``concerned`` (side, id). What all
    records share, such as the most frequent categories, always comes from the whole tables."""
    users, businesses = common.profiles(spark, root), common.businesses(spark, root)
    of_users = of_businesses = reviews
    if concerned is not None:
        user_ids, business_ids = (concerned.where(F.col("side") == side).select(F.col("id").alias(f"{side}_id")) for side in ("user", "business"))
        of_users, of_businesses = reviews.join(user_ids, "user_id", "left_semi"), reviews.join(business_ids, "business_id", "left_semi")
    u = FE.user_feature_table(users if concerned is None else users.join(user_ids, "user_id", "left_semi"), businesses, of_users)
    b = FE.business_feature_table(businesses, users, of_businesses, parsed(spark, root))
    return FE.feature_vectors(u, b if concerned is None else b.join(business_ids, "business_id", "left_semi"))


def store_features(spark: SparkSession, root: str, reviews: DataFrame, table: str) -> None:
    """Start ``table`` with the records of all users and businesses."""
    snapshots.commit(feature_records(spark, root, reviews).withColumn("version", F.lit(0).cast("bigint")), table, 0)


def stored_features(spark: SparkSession, table: str) -> DataFrame:
    """The current records of ``table``."""
    return last_per_key(snapshots.read_all(spark, table, STORED), ["side", "id"], "version").select(*RECORD.fieldNames())


def refresh_features(spark: SparkSession, root: str, table: str, before: DataFrame, after: DataFrame, version: int) -> DataFrame:
    """Bring ``table`` up to date with the load that turned the reviews ``before`` into ``after``, and return the records it
    concerned. The load's ``version`` counts from 1; applying the same one again changes nothing."""
    if version in snapshots.finished_snapshots(spark, table):
        return snapshots.read_version(spark, table, STORED, version).select(*RECORD.fieldNames())
    ids = changed_reviews(before, after).select(F.explode(F.array(
        F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")),
        F.struct(F.lit("business").alias("side"), F.col("business_id").alias("id")))).alias("x")).select("x.*").distinct()
    snapshots.commit(feature_records(spark, root, after, checkpoint(ids)).withColumn("version", F.lit(version).cast("bigint")), table, version)
    return snapshots.read_version(spark, table, STORED, version).select(*RECORD.fieldNames())
