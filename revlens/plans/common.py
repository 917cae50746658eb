"""The derived inputs most jobs start from: current reviews, first profiles, first businesses, clean links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.ingest import REVIEW_COLUMNS, clean_links, current_reviews, first_businesses, first_profiles
from revlens.sources.tables import load


FACT_COLUMNS = [c for c in REVIEW_COLUMNS if c != "text"]


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """Current valid reviews (one per review_id, latest load) without their text, which is never scanned."""
    return current_reviews(load(spark, root, "review"), FACT_COLUMNS)


def review_texts(spark: SparkSession, root: str) -> DataFrame:
    """Current valid reviews with their text."""
    return current_reviews(load(spark, root, "review"))


# The profile and business fields the rating, feature and graph jobs read.
PROFILE_COLUMNS = ["user_id", "review_count", "average_stars", "useful", "funny", "cool"]
BUSINESS_COLUMNS = ["business_id", "review_count", "stars", "latitude", "longitude", "categories", "is_open"]


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """First profile document per user_id (the fields the jobs read)."""
    return first_profiles(load(spark, root, "reviewer"), PROFILE_COLUMNS)


def businesses(spark: SparkSession, root: str) -> DataFrame:
    """First document per business_id (the fields the jobs read)."""
    return first_businesses(load(spark, root, "business"), BUSINESS_COLUMNS)


def links(spark: SparkSession, root: str) -> DataFrame:
    """Clean follow links: both ends are vertices; repeats and self-links kept."""
    return clean_links(load(spark, root, "network_edge"), load(spark, root, "network_user"))


def vertices(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "network_user").select("id")
