"""Feature jobs: category, location, vote and check-in features, the feature tables and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import features as FE
from revlens.plans import common
from revlens.sources.ingest import (
    CURRENT_REVIEWS_SQL, FIRST_BUSINESSES_SQL, FIRST_PROFILES_SQL, PARSED_CHECKINS_SQL, checkin_entries,
    parsed_checkins,
)
from revlens.sources.files import write_json_lines
from revlens.sources.tables import load
from revlens.workspace import output_dir


def parsed(spark: SparkSession, root: str) -> DataFrame:
    """Valid check-in slots of the last document of each known business."""
    return parsed_checkins(checkin_entries(load(spark, root, "checkin"), load(spark, root, "business")))


def top_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most frequent business categories: they fix the category slots of all feature vectors."""
    return FE.top_categories(common.businesses(spark, root), n)


def business_category_flags(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    biz = common.businesses(spark, root)
    return FE.category_flags(biz, FE.top_categories(biz, n), n)


def user_category_profile(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    biz = common.businesses(spark, root)
    pairs = FE.reviewed_pairs(common.reviews(spark, root), biz)
    return FE.user_category_profile(common.profiles(spark, root), pairs,
                                    FE.category_flags(biz, FE.top_categories(biz, n), n), n)


def user_centroid(spark: SparkSession, root: str) -> DataFrame:
    biz = common.businesses(spark, root)
    pairs = FE.reviewed_pairs(common.reviews(spark, root), biz)
    return FE.user_centroid(common.profiles(spark, root), pairs, biz)


def business_weighted_votes(spark: SparkSession, root: str) -> DataFrame:
    return FE.weighted_votes(FE.first_review_per_pair(common.reviews(spark, root)), common.profiles(spark, root))


def checkin_histogram(spark: SparkSession, root: str) -> DataFrame:
    return FE.checkin_histogram(parsed(spark, root))


def top_checkin_buckets(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return FE.top_checkin_buckets(parsed(spark, root), common.businesses(spark, root), n)


def build_feature_tables(spark: SparkSession, root: str, reviews: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Build both feature tables from ``reviews`` and write them as JSON lines under ``out``."""
    users, biz = common.profiles(spark, root), common.businesses(spark, root)
    u = write_json_lines(FE.user_feature_table(users, biz, reviews), f"{out}/user_features")
    b = write_json_lines(FE.business_feature_table(biz, users, reviews, parsed(spark, root)),
                         f"{out}/business_features")
    return u, b


def user_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The user feature table, also written as JSON lines (one object per user)."""
    users, biz = common.profiles(spark, root), common.businesses(spark, root)
    table = FE.user_feature_table(users, biz, common.reviews(spark, root))
    return write_json_lines(table, f"{output_dir(spark, root, 'user_feature_table')}/user_features")


def business_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The business feature table, also written as JSON lines (one object per business)."""
    users, biz = common.profiles(spark, root), common.businesses(spark, root)
    table = FE.business_feature_table(biz, users, common.reviews(spark, root), parsed(spark, root))
    return write_json_lines(table, f"{output_dir(spark, root, 'business_feature_table')}/business_features")


def _in_sample_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    users, biz, rev = common.profiles(spark, root), common.businesses(spark, root), common.reviews(spark, root)
    return FE.user_feature_table(users, biz, rev), FE.business_feature_table(biz, users, rev, parsed(spark, root))


def feature_vectors(spark: SparkSession, root: str, drop_negative: bool = False) -> DataFrame:
    """Fixed-slot numeric vectors of both feature tables: 19 user values, 23 business values."""
    u, b = _in_sample_tables(spark, root)
    return FE.feature_vectors(u, b, drop_negative)


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each current rating with its 42 feature values (in-sample features from all reviews)."""
    u, b = _in_sample_tables(spark, root)
    return FE.training_rows(common.reviews(spark, root), u, b)


# ---------------------------------------------------------------- the same results in SQL (DuckDB, tables as views), for tests

TOP_CATEGORIES_SQL = f"""
WITH b AS ({FIRST_BUSINESSES_SQL}),
c AS (SELECT category, count(*) AS n_entries FROM (SELECT unnest(categories) AS category FROM b)
      WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n_entries DESC, category) AS INTEGER) AS rank, category, n_entries
FROM c ORDER BY n_entries DESC, category LIMIT 10
"""

BUSINESS_CATEGORY_FLAGS_SQL = f"""
WITH b AS ({FIRST_BUSINESSES_SQL}), t AS ({TOP_CATEGORIES_SQL}),
f AS (SELECT b.business_id, s.i,
             CASE WHEN t.category IS NOT NULL AND list_contains(coalesce(b.categories, []::VARCHAR[]), t.category)
                  THEN 1 ELSE 0 END AS flag
      FROM b CROSS JOIN range(1, 11) s(i) LEFT JOIN t ON t.rank = s.i)
SELECT business_id, list(flag ORDER BY i) || [CAST(sum(flag) AS INTEGER)] AS cates FROM f GROUP BY business_id
"""

REVIEWED_PAIRS_SQL = f"""
SELECT DISTINCT user_id, business_id FROM ({CURRENT_REVIEWS_SQL})
WHERE business_id IN (SELECT business_id FROM business)
"""

USER_CATEGORY_PROFILE_SQL = f"""
WITH u AS ({FIRST_PROFILES_SQL}), p AS ({REVIEWED_PAIRS_SQL}), f AS ({BUSINESS_CATEGORY_FLAGS_SQL}),
per AS (SELECT p.user_id, s.i, CAST(sum(f.cates[s.i]) AS BIGINT) AS c
        FROM p JOIN f USING (business_id) CROSS JOIN range(1, 11) s(i) GROUP BY p.user_id, s.i),
agg AS (SELECT user_id, list(c ORDER BY i) AS l FROM per GROUP BY user_id)
SELECT u.user_id,
       CASE WHEN l IS NULL THEN [0,0,0,0,0,0,0,0,0,0,0]::BIGINT[]
            ELSE l || [CAST(len(list_filter(l, lambda x: x > 0)) AS BIGINT)] END AS cates
FROM u LEFT JOIN agg USING (user_id)
"""

USER_CENTROID_SQL = f"""
WITH u AS ({FIRST_PROFILES_SQL}), p AS ({REVIEWED_PAIRS_SQL}), b AS ({FIRST_BUSINESSES_SQL}),
c AS (SELECT p.user_id, avg(b.latitude) AS latitude, avg(b.longitude) AS longitude, count(*) AS n
      FROM p JOIN b USING (business_id) GROUP BY p.user_id)
SELECT u.user_id, c.latitude, c.longitude, coalesce(c.n, 0) AS loc_num FROM u LEFT JOIN c USING (user_id)
"""

FIRST_PAIRS_SQL = f"""
SELECT business_id, user_id, review_id, stars, useful, funny, cool FROM ({CURRENT_REVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY review_date, review_id) = 1
"""

BUSINESS_WEIGHTED_VOTES_SQL = f"""
WITH fp AS ({FIRST_PAIRS_SQL}), u AS ({FIRST_PROFILES_SQL}),
j AS (SELECT fp.*, u.useful AS wu, u.funny AS wf, u.cool AS wc FROM fp JOIN u USING (user_id))
SELECT business_id,
       [coalesce(sum(wu * useful) / nullif(sum(wu), 0), 0.0), coalesce(sum(wf * funny) / nullif(sum(wf), 0), 0.0),
        coalesce(sum(wc * cool) / nullif(sum(wc), 0), 0.0)] AS votes
FROM j GROUP BY business_id
"""

BUCKETED_CHECKINS_SQL = f"""
SELECT business_id, checkins,
       CAST(5 * (CASE WHEN day IN (0, 6) THEN 0 WHEN day IN (1, 2) THEN 1 ELSE 2 END)
            + CASE WHEN hour <= 5 THEN 0 WHEN hour <= 9 THEN 1 WHEN hour <= 15 THEN 2 WHEN hour <= 19 THEN 3
                   ELSE 4 END AS INTEGER) AS bucket
FROM ({PARSED_CHECKINS_SQL})
"""

CHECKIN_HISTOGRAM_SQL = f"""
SELECT business_id, bucket, CAST(sum(checkins) AS BIGINT) AS checkins FROM ({BUCKETED_CHECKINS_SQL})
GROUP BY business_id, bucket
"""

TOP_CHECKIN_BUCKETS_SQL = f"""
WITH p AS ({BUCKETED_CHECKINS_SQL}), h AS ({CHECKIN_HISTOGRAM_SQL}), b AS ({FIRST_BUSINESSES_SQL}),
tb AS (SELECT bucket, row_number() OVER (ORDER BY count(*) DESC, bucket) AS bucket_rank FROM p GROUP BY bucket QUALIFY bucket_rank <= 5),
s AS (SELECT b.business_id, s.i, coalesce(h.checkins, 0) AS v
      FROM b CROSS JOIN range(1, 6) s(i) LEFT JOIN tb ON tb.bucket_rank = s.i
      LEFT JOIN h ON h.business_id = b.business_id AND h.bucket = tb.bucket)
SELECT business_id, list(v ORDER BY i) AS ckins FROM s GROUP BY business_id
"""

USER_FEATURE_TABLE_SQL = f"""
WITH u AS ({FIRST_PROFILES_SQL}), c AS ({USER_CENTROID_SQL}), p AS ({USER_CATEGORY_PROFILE_SQL})
SELECT u.user_id, [c.latitude, c.longitude] AS loc, [u.useful, u.funny, u.cool] AS votes, c.loc_num,
       u.average_stars AS avg_star, u.review_count AS rev_num, p.cates
FROM u JOIN c USING (user_id) JOIN p USING (user_id)
"""

BUSINESS_FEATURE_TABLE_SQL = f"""
WITH b AS ({FIRST_BUSINESSES_SQL}), v AS ({BUSINESS_WEIGHTED_VOTES_SQL}), f AS ({BUSINESS_CATEGORY_FLAGS_SQL}),
k AS ({TOP_CHECKIN_BUCKETS_SQL})
SELECT b.business_id, [b.latitude, b.longitude] AS loc, coalesce(v.votes, [0.0, 0.0, 0.0]) AS votes,
       b.stars AS avg_star, f.cates, CAST(CASE WHEN coalesce(b.is_open, 0) = 0 THEN 0 ELSE 1 END AS BIGINT) AS open,
       b.review_count AS rev_num, k.ckins
FROM b LEFT JOIN v USING (business_id) JOIN f USING (business_id) JOIN k USING (business_id)
"""

_CLEAN = "list_transform({0}, lambda x: CASE WHEN x IS NULL OR abs(x) <= 0.001 THEN 0.0 ELSE x END)"

USER_VECTORS_SQL = f"""
SELECT user_id, {_CLEAN.format(
    "CAST(loc AS DOUBLE[]) || CAST(votes AS DOUBLE[]) || [CAST(loc_num AS DOUBLE), avg_star, "
    "CAST(rev_num AS DOUBLE)] || CAST(cates AS DOUBLE[])")} AS features
FROM ({USER_FEATURE_TABLE_SQL})
"""

BUSINESS_VECTORS_SQL = f"""
SELECT business_id, {_CLEAN.format(
    "CAST(loc AS DOUBLE[]) || CAST(votes AS DOUBLE[]) || [avg_star] || CAST(cates AS DOUBLE[]) || "
    "[CAST(rev_num AS DOUBLE)] || CAST(ckins AS DOUBLE[])")} AS features
FROM ({BUSINESS_FEATURE_TABLE_SQL})
"""

FEATURE_VECTORS_SQL = f"""
SELECT 'user' AS side, user_id AS id, features FROM ({USER_VECTORS_SQL})
UNION ALL SELECT 'business', business_id, features FROM ({BUSINESS_VECTORS_SQL})
"""

TRAINING_MATRIX_SQL = f"""
SELECT r.review_id, CAST(r.stars AS DOUBLE) AS label, u.features || b.features AS features
FROM ({CURRENT_REVIEWS_SQL}) r JOIN ({USER_VECTORS_SQL}) u USING (user_id) JOIN ({BUSINESS_VECTORS_SQL}) b
  USING (business_id)
"""
