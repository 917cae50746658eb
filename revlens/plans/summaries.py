"""Dashboard summaries: tips per business, and the review share of each top category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features as FE
from revlens.plans import common
from revlens.plans.features import TOP_CATEGORIES_SQL
from revlens.sources.ingest import CURRENT_REVIEWS_SQL, FIRST_BUSINESSES_SQL, INGEST_TIPS_SQL, tip_table
from revlens.sources.tables import load


def tip_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per business: tips, distinct tip authors, total likes and the first and last tip dates, next to its
    profile review count. Businesses without tips get zeros; tips of unknown businesses are ignored."""
    tips = tip_table(load(spark, root, "tip"))
    agg = tips.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_tips"), F.count_distinct("user_id").alias("n_authors"),
        F.sum("likes").alias("likes"), F.min("tip_date").alias("first_tip"), F.max("tip_date").alias("last_tip"))
    biz = common.businesses(spark, root).select("business_id", F.col("review_count").alias("profile_count"))
    out = biz.join(agg, "business_id", "left")
    return out.select("business_id", F.coalesce("n_tips", F.lit(0)).alias("n_tips"),
                      F.coalesce("n_authors", F.lit(0)).alias("n_authors"),
                      F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"), "first_tip", "last_tip",
                      "profile_count")


def business_category_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per top category (in rank order): its businesses, their current reviews, that count's share of all
    current reviews of known businesses, and their mean stars."""
    biz = common.businesses(spark, root)
    top = FE.top_categories(biz, n)
    members = biz.select("business_id", F.explode(F.array_distinct("categories")).alias("category")).join(
        F.broadcast(top.select("rank", "category")), "category")
    per_biz = common.reviews(spark, root).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    known = per_biz.join(biz.select("business_id"), "business_id", "left_semi")
    total = known.agg(F.sum("n").alias("_total"))
    agg = members.join(known, "business_id", "left").groupBy("rank", "category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("mean_stars"))
    return agg.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"), "category", "n_businesses", "n_reviews",
        F.try_divide(F.col("n_reviews"), F.col("_total")).alias("review_share"), "mean_stars")


# ---------------------------------------------------------------- the same results in SQL (DuckDB, tables as views), for tests

TIP_BUSINESS_SUMMARY_SQL = f"""
WITH t AS ({INGEST_TIPS_SQL}), b AS ({FIRST_BUSINESSES_SQL}),
a AS (SELECT business_id, count(*) AS n_tips, count(DISTINCT user_id) AS n_authors, sum(likes) AS likes,
             min(tip_date) AS first_tip, max(tip_date) AS last_tip FROM t GROUP BY business_id)
SELECT b.business_id, coalesce(n_tips, 0) AS n_tips, coalesce(n_authors, 0) AS n_authors,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes, first_tip, last_tip, b.review_count AS profile_count
FROM b LEFT JOIN a USING (business_id)
"""

BUSINESS_CATEGORY_SHARE_SQL = f"""
WITH b AS ({FIRST_BUSINESSES_SQL}), top AS ({TOP_CATEGORIES_SQL}),
m AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM b),
r AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM ({CURRENT_REVIEWS_SQL})
      WHERE business_id IN (SELECT business_id FROM b) GROUP BY business_id),
tot AS (SELECT sum(n) AS total FROM r)
SELECT top.rank, top.category, count(*) AS n_businesses, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_reviews,
       coalesce(sum(r.n), 0) / (SELECT total FROM tot) AS review_share, sum(r.s) / sum(r.n) AS mean_stars
FROM top JOIN m USING (category) LEFT JOIN r USING (business_id)
GROUP BY top.rank, top.category
"""
