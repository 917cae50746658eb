"""How well the models would have served: rating methods replayed year by year, and usefulness models judged by their shortlists."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators.topk import top_k_per_group
from revlens.plans import common, usefulness
from revlens.plans.ratings import factorisation, numbered_ratings
from revlens.sources.ingest import CURRENT_REVIEWS_SQL
from revlens.workspace import checkpoint


# ---------------------------------------------------------------- rating methods by year

def earlier_ratings(rated: DataFrame, key: str, prefix: str) -> DataFrame:
    """For each ``key`` and each year of its ratings (year, rating), the number ``<prefix>_n`` and the sum ``<prefix>_sum`` of
    its ratings of all earlier years, null in its first year. Ratings are added up by year before any window sees them."""
    yearly = rated.groupBy(key, "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum"))
    earlier = Window.partitionBy(key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return yearly.select(key, "year", F.sum("n").over(earlier).alias(f"{prefix}_n"), F.sum("sum").over(earlier).alias(f"{prefix}_sum"))


def predicted_from_history(rated: DataFrame) -> DataFrame:
    """The ratings whose user and business both have ratings of earlier years, as (year, user_idx, business_idx, rating,
    history_rows, mean, weighted_mean); the last two predict the rating from all earlier years."""
    overall = earlier_ratings(rated.withColumn("of", F.lit("all")), "of", "h").drop("of")
    rows = (rated.join(earlier_ratings(rated, "user_idx", "u").where("u_n > 0"), ["user_idx", "year"])
            .join(earlier_ratings(rated, "business_idx", "b").where("b_n > 0"), ["business_idx", "year"]).join(overall, "year"))
    return rows.select("year", "user_idx", "business_idx", "rating", F.col("h_n").alias("history_rows"), (F.col("h_sum") / F.col("h_n")).alias("mean"),
                       ((F.col("u_sum") + F.col("b_sum")) / (F.col("u_n") + F.col("b_n"))).alias("weighted_mean"))


def yearly_error(scored: DataFrame, method: str, prediction: str) -> DataFrame:
    return scored.groupBy("year", F.lit(method).alias("method")).agg(
        F.first("history_rows").alias("history_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col(prediction), 2))).alias("rmse"))


def rating_backtest_by_year(spark: SparkSession, root: str, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 42) -> DataFrame:
    """Per calendar year and method, the error in predicting the year's ratings from those of earlier years alone: by their mean,
    by the weighted mean of the user's and the business's own, and by matrix factorisation.

    Only reviews whose user and business were both rated before are tested. One factorisation is fitted for each such year."""
    dated = common.reviews(spark, root).select("review_id", F.year("review_date").alias("year"))
    _, _, numbered = numbered_ratings(common.reviews(spark, root))
    rated = checkpoint(numbered.join(dated, "review_id").select(
        "year", F.col("user_idx").cast("int").alias("user_idx"), F.col("business_idx").cast("int").alias("business_idx"),
        F.col("stars").cast("double").alias("rating")))
    tests = checkpoint(predicted_from_history(rated))
    report = yearly_error(tests, "mean", "mean").unionByName(yearly_error(tests, "weighted_mean", "weighted_mean"))
    for year in sorted(r.year for r in tests.select("year").distinct().collect()):
        model = factorisation(rank, max_iter, reg, seed).fit(rated.where(F.col("year") < year))
        scored = model.transform(tests.where(F.col("year") == year)).withColumn("prediction", R.clamp_rating(F.col("prediction").cast("double")))
        report = report.unionByName(yearly_error(scored, "factorisation", "prediction"))
    return report


# ---------------------------------------------------------------- shortlists of useful reviews

def shortlist_quality(scored: DataFrame, sizes: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """How often the ``k`` reviews predicted most useful (ties kept) hold the one that readers found most useful, for each k in
    ``sizes``, with and without the shortlisted reviews that nobody voted for.

    ``scored`` is (business_id, label, prediction), ``label`` being the useful votes. Businesses without votes are left out."""
    best = checkpoint(scored.groupBy("business_id").agg(F.max("label").alias("best")).where("best > 0"))
    top = top_k_per_group(scored.select("business_id", "label", "prediction"), ["business_id"], [F.col("prediction").desc()], max(sizes))
    settings = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sizes))).alias("k")).select(
        "k", F.explode(F.array(F.lit(False), F.lit(True))).alias("voted_only"))
    listed = top.join(best, "business_id").join(F.broadcast(settings), (F.col("rank") <= F.col("k")) & (~F.col("voted_only") | (F.col("label") > 0)))
    by_business = listed.groupBy("k", "voted_only", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("label") == F.col("best")).cast("long")).alias("hit"))
    found = by_business.groupBy("k", "voted_only").agg(F.sum("n").alias("shortlisted"), F.sum("hit").alias("hits"))
    counted = settings.join(found, ["k", "voted_only"], "left").crossJoin(best.agg(F.count(F.lit(1)).alias("businesses")))
    hits = F.coalesce("hits", F.lit(0))
    return counted.select("k", "voted_only", "businesses", F.coalesce("shortlisted", F.lit(0)).alias("shortlisted"), hits.alias("hits"),
                          F.try_divide(hits, "businesses").alias("hit_rate"))


def usefulness_shortlist_quality(spark: SparkSession, root: str) -> DataFrame:
    """Both usefulness models, judged by the shortlists that they give each business on held-out reviews."""
    def judged(model: str, rows: DataFrame, pipeline: Pipeline) -> DataFrame:
        scored = pipeline.fit(rows.where("split = 'train'")).transform(rows.where("split = 'test'"))
        return shortlist_quality(checkpoint(scored.select("business_id", "label", "prediction"))).select(F.lit(model).alias("model"), "*")

    return judged("sentiment", usefulness.sentiment_rows(spark, root), usefulness.sentiment_pipeline()).unionByName(
        judged("topic", usefulness.topic_rows(spark, root), usefulness.topic_pipeline()))


# ---------------------------------------------------------------- the fixed part in SQL (DuckDB, tables as views), for tests

RATING_BACKTEST_BY_MEANS_SQL = f"""
WITH r AS (SELECT user_id, business_id, year(review_date) AS year, stars FROM ({CURRENT_REVIEWS_SQL})),
t AS (SELECT year, stars,
        (SELECT count(*) FROM r h WHERE h.year < r.year) AS history_rows,
        (SELECT avg(stars) FROM r h WHERE h.year < r.year) AS mean,
        (SELECT count(*) FROM r h WHERE h.year < r.year AND h.user_id = r.user_id) AS n_u,
        (SELECT sum(stars) FROM r h WHERE h.year < r.year AND h.user_id = r.user_id) AS s_u,
        (SELECT count(*) FROM r h WHERE h.year < r.year AND h.business_id = r.business_id) AS n_b,
        (SELECT sum(stars) FROM r h WHERE h.year < r.year AND h.business_id = r.business_id) AS s_b
      FROM r),
p AS (SELECT year, history_rows, stars, unnest([{{'method': 'mean', 'p': mean}},
        {{'method': 'weighted_mean', 'p': (s_u + s_b) / (n_u + n_b)}}], recursive := true)
      FROM t WHERE n_u > 0 AND n_b > 0)
SELECT year, method, history_rows, count(*) AS test_rows, sqrt(avg((stars - p) ** 2)) AS rmse FROM p GROUP BY ALL
"""
