"""Rating prediction jobs: weighted-mean baseline, splits, error metrics, dense numbering and ALS."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators.dedup import first_per_key, last_per_key
from revlens.operators.numbering import dense_ids, number_sorted
from revlens.operators.topk import top_k_per_group
from revlens.plans import common
from revlens.plans.recommendations import best_by_weighted_mean, first_unseen, ranking_quality
from revlens.sources.tables import load
from revlens.sources.ingest import CURRENT_REVIEWS_SQL, FIRST_BUSINESSES_SQL, FIRST_PROFILES_SQL
from revlens.workspace import checkpoint, output_dir, write_table



# ---------------------------------------------------------------- weighted mean baseline

def weighted_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each review's stars predicted as the count-weighted mean of its user's and business's averages."""
    return R.weighted_mean_rating(common.reviews(spark, root), common.profiles(spark, root),
                                  common.businesses(spark, root))


def weighted_mean_rmse(spark: SparkSession, root: str, epsilon: float = 0.0) -> DataFrame:
    """RMSE of the weighted-mean baseline over every review it can predict."""
    return R.rmse_with_epsilon(weighted_mean_rating(spark, root), epsilon)


def rating_run(spark: SparkSession, root: str, source: str = "table") -> DataFrame:
    """One row: the rows of the three tables that the rating baseline reads, the broken lines their import from ``source``
    quarantined, and the baseline's result."""
    names = ("review", "reviewer", "business")
    out = weighted_mean_rmse(spark, root)
    for name in names:
        out = out.crossJoin(load(spark, root, name).agg(F.count(F.lit(1)).alias(f"{name}_rows")))
    if source == "table":
        out = out.withColumn("broken_lines", F.lit(0).cast("bigint"))
    else:
        broken = spark.read.parquet(*[f"{root}/quarantine/{name}" for name in names])
        out = out.crossJoin(broken.agg(F.count(F.lit(1)).alias("broken_lines")))
    return out.select(F.lit(source).alias("source"), *[f"{name}_rows" for name in names], "broken_lines", "n_reviews", "rmse")


def regression_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """rmse, mse, mae and r2 of the weighted-mean predictions."""
    return R.regression_error(weighted_mean_rating(spark, root))


# ---------------------------------------------------------------- splits and the mean baseline

def hash_split(spark: SparkSession, root: str, seed: int = 42, train_share: int = 70) -> DataFrame:
    """Every current review assigned to train or test by a seeded md5 bucket of its id."""
    return R.with_split(common.reviews(spark, root).select("review_id"), "review_id", seed, train_share)


def split_reviews(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return R.with_split(common.reviews(spark, root), "review_id", seed)


def global_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Training mean stars predicted for every test review, with its RMSE."""
    rows = split_reviews(spark, root).withColumn("label", F.col("stars").cast("double"))
    return R.global_mean_baseline(rows.where("split = 'train'"), rows.where("split = 'test'"))


# ---------------------------------------------------------------- per-pair reviews and ranking

def first_review_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Per (business, user) the earliest review by (review_date, review_id), with its stars and votes."""
    rows = common.reviews(spark, root).select(
        "business_id", "user_id", "review_id", "stars", "useful", "funny", "cool",
        F.struct("review_date", "review_id").alias("_order"))
    return first_per_key(rows, ["business_id", "user_id"], "_order").drop("_order")


def last_review_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Per (business, user) the latest review by (review_date, review_id): the rating a repeat visitor ends with."""
    rows = common.reviews(spark, root).select(
        "business_id", "user_id", "review_id", "stars", F.struct("review_date", "review_id").alias("_order"))
    return last_per_key(rows, ["business_id", "user_id"], "_order").drop("_order")


def most_useful(scored: DataFrame, score: str, k: int = 1, voted_only: bool = False,
                label: str = "useful") -> DataFrame:
    """Per business the reviews ranked at most k by descending ``score`` (ties kept); ``voted_only``
    then drops kept rows whose ``label`` is 0."""
    top = top_k_per_group(scored, ["business_id"], [F.col(score).desc()], k).withColumn(
        "rank", F.col("rank").cast("int"))
    return top.where(F.col(label) > 0) if voted_only else top


def most_useful_reviews(spark: SparkSession, root: str, k: int = 1, voted_only: bool = False) -> DataFrame:
    """Each business's most useful reviews by their useful votes, ties kept."""
    rows = common.reviews(spark, root).select("business_id", "review_id", "useful")
    return most_useful(rows, "useful", k, voted_only).select("business_id", "review_id", "useful", "rank")


def popular_reviews(reviews: DataFrame, threshold: int = 200) -> DataFrame:
    """Review rows (business_id, user_id, n_rows) of businesses with more than ``threshold`` rows.

    Counting is an aggregation, so a business holding a large share of all reviews is combined map-side;
    the kept counts (at most rows / threshold of them) are joined back and AQE broadcasts them when small.
    """
    pairs = reviews.select("business_id", "user_id")
    counts = pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows")).where(
        F.col("n_rows") > threshold)
    return pairs.join(counts, "business_id")


def popular_business_reviews(spark: SparkSession, root: str, threshold: int = 200) -> DataFrame:
    return popular_reviews(common.reviews(spark, root), threshold)


# ---------------------------------------------------------------- summaries

def business_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per business its current reviews' count, reviewers, mean stars and vote sums next to its profile."""
    rev = common.reviews(spark, root)
    agg = rev.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("user_id").alias("n_users"),
        F.avg("stars").alias("mean_stars"), F.sum("useful").alias("useful"), F.sum("funny").alias("funny"),
        F.sum("cool").alias("cool"))
    biz = common.businesses(spark, root).select(
        "business_id", F.col("review_count").alias("profile_count"), F.col("stars").alias("profile_stars"))
    out = biz.join(agg, "business_id", "left")
    return out.select(
        "business_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), F.coalesce("n_users", F.lit(0)).alias("n_users"),
        "mean_stars", F.coalesce("useful", F.lit(0)).alias("useful"), F.coalesce("funny", F.lit(0)).alias("funny"),
        F.coalesce("cool", F.lit(0)).alias("cool"), "profile_count", "profile_stars")


def reviewer_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user their current reviews' count, businesses, mean stars and vote sums next to their profile."""
    rev = common.reviews(spark, root)
    agg = rev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"), F.sum("useful").alias("useful"), F.sum("funny").alias("funny"),
        F.sum("cool").alias("cool"))
    users = common.profiles(spark, root).select(
        "user_id", F.col("review_count").alias("profile_count"), F.col("average_stars").alias("profile_stars"))
    out = users.join(agg, "user_id", "left")
    return out.select(
        "user_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
        F.coalesce("n_businesses", F.lit(0)).alias("n_businesses"), "mean_stars",
        F.coalesce("useful", F.lit(0)).alias("useful"), F.coalesce("funny", F.lit(0)).alias("funny"),
        F.coalesce("cool", F.lit(0)).alias("cool"), "profile_count", "profile_stars")


# ---------------------------------------------------------------- dense numbering and ALS

def numbered_ratings(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(user lookup, business lookup, ratings with both numbers) for matrix factorisation."""
    users = dense_ids(reviews, "user_id")
    biz = dense_ids(reviews, "business_id")
    rated = (reviews.select("review_id", "user_id", "business_id", "stars")
             .join(users.withColumnRenamed("idx", "user_idx"), "user_id")
             .join(biz.withColumnRenamed("idx", "business_idx"), "business_id"))
    return users, biz, rated


def dense_id_numbering(spark: SparkSession, root: str) -> DataFrame:
    """User and business ids numbered 0..n-1 in byte order; lookups and numbered ratings are written."""
    out = output_dir(spark, root, "dense_id_numbering")
    users, biz, rated = numbered_ratings(common.reviews(spark, root))
    users = write_table(users, f"{out}/users")
    biz = write_table(biz, f"{out}/businesses")
    write_table(rated.select("review_id", "user_idx", "business_idx", "stars"), f"{out}/ratings")
    return (users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "idx")
            .unionByName(biz.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"), "idx")))


def factorisation(rank: int, max_iter: int, reg: float, seed: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_idx", itemCol="business_idx",
               ratingCol="rating", coldStartStrategy="drop", nonnegative=False)


def als_inputs(spark: SparkSession, root: str):
    users, biz, rated = numbered_ratings(common.reviews(spark, root))
    rated = R.with_split(rated, "review_id", 42).select(
        "review_id", "user_id", "business_id", F.col("user_idx").cast("int").alias("user_idx"),
        F.col("business_idx").cast("int").alias("business_idx"), F.col("stars").cast("float").alias("rating"),
        "split")
    return users, biz, checkpoint(rated)


def als_rating_job(spark: SparkSession, root: str, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """Explicit matrix factorisation on training ratings; hold-out RMSE over the scorable test rows."""
    _, _, rated = als_inputs(spark, root)
    train = rated.where("split = 'train'")
    test = rated.where("split = 'test'")
    model = factorisation(rank, max_iter, reg, seed).fit(train)
    scored = R.drop_unscored(model.transform(test))
    scored = scored.withColumn("prediction", R.clamp_rating(F.col("prediction").cast("double")))
    err = scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                     F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))
    return test.agg(F.count(F.lit(1)).alias("test_rows")).crossJoin(err).select("test_rows", "scored_rows", "rmse")


def als_top_k_recommendations(spark: SparkSession, root: str, k: int = 10, rank: int = 10, max_iter: int = 5,
                              reg: float = 0.01, seed: int = 42) -> DataFrame:
    """Each training user's k businesses with the highest factorisation score, with original ids."""
    users, biz, rated = als_inputs(spark, root)
    model = factorisation(rank, max_iter, reg, seed).fit(rated.where("split = 'train'"))
    recs = model.recommendForAllUsers(k).select("user_idx", F.explode("recommendations").alias("r"))
    recs = recs.select("user_idx", F.col("r.business_idx").alias("business_idx"),
                       F.col("r.rating").cast("double").alias("prediction"))
    named = (recs.join(users.select(F.col("idx").cast("int").alias("user_idx"), "user_id"), "user_idx")
             .join(biz.select(F.col("idx").cast("int").alias("business_idx"), "business_id"), "business_idx"))
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("business_id"))
    return named.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "business_id", "prediction")


# ---------------------------------------------------------------- recommendation

def target_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users of test-side reviews that have a profile: the users to recommend to."""
    test = split_reviews(spark, root).where("split = 'test'").select("user_id").distinct()
    return test.join(common.profiles(spark, root).select("user_id"), "user_id", "left_semi")


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every target user with every business, reviewed ones included: the input to scoring."""
    biz = load(spark, root, "business").select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return target_users(spark, root).crossJoin(biz)


def recommend_business_by_weighted_mean(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Each target user's best business by the weighted-mean score, all ties kept."""
    users = common.profiles(spark, root).select("user_id", F.col("review_count").alias("n_u"),
                                                F.col("average_stars").alias("a_u"))
    biz = common.businesses(spark, root).select("business_id", F.col("review_count").alias("n_b"),
                                                F.col("stars").alias("a_b"))
    return best_by_weighted_mean(target_users(spark, root).join(users, "user_id"), biz, k)


def best_unseen_by_factors(model: ALSModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """(user_idx, business_idx) of each user's ``k`` best-scored businesses that ``seen`` (user_idx, business_idx) does not hold.

    The model ranks k businesses more than the user has seen. Users are asked for in groups that have seen about equally many,
    so one user with many visits does not lengthen everybody's list."""
    visits = checkpoint(seen.distinct().groupBy("user_idx").agg(F.count(F.lit(1)).alias("n")).withColumn("group", F.ceil(F.log2("n")).cast("int")))
    groups = [r[0] for r in visits.select("group").distinct().collect()]
    ranked = None
    for group in groups:
        some = model.recommendForUserSubset(visits.where(F.col("group") == group).select("user_idx"), k + 2 ** group)
        ranked = some if ranked is None else ranked.unionByName(some)
    if ranked is None:
        return seen.select("user_idx", "business_idx").limit(0)
    known = seen.groupBy("user_idx").agg(F.collect_set("business_idx").alias("known"))
    new = F.filter("recommendations", lambda r: ~F.array_contains("known", r["business_idx"]))
    return ranked.join(known, "user_idx").select("user_idx", F.explode(F.slice(F.transform(new, lambda r: r["business_idx"]), 1, k)).alias("business_idx"))


def recommender_holdout_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """How many businesses that users went on to review are among the ``k`` recommended to them from earlier reviews, by
    popularity and by factorisation."""
    users, businesses, rated = als_inputs(spark, root)
    train = rated.where("split = 'train'")
    seen = train.select("user_id", "business_id").distinct()
    targets = checkpoint(rated.where("split = 'test'").select("user_id", "business_id").distinct()
                         .join(train.select("user_id").distinct(), "user_id", "left_semi")
                         .join(train.select("business_id").distinct(), "business_id", "left_semi")
                         .join(seen, ["user_id", "business_id"], "left_anti"))
    asked = targets.select("user_id").distinct()
    counts = train.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    popular = number_sorted(counts, [F.col("n").desc(), F.col("business_id")], "place").select("business_id", (F.col("place") + 1).alias("place"))
    by_popularity = first_unseen(seen.join(asked, "user_id", "left_semi"), popular, k)
    model = factorisation(10, 5, 0.01, 42).fit(train)
    scored = best_unseen_by_factors(model, train.join(asked, "user_id", "left_semi").select("user_idx", "business_idx"), k)
    by_factors = (scored.join(users.select("user_id", F.col("idx").cast("int").alias("user_idx")), "user_idx")
                  .join(businesses.select("business_id", F.col("idx").cast("int").alias("business_idx")), "business_idx").select("user_id", "business_id"))
    return ranking_quality("popularity", by_popularity, targets).unionByName(ranking_quality("factorisation", by_factors, targets))


# ---------------------------------------------------------------- the same results in SQL (DuckDB, tables as views), for tests

WEIGHTED_MEAN_RATING_SQL = f"""
WITH cur AS ({CURRENT_REVIEWS_SQL}), u AS ({FIRST_PROFILES_SQL}), b AS ({FIRST_BUSINESSES_SQL})
SELECT cur.review_id, cur.user_id, cur.business_id, CAST(cur.stars AS DOUBLE) AS label,
       CASE WHEN u.review_count + b.review_count <> 0 THEN
         (u.review_count * u.average_stars + b.review_count * b.stars) / (u.review_count + b.review_count) END
         AS prediction
FROM cur JOIN u USING (user_id) JOIN b USING (business_id)
"""

WEIGHTED_MEAN_RMSE_SQL = f"""
SELECT count(*) AS n_reviews, CASE WHEN count(*) > 0 THEN sqrt(sum((label - prediction)^2) / count(*)) END AS rmse
FROM ({WEIGHTED_MEAN_RATING_SQL}) WHERE prediction IS NOT NULL
"""

REGRESSION_ERROR_METRICS_SQL = f"""
WITH s AS (SELECT label AS y, prediction AS p FROM ({WEIGHTED_MEAN_RATING_SQL}) WHERE prediction IS NOT NULL),
m AS (SELECT avg(y) AS my, min(y) AS lo, max(y) AS hi, count(*) AS n, avg((y-p)^2) AS mse, avg(abs(y-p)) AS mae,
             sum((y-p)^2) AS sse FROM s),
t AS (SELECT sum((y - (SELECT my FROM m))^2) AS sst FROM s)
SELECT 'mse' AS metric, mse AS value, n FROM m
UNION ALL SELECT 'rmse', sqrt(mse), n FROM m
UNION ALL SELECT 'mae', mae, n FROM m
UNION ALL SELECT 'r2', CASE WHEN lo < hi THEN 1 - sse / (SELECT sst FROM t) END, n FROM m
"""

HASH_SPLIT_SQL = f"""
SELECT review_id, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split
FROM (SELECT review_id, CAST(('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
      FROM ({CURRENT_REVIEWS_SQL}))
"""

SPLIT_REVIEWS_SQL = f"""
SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100 AS INTEGER) < 70
               THEN 'train' ELSE 'test' END AS split
FROM ({CURRENT_REVIEWS_SQL})
"""

GLOBAL_MEAN_BASELINE_SQL = f"""
WITH s AS ({SPLIT_REVIEWS_SQL}),
tr AS (SELECT count(*) AS train_rows, avg(stars) AS train_mean FROM s WHERE split = 'train')
SELECT train_rows, (SELECT count(*) FROM s WHERE split = 'test') AS test_rows, train_mean,
       (SELECT sqrt(avg((stars - train_mean)^2)) FROM s WHERE split = 'test') AS rmse
FROM tr
"""

FIRST_REVIEW_PER_PAIR_SQL = f"""
SELECT business_id, user_id, review_id, stars, useful, funny, cool FROM ({CURRENT_REVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY review_date, review_id) = 1
"""

LAST_REVIEW_PER_PAIR_SQL = f"""
SELECT business_id, user_id, review_id, stars FROM ({CURRENT_REVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY review_date DESC, review_id DESC) = 1
"""

MOST_USEFUL_REVIEWS_SQL = f"""
SELECT business_id, review_id, useful, CAST(rank AS INTEGER) AS rank FROM (
  SELECT business_id, review_id, useful, rank() OVER (PARTITION BY business_id ORDER BY useful DESC) AS rank
  FROM ({CURRENT_REVIEWS_SQL})) WHERE rank <= 1
"""

POPULAR_BUSINESS_REVIEWS_SQL = f"""
SELECT business_id, user_id, n_rows FROM (
  SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS n_rows FROM ({CURRENT_REVIEWS_SQL}))
WHERE n_rows > 200
"""

BUSINESS_RATING_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_REVIEWS_SQL}), b AS ({FIRST_BUSINESSES_SQL}),
a AS (SELECT business_id, count(*) AS n, count(DISTINCT user_id) AS nu, avg(stars) AS ms,
             sum(useful) AS useful, sum(funny) AS funny, sum(cool) AS cool FROM cur GROUP BY business_id)
SELECT b.business_id, coalesce(n, 0) AS n_reviews, coalesce(nu, 0) AS n_users, ms AS mean_stars,
       CAST(coalesce(a.useful, 0) AS BIGINT) AS useful, CAST(coalesce(a.funny, 0) AS BIGINT) AS funny,
       CAST(coalesce(a.cool, 0) AS BIGINT) AS cool, b.review_count AS profile_count, b.stars AS profile_stars
FROM b LEFT JOIN a USING (business_id)
"""

REVIEWER_RATING_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_REVIEWS_SQL}), u AS ({FIRST_PROFILES_SQL}),
a AS (SELECT user_id, count(*) AS n, count(DISTINCT business_id) AS nb, avg(stars) AS ms,
             sum(useful) AS useful, sum(funny) AS funny, sum(cool) AS cool FROM cur GROUP BY user_id)
SELECT u.user_id, coalesce(n, 0) AS n_reviews, coalesce(nb, 0) AS n_businesses, ms AS mean_stars,
       CAST(coalesce(a.useful, 0) AS BIGINT) AS useful, CAST(coalesce(a.funny, 0) AS BIGINT) AS funny,
       CAST(coalesce(a.cool, 0) AS BIGINT) AS cool, u.review_count AS profile_count, u.average_stars AS profile_stars
FROM u LEFT JOIN a USING (user_id)
"""

DENSE_ID_NUMBERING_SQL = f"""
WITH cur AS ({CURRENT_REVIEWS_SQL})
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM cur)
UNION ALL
SELECT 'business', business_id, row_number() OVER (ORDER BY business_id) - 1
FROM (SELECT DISTINCT business_id FROM cur)
"""

TARGET_USERS_SQL = f"""
SELECT DISTINCT user_id FROM ({SPLIT_REVIEWS_SQL})
WHERE split = 'test' AND user_id IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
"""

CANDIDATE_PAIRS_SQL = f"""
SELECT t.user_id, b.business_id FROM ({TARGET_USERS_SQL}) t
CROSS JOIN (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL) b
"""

RECOMMEND_BUSINESS_BY_WEIGHTED_MEAN_SQL = f"""
WITH u AS ({FIRST_PROFILES_SQL}), b AS ({FIRST_BUSINESSES_SQL}),
s AS (
  SELECT t.user_id, b.business_id,
         round(CASE WHEN u.review_count + b.review_count <> 0 THEN
           (u.review_count * u.average_stars + b.review_count * b.stars) / (u.review_count + b.review_count) END, 9)
           AS score
  FROM ({TARGET_USERS_SQL}) t JOIN u USING (user_id) CROSS JOIN b)
SELECT user_id, business_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY user_id ORDER BY score DESC) AS rank FROM s WHERE score IS NOT NULL)
WHERE rank <= 1
"""


# ---------------------------------------------------------------- popularity screening

def approx_distinct_reviewers(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business from mergeable HLL sketches (exact for small counts).

    Sketches have a fixed size, so a business holding a large share of all reviews costs one sketch per map
    task rather than a shuffled row per distinct reviewer.
    """
    return common.reviews(spark, root).groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("reviewers_estimate"))
