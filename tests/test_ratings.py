import pytest
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.plans import ratings as P
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (P.weighted_mean_rating, P.WEIGHTED_MEAN_RATING_SQL),
    (P.weighted_mean_rmse, P.WEIGHTED_MEAN_RMSE_SQL),
    (P.regression_error_metrics, P.REGRESSION_ERROR_METRICS_SQL),
    (P.hash_split, P.HASH_SPLIT_SQL),
    (P.global_mean_baseline, P.GLOBAL_MEAN_BASELINE_SQL),
    (P.first_review_per_pair, P.FIRST_REVIEW_PER_PAIR_SQL),
    (P.last_review_per_pair, P.LAST_REVIEW_PER_PAIR_SQL),
    (P.most_useful_reviews, P.MOST_USEFUL_REVIEWS_SQL),
    (P.popular_business_reviews, P.POPULAR_BUSINESS_REVIEWS_SQL),
    (P.business_rating_summary, P.BUSINESS_RATING_SUMMARY_SQL),
    (P.reviewer_rating_summary, P.REVIEWER_RATING_SUMMARY_SQL),
    (P.dense_id_numbering, P.DENSE_ID_NUMBERING_SQL),
    (P.candidate_pairs, P.CANDIDATE_PAIRS_SQL),
    (P.recommend_business_by_weighted_mean, P.RECOMMEND_BUSINESS_BY_WEIGHTED_MEAN_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), duck(root), sql)


def test_weighted_mean_fixture(spark):
    # Small invented profiles and reviews.
    users = spark.createDataFrame([("u1", 10, 4.0), ("u2", 30, 2.0), ("u3", 0, 0.0)],
                                  "user_id string, review_count long, average_stars double")
    biz = spark.createDataFrame([("b1", 10, 3.0), ("b2", 30, 5.0), ("b3", 0, 0.0)],
                                "business_id string, review_count long, stars double")
    rev = spark.createDataFrame(
        [("r1", "u1", "b1", 5), ("r2", "u2", "b1", 2), ("r3", "u1", "b2", 4), ("r4", "u1", "b1", 1),
         ("r5", "u9", "b2", 3)], "review_id string, user_id string, business_id string, stars long")
    scored = R.weighted_mean_rating(rev, users, biz)
    got = {r.review_id: r.prediction for r in scored.collect()}
    assert got == {"r1": 3.5, "r2": 2.25, "r3": 4.75, "r4": 3.5}
    assert round(R.rmse_with_epsilon(scored).first().rmse, 6) == 1.510381
    assert round(R.rmse_with_epsilon(scored, 0.0001).first().rmse, 6) == 1.510362


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("review_id"))
    a = {r.review_id: r.split for r in R.with_split(df).collect()}
    b = {r.review_id: r.split for r in R.with_split(df.repartition(7)).collect()}
    assert a == b and set(a.values()) == {"train", "test"}


def test_r2_null_when_labels_equal(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    got = {r.metric: r.value for r in R.regression_error(df).collect()}
    assert got["r2"] is None and got["mse"] == 1.0 and got["mae"] == 1.0


def test_als_beats_mean_with_regularisation(spark):
    root = data_root("sf0.01")
    als = P.als_rating_job(spark, root, reg=0.1).first()
    base = P.global_mean_baseline(spark, root).first()
    assert als.scored_rows <= als.test_rows and als.rmse < base.rmse


def test_als_top_k_shape(spark):
    recs = P.als_top_k_recommendations(spark, data_root("sf0.001"), k=3)
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("business_id").alias("d"))
    assert per_user.where("n <> d").count() == 0
    assert recs.where(F.isnan("prediction")).count() == 0
