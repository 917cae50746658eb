import math

import pytest
from pyspark.sql import functions as F

from revlens.plans import backtests as B
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_backtest_of_means_matches_sql(spark, sf):
    got = B.rating_backtest_by_year(spark, data_root(sf), max_iter=1).cache()
    assert_same(got.where("method <> 'factorisation'"), duck(data_root(sf)), B.RATING_BACKTEST_BY_MEANS_SQL)
    per_year = got.groupBy("year").agg(F.count("*").alias("n"), F.count_distinct("history_rows", "test_rows").alias("d"))
    assert per_year.where("n <> 3 or d <> 1").count() == 0
    assert all(math.isfinite(r.rmse) and r.rmse <= 4 for r in got.collect())


def test_history_is_what_came_before(spark):
    # Ratings made up for the test: (year, user, business, stars).
    rows = [(2001, 1, 1, 5.0), (2001, 2, 2, 1.0), (2003, 1, 2, 4.0), (2003, 3, 1, 2.0), (2004, 3, 2, 3.0)]
    got = B.predicted_from_history(spark.createDataFrame(rows, "year int, user_idx int, business_idx int, rating double"))
    assert sorted(map(tuple, got.collect())) == [(2003, 1, 2, 4.0, 2, 3.0, 3.0), (2004, 3, 2, 3.0, 4, 3.0, 7 / 3)]


def test_shortlists_of_a_small_table(spark):
    # Votes and predictions made up for the test; c has no votes, and two reviews of b tie.
    rows = [("a", 3, 0.1), ("a", 0, 0.9), ("a", 1, 0.5), ("b", 2, 0.7), ("b", 0, 0.7), ("c", 0, 0.3)]
    scored = spark.createDataFrame(rows, "business_id string, label long, prediction double")
    got = {(r.k, r.voted_only): (r.businesses, r.shortlisted, r.hits, r.hit_rate) for r in B.shortlist_quality(scored, (1, 3)).collect()}
    assert got == {(1, False): (2, 3, 1, 0.5), (1, True): (2, 1, 1, 0.5), (3, False): (2, 5, 2, 1.0), (3, True): (2, 3, 2, 1.0)}
    none = B.shortlist_quality(scored.where("business_id = 'c'"), (1,)).collect()
    assert [(r.businesses, r.shortlisted, r.hits, r.hit_rate) for r in none] == [(0, 0, 0, None)] * 2


def test_both_usefulness_models_are_judged(spark):
    got = B.usefulness_shortlist_quality(spark, data_root("sf0.001")).collect()
    assert len({(r.model, r.k, r.voted_only) for r in got}) == len(got) == 12
    assert len({r.businesses for r in got}) == 1 and all(0 <= r.hits <= r.businesses for r in got)
