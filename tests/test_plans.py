"""Plan properties that keep the jobs fast on large inputs."""

import contextlib
import io
import re

import pytest

from revlens.plans import features, ratings
from tests.conftest import data_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [ratings.weighted_mean_rating, ratings.business_rating_summary,
                                 features.training_matrix, ratings.approx_distinct_reviewers],
                         ids=lambda f: f.__name__)
def test_review_text_is_not_scanned_by_rating_jobs(spark, job):
    plan = plan_of(job(spark, data_root("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    review_scans = [s for s in schemas if "review_id" in s]
    assert review_scans and all("text:" not in s for s in review_scans)


def test_review_validity_reaches_the_scan(spark):
    plan = plan_of(ratings.weighted_mean_rating(spark, data_root("sf0.001")))
    assert "IsNotNull(review_id)" in plan and "GreaterThanOrEqual(stars,1)" in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(ratings.most_useful_reviews(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_recommendation_pairs_are_not_shuffled(spark):
    plan = plan_of(ratings.recommend_business_by_weighted_mean(spark, data_root("sf0.001")))
    window_part = plan.split("BroadcastNestedLoopJoin")[0]
    assert "Exchange" not in window_part
