import pytest
from pyspark.sql import functions as F

from revlens.operators import features as FE
from revlens.plans import features as P
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (P.top_categories, P.TOP_CATEGORIES_SQL),
    (P.business_category_flags, P.BUSINESS_CATEGORY_FLAGS_SQL),
    (P.user_category_profile, P.USER_CATEGORY_PROFILE_SQL),
    (P.user_centroid, P.USER_CENTROID_SQL),
    (P.business_weighted_votes, P.BUSINESS_WEIGHTED_VOTES_SQL),
    (P.checkin_histogram, P.CHECKIN_HISTOGRAM_SQL),
    (P.top_checkin_buckets, P.TOP_CHECKIN_BUCKETS_SQL),
    (P.user_feature_table, P.USER_FEATURE_TABLE_SQL),
    (P.business_feature_table, P.BUSINESS_FEATURE_TABLE_SQL),
    (P.feature_vectors, P.FEATURE_VECTORS_SQL),
    (P.training_matrix, P.TRAINING_MATRIX_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), duck(root), sql)


@pytest.fixture(scope="module")
def small(spark):
    # Small invented profiles, businesses, reviews and check-ins.
    users = spark.createDataFrame(
        [("u1", 10, 4.0, 3, 0, 1), ("u2", 30, 2.0, 1, 0, 1), ("u3", 0, 0.0, 0, 0, 0)],
        "user_id string, review_count long, average_stars double, useful long, funny long, cool long")
    biz = spark.createDataFrame(
        [("b1", 10, 3.0, 33.0, -112.0, ["Food", "Bars"], 1), ("b2", 30, 5.0, 35.0, -114.0, ["Food"], 1),
         ("b3", 0, 0.0, 36.0, -115.0, None, None)],
        "business_id string, review_count long, stars double, latitude double, longitude double, "
        "categories array<string>, is_open long")
    rev = spark.createDataFrame(
        [("r1", "u1", "b1", 5, 4, 2, 0, "2015-01-01"), ("r2", "u2", "b1", 2, 0, 1, 2, "2015-01-02"),
         ("r3", "u1", "b2", 4, 1, 0, 3, "2015-01-03"), ("r4", "u1", "b1", 1, 9, 9, 9, "2015-01-04"),
         ("r5", "u9", "b2", 3, 5, 5, 5, "2015-01-05")],
        "review_id string, user_id string, business_id string, stars long, useful long, funny long, cool long, "
        "d string").withColumn("review_date", F.to_date("d"))
    parsed = spark.createDataFrame(
        [("b1", 6, 0, 2), ("b1", 0, 5, 1), ("b1", 5, 20, 10), ("b1", 1, 6, 4), ("b2", 2, 9, 1), ("b2", 0, 3, 1)],
        "business_id string, day int, hour int, checkins long")
    return users, biz, rev, parsed


def test_small_category_features(small):
    users, biz, rev, _ = small
    top = FE.top_categories(biz, 2)
    assert [(r.category, r.n_entries) for r in top.orderBy("rank").collect()] == [("Food", 2), ("Bars", 1)]
    flags = {r.business_id: r.cates for r in FE.category_flags(biz, top, 2).collect()}
    assert flags == {"b1": [1, 1, 2], "b2": [1, 0, 1], "b3": [0, 0, 0]}
    pairs = FE.reviewed_pairs(rev, biz)
    prof = {r.user_id: r.cates for r in FE.user_category_profile(users, pairs, FE.category_flags(biz, top, 2), 2)
            .collect()}
    assert prof == {"u1": [2, 1, 2], "u2": [1, 1, 2], "u3": [0, 0, 0]}
    cen = {r.user_id: (r.latitude, r.longitude, r.loc_num) for r in FE.user_centroid(users, pairs, biz).collect()}
    assert cen == {"u1": (34.0, -113.0, 2), "u2": (33.0, -112.0, 1), "u3": (None, None, 0)}


def test_small_votes_and_checkins(small):
    users, biz, rev, parsed = small
    votes = {r.business_id: r.votes for r in FE.weighted_votes(FE.first_review_per_pair(rev), users).collect()}
    assert votes == {"b1": [3.0, 0.0, 1.0], "b2": [1.0, 0.0, 3.0]}
    hist = {(r.business_id, r.bucket): r.checkins for r in FE.checkin_histogram(parsed).collect()}
    assert hist == {("b1", 0): 3, ("b1", 6): 4, ("b1", 14): 10, ("b2", 0): 1, ("b2", 6): 1}
    ck = {r.business_id: r.ckins for r in FE.top_checkin_buckets(parsed, biz, 2).collect()}
    assert ck == {"b1": [3, 4], "b2": [1, 1], "b3": [0, 0]}


def test_vectors_keep_negatives_unless_asked(small):
    users, biz, rev, parsed = small
    bt = FE.business_feature_table(biz, users, rev, parsed, 2, 2)
    ut = FE.user_feature_table(users, biz, rev, 2)
    vec = {(r.side, r.id): r.features for r in FE.feature_vectors(ut, bt).collect()}
    assert vec[("business", "b1")][1] == -112.0
    dropped = {(r.side, r.id): r.features for r in FE.feature_vectors(ut, bt, drop_negative=True).collect()}
    assert dropped[("business", "b1")][1] == 0.0
