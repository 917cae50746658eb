import pytest
from pyspark.sql import functions as F

from revlens.sources import ingest
from tests.oracle import assert_same, duck

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    from tests.conftest import data_root

    return data_root(request.param)


@pytest.mark.parametrize("job, sql", [
    (ingest.ingest_reviews, ingest.INGEST_REVIEWS_SQL),
    (ingest.ingest_reviewers, ingest.INGEST_REVIEWERS_SQL),
    (ingest.ingest_businesses, ingest.INGEST_BUSINESSES_SQL),
    (ingest.ingest_checkins, ingest.INGEST_CHECKINS_SQL),
    (ingest.ingest_tips, ingest.INGEST_TIPS_SQL),
    (ingest.ingest_network, ingest.INGEST_NETWORK_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_ingest_matches_sql(spark, root, job, sql):
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_rerun_replaces(spark, root):
    first = ingest.ingest_reviews(spark, root).count()
    assert ingest.ingest_reviews(spark, root).count() == first


def test_review_validity_rules(spark):
    rows = [
        ("a1", "r1", "u1", "b1", 5, "2015-01-02"),
        ("a2", "r2", None, "b1", 5, "2015-01-02"),
        ("a3", "r3", "u1", "b1", 6, "2015-01-02"),
        ("a4", "r4", "u1", "b1", 3, "2016-02-30"),
        ("a5", "r5", "u1", "b1", 3, "2015/03/04"),
        ("a6", "r1", "u1", "b1", 4, "2015-01-02"),
        ("a0", "r1", "u1", "b1", 1, "2015-01-02"),
    ]
    df = spark.createDataFrame(rows, "_id string, review_id string, user_id string, business_id string, "
                                     "stars long, date string")
    df = df.select("*", F.lit("t").alias("text"), *[F.lit(0).cast("long").alias(c) for c in
                                                     ("useful", "funny", "cool")], F.lit("review").alias("type"))
    cur = {r.review_id: r for r in ingest.current_reviews(df).collect()}
    assert set(cur) == {"r1"}
    assert cur["r1"].loaded_id == "a6" and cur["r1"].stars == 4
    reasons = {r._id: r.reason for r in ingest.quarantined_reviews(df).collect()}
    assert reasons == {"a2": "missing user_id", "a3": "stars out of range", "a4": "bad date", "a5": "bad date"}


def test_checkin_entry_rules(spark):
    # Made-up check-in documents with well-formed and malformed weekly entries.
    checkin = spark.createDataFrame([
        ("c1", "b1", ["Sun-0:2", "Sat-23:1", "Sun-0:3", "Mon-08:1", "sat-3:1", "Tue-24:1", "Wed-5:0", " Thu-5:1",
                      "Fri-5:", "Fri-5:x", ""]),
        ("c0", "b1", ["Mon-1:100"]),
        ("c2", "b2", None),
        ("c3", "b9", ["Mon-1:1"]),
    ], "_id string, business_id string, time array<string>").withColumn("type", F.lit("checkin"))
    business = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    entries = ingest.checkin_entries(checkin, business)
    parsed = {(r.business_id, r.day, r.hour): r.checkins for r in ingest.parsed_checkins(entries).collect()}
    assert parsed == {("b1", 0, 0): 5, ("b1", 6, 23): 1}
    bad = sorted(r.entry for r in ingest.malformed_checkins(entries).collect())
    assert bad == sorted(["Mon-08:1", "sat-3:1", "Tue-24:1", "Wed-5:0", " Thu-5:1", "Fri-5:", "Fri-5:x", ""])


def test_checkin_counts_may_fill_a_bigint(spark):
    # Made-up entries: the largest counts and a trailing line break.
    entries = ["Mon-5:1234567890123456789", "Mon-6:99999999999999999999", "Mon-7:3\n"]
    checkin = spark.createDataFrame([("c1", "b1", entries, "checkin")], "_id string, business_id string, time array<string>, type string")
    business = spark.createDataFrame([("b1",)], "business_id string")
    found = ingest.checkin_entries(checkin, business)
    assert [r.checkins for r in ingest.parsed_checkins(found).collect()] == [1234567890123456789]
    assert sorted(r.entry for r in ingest.malformed_checkins(found).collect()) == entries[1:]
