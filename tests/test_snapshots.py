import tempfile

from pyspark.sql import types as T

from revlens.operators.dedup import merge_latest
from revlens.sources import snapshots
from revlens.sources.upserts import upsert_latest

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("ver", T.StringType())])


def test_commit_is_idempotent_and_latest_wins(spark):
    table = tempfile.mkdtemp(prefix="revlens-snap-") + "/t"
    assert snapshots.read_current(spark, table, SCHEMA).count() == 0
    assert snapshots.commit(spark.createDataFrame([("a", "1", "01")], SCHEMA), table, 0)
    assert not snapshots.commit(spark.createDataFrame([("z", "9", "99")], SCHEMA), table, 0)
    assert snapshots.commit(spark.createDataFrame([("b", "2", "02")], SCHEMA), table, 1)
    assert [r.k for r in snapshots.read_current(spark, table, SCHEMA).collect()] == ["b"]
    assert snapshots.latest_version(spark, table) == 1


def test_upsert_rules(spark):
    table = tempfile.mkdtemp(prefix="revlens-snap-") + "/t"
    snapshots.commit(spark.createDataFrame([("a", "old", "05"), ("b", "keep", "09")], SCHEMA), table, 0)
    batch = spark.createDataFrame(
        [("a", "newer", "07"), ("b", "stale", "03"), ("c", "first", "02"), ("c", "second", "04")], SCHEMA)
    once = {r.k: r.v for r in upsert_latest(spark, table, batch, "k", "ver", SCHEMA).collect()}
    assert once == {"a": "newer", "b": "keep", "c": "second"}
    twice = {r.k: r.v for r in upsert_latest(spark, table, batch, "k", "ver", SCHEMA).collect()}
    assert twice == once


def test_merge_latest_ignores_older_versions(spark):
    target = spark.createDataFrame([("a", "t", "5")], SCHEMA)
    batch = spark.createDataFrame([("a", "b", "4")], SCHEMA)
    assert [r.v for r in merge_latest(target, batch, "k", "ver").collect()] == ["t"]


def test_update_commits_read_latest_row_per_key(spark):
    from revlens.streaming.reviews import commit_updates, latest_updates

    table = tempfile.mkdtemp(prefix="revlens-snap-") + "/t"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    commit = commit_updates(table)
    commit(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    commit(spark.createDataFrame([("a", 3)], schema), 1)
    commit(spark.createDataFrame([("a", 99)], schema), 1)
    got = {r.k: r.n for r in latest_updates(spark, table, schema, ["k"]).collect()}
    assert got == {"a": 3, "b": 1}
