import pyarrow as pa

from revlens.sources import schemas
from revlens.streaming.reviews import _first_arrivals, dedup_stream
from revlens.workspace import fresh_dir


def made_up(_id, review_id, text, stars=4):
    """A raw review invented for the test."""
    known = {"_id": _id, "review_id": review_id, "text": text, "stars": stars, "user_id": "u", "business_id": "b",
             "date": "2017-01-02", "useful": 0, "funny": 0, "cool": 0, "type": "review"}
    return tuple(known.get(c) for c in schemas.REVIEW.fieldNames())


def test_one_pass_over_a_partition_finds_the_first_row_of_every_review():
    parts = [{"review_id": ["a", "b", "a"], "loaded_id": ["3", "2", "1"], "text": ["late", "only", None]},
             {"review_id": ["c", "c"], "loaded_id": ["5", "4"], "text": ["late", "first"]}]
    kept = pa.Table.from_batches(_first_arrivals(iter([pa.RecordBatch.from_pydict(p) for p in parts]))).to_pylist()
    assert sorted((r["review_id"], r["loaded_id"], r["text"]) for r in kept) == [("a", "1", None), ("b", "2", "only"), ("c", "4", "first")]
    assert list(_first_arrivals(iter([]))) == []


def test_reviews_are_appended_once_across_batches_and_restarts(spark):
    base = fresh_dir(spark, "test_streams")
    arrivals = [[made_up("02", "a", "second"), made_up("01", "a", "first"), made_up("03", "b", "bad", stars=9)],
                [made_up("04", "a", "again"), made_up("05", "b", "valid"), made_up("05", "b", "valid")]]
    for rows in arrivals:
        spark.createDataFrame(rows, schemas.REVIEW).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        kept = dedup_stream(spark, f"{base}/landing", f"{base}/sink", f"{base}/checkpoint", f"{base}/quarantine")
    assert sorted((r.review_id, r.text, r.loaded_id) for r in kept.collect()) == [("a", "first", "01"), ("b", "valid", "05")]
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
