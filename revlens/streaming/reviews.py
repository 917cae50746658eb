"""Structured Streaming jobs over the review collection arriving in load (``_id``) order.

Every job takes the folder the documents land in, a sink folder and a checkpoint folder; rerunning a job with
the same checkpoint resumes where it stopped. Queries run with ``trigger(availableNow=True)``: they process
what has landed, in micro-batches, and stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.dedup import last_per_key
from revlens.sources import schemas, snapshots
from revlens.sources.ingest import quarantined_reviews, valid_reviews
from revlens.sources.upserts import upsert_latest


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Documents landing as Parquet files in ``source``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source))


def run_until_caught_up(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest-_id row of each review_id among the rows of one partition."""
    found = list(batches)
    if not found:
        return
    rows = pa.Table.from_batches(found).sort_by("loaded_id")
    rows = rows.append_column("place", pa.array(range(rows.num_rows), pa.int64()))
    first = rows.group_by("review_id").aggregate([("place", "min")])["place_min"]
    yield from rows.take(first).drop_columns("place").to_batches()


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, quarantine: str) -> DataFrame:
    """Append each review once, at its first valid arrival; invalid rows go to ``quarantine``.

    Each micro-batch is first cut to one row per review_id, its smallest _id; Spark's streaming deduplication then
    drops the ids emitted before. Those ids live in the checkpointed state store, so a restart neither re-emits nor
    loses rows, and the file sink's commit log makes the append exactly-once.
    """
    raw = read_stream(spark, source, schemas.REVIEW)
    run_until_caught_up(quarantined_reviews(raw).writeStream.format("parquet").option("path", quarantine),
         f"{checkpoint}/quarantine")
    arrivals = valid_reviews(raw).select(*schemas.CLEAN_REVIEW.fieldNames()).repartition("review_id")
    emitted = arrivals.mapInArrow(_first_arrivals, schemas.CLEAN_REVIEW).dropDuplicates(["review_id"])
    run_until_caught_up(emitted.writeStream.format("parquet").outputMode("append").option("path", sink), f"{checkpoint}/dedup")
    return spark.read.schema(schemas.CLEAN_REVIEW).parquet(sink)


def upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep the clean review table at ``table`` current: each micro-batch's valid rows are merged by review_id,
    the larger _id winning. The batch id numbers the snapshot, so a replayed batch changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table, valid_reviews(batch), "review_id", "loaded_id",
                      schemas.CLEAN_REVIEW, version=batch_id + 1)

    if snapshots.latest_version(spark, table) is None:
        snapshots.commit(spark.createDataFrame([], schemas.CLEAN_REVIEW), table, 0)
    raw = read_stream(spark, source, schemas.REVIEW)
    run_until_caught_up(raw.writeStream.foreachBatch(merge), checkpoint)
    return snapshots.read_current(spark, table, schemas.CLEAN_REVIEW)


def commit_updates(table: str):
    """A foreachBatch function committing a batch's updated rows as snapshot ``batch_id`` of ``table``."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        snapshots.commit(batch.withColumn("_version", F.lit(batch_id).cast("long")), table, batch_id)

    return commit


def latest_updates(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current rows of an update-committed table: per key the row of the latest batch."""
    with_version = T.StructType(schema.fields + [T.StructField("_version", T.LongType())])
    rows = snapshots.read_all(spark, table, with_version)
    return last_per_key(rows, keys, "_version").select(*schema.fieldNames())


BUSINESS_TOTALS = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("n_reviews", T.LongType()),
    T.StructField("stars_sum", T.LongType()),
])


def business_totals_stream(spark: SparkSession, emitted: str, table: str, checkpoint: str) -> DataFrame:
    """Running review count and star sum per business over the deduplicated review stream at ``emitted``.

    The totals live in the state store, which emits the full running totals of the businesses a micro-batch
    touched; only those rows are committed, versioned by batch id, so a micro-batch costs its own size and a
    replayed one is a no-op. Readers keep each business's latest row.
    """
    stream = spark.readStream.schema(schemas.CLEAN_REVIEW).parquet(emitted)
    totals = stream.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                                F.sum("stars").alias("stars_sum"))
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(commit_updates(table)), checkpoint)
    out = latest_updates(spark, table, BUSINESS_TOTALS, ["business_id"])
    return out.withColumn("mean_stars", F.col("stars_sum") / F.col("n_reviews"))


WEEK_COUNTS = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("n_reviews", T.LongType()),
])


def late_window_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              watermark: str = "30 days") -> DataFrame:
    """Reviews per business and review week (weeks start on Monday) with a watermark on the review date.

    Rows whose review date is older than the watermark (the latest review date seen, minus ``watermark``)
    arrive too late and are dropped; a review_id repeated within the watermark is counted once. Each
    micro-batch commits the week counts it updated; readers keep the latest count per business and week.
    """
    raw = read_stream(spark, source, schemas.REVIEW)
    rows = valid_reviews(raw).withColumn("event_time", F.col("review_date").cast("timestamp"))
    rows = rows.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["review_id"])
    counts = rows.groupBy(F.window("event_time", "7 days", "7 days", "4 days").alias("w"), "business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"))
    counts = counts.select("business_id", F.to_date(F.col("w.start")).alias("week_start"), "n_reviews")

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(commit_updates(table)), checkpoint)
    return latest_updates(spark, table, WEEK_COUNTS, ["business_id", "week_start"])
