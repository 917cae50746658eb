"""Structured Streaming jobs over check-in documents and follow links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.features import checkin_histogram
from revlens.sources import schemas, snapshots
from revlens.sources.ingest import checkin_entries, malformed_checkins, parsed_checkins
from revlens.streaming.reviews import commit_updates, run_until_caught_up, latest_updates, read_stream

HISTOGRAM = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("bucket", T.IntegerType()),
    T.StructField("checkins", T.LongType()),
])

QUARANTINED_ENTRY = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("loaded_id", T.StringType()),
    T.StructField("entry", T.StringType()),
])


def checkin_histogram_stream(spark: SparkSession, source: str, business: DataFrame, table: str,
                             quarantine: str, checkpoint: str) -> DataFrame:
    """The 15-bucket check-in histogram per business, a newer document replacing a business's older entries.

    The state store keeps each business's latest document (largest _id). After every micro-batch the updated
    businesses' histograms are recomputed from their latest documents (known businesses, valid entries) and
    replace their rows in the snapshot table; their malformed entries are written to ``quarantine``.
    """
    raw = read_stream(spark, source, schemas.CHECKIN).where(F.col("business_id").isNotNull())
    latest = raw.groupBy("business_id").agg(F.max_by(F.struct("_id", "time"), "_id").alias("d")).select(
        "business_id", F.col("d._id").alias("_id"), F.col("d.time").alias("time"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        entries = checkin_entries(batch, business).cache()
        snapshots.commit(malformed_checkins(entries), f"{quarantine}", batch_id)
        fresh = checkin_histogram(parsed_checkins(entries))
        current = snapshots.read_current(s, table, HISTOGRAM)
        kept = current.join(batch.select("business_id"), "business_id", "left_anti")
        snapshots.commit(kept.unionByName(fresh.select(*HISTOGRAM.fieldNames())), table, batch_id)
        entries.unpersist()

    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return snapshots.read_current(spark, table, HISTOGRAM)


DEGREES = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("in_degree", T.LongType()),
    T.StructField("out_degree", T.LongType()),
])


def edge_degrees_stream(spark: SparkSession, source: str, vertices: DataFrame, table: str, quarantine: str,
                        checkpoint: str) -> DataFrame:
    """In- and out-degrees kept current while links arrive; links with an end outside ``vertices`` are
    quarantined. Totals live in the state store; each micro-batch commits the totals of the vertices it touched,
    and readers keep each vertex's latest row."""
    links = read_stream(spark, source, schemas.NETWORK_EDGE)
    ids = vertices.select("id").distinct()
    checked = (links.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_s")), "src", "left")
               .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d")), "dst", "left"))
    ok = F.col("_s").isNotNull() & F.col("_d").isNotNull()
    bad = checked.where(~ok).select(
        "src", "dst", F.when(F.col("_s").isNull(), F.lit("unknown src")).otherwise(F.lit("unknown dst"))
        .alias("reason"))
    run_until_caught_up(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")

    ends = checked.where(ok).select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    totals = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                    F.sum("o").cast("bigint").alias("out_degree"))

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(commit_updates(table)), f"{checkpoint}/degrees")
    return latest_updates(spark, table, DEGREES, ["id"])
