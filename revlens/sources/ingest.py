"""Ingest jobs: raw collections in, clean tables and quarantine tables out.

Each ``*_table`` function is a pure DataFrame transformation; each ``ingest_*`` job reads a folder of raw
tables, writes its clean table (replacing an earlier run's) and returns it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import CHECKIN_ENTRY, checkin_day, strict_date
from revlens.operators.dedup import first_per_key, last_per_key
from revlens.sources.tables import load
from revlens.workspace import output_dir, write_table

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "review_date", "text", "useful", "funny",
                  "cool", "loaded_id"]


# ---------------------------------------------------------------- reviews

def review_problem(review: DataFrame) -> F.Column:
    """Why a raw review row is invalid, or null when it is valid."""
    return (
        F.when(F.col("review_id").isNull(), F.lit("missing review_id"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("business_id").isNull(), F.lit("missing business_id"))
        .when(F.col("stars").isNull(), F.lit("missing stars"))
        .when(~F.col("stars").between(1, 5), F.lit("stars out of range"))
        .when(strict_date("date").isNull(), F.lit("bad date"))
    )


def is_valid_review() -> F.Column:
    """The validity test as a conjunction, so its null and range checks reach the Parquet scan."""
    return (F.col("review_id").isNotNull() & F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
            & F.col("stars").isNotNull() & (F.col("stars") >= 1) & (F.col("stars") <= 5)
            & strict_date("date").isNotNull())


def valid_reviews(review: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Valid raw rows in the clean layout, one per loaded document (repeats and re-loads not yet collapsed).

    ``columns`` selects the clean columns to keep; leaving out ``text`` keeps it out of the scan.
    """
    clean = {
        "review_id": F.col("review_id"), "user_id": F.col("user_id"), "business_id": F.col("business_id"),
        "stars": F.col("stars"), "review_date": strict_date("date"), "text": F.col("text"),
        "useful": F.col("useful"), "funny": F.col("funny"), "cool": F.col("cool"), "loaded_id": F.col("_id"),
    }
    keep = list(dict.fromkeys(["review_id", *columns, "loaded_id"]))
    return review.where(is_valid_review()).select(*[clean[c].alias(c) for c in keep])


def quarantined_reviews(review: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with the reason they were rejected."""
    return review.withColumn("reason", review_problem(review)).where(F.col("reason").isNotNull())


def current_reviews(review: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """The current clean review table: valid rows, per review_id the one loaded last (largest _id).

    The pick carries whole rows, which Catalyst cannot prune afterwards, so callers that need fewer columns
    name them in ``columns``.
    """
    cols = [c for c in REVIEW_COLUMNS if c in columns or c == "review_id"]
    return last_per_key(valid_reviews(review, cols), ["review_id"], "loaded_id").select(*cols)


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Load raw reviews, quarantine invalid rows, collapse repeats and re-loads; write the clean table."""
    review = load(spark, root, "review")
    out = output_dir(spark, root, "ingest_reviews")
    write_table(quarantined_reviews(review), f"{out}/quarantine")
    return write_table(current_reviews(review), f"{out}/review")


# ---------------------------------------------------------------- profiles

def first_profiles(reviewer: DataFrame, columns=None) -> DataFrame:
    """Per user_id the first loaded profile (smallest _id); rows without user_id are left out.

    ``columns`` limits the raw columns carried (the pick keeps whole rows, which cannot be pruned later).
    """
    rows = reviewer.where(F.col("user_id").isNotNull())
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["_id", "user_id", *columns]))
    return first_per_key(rows, ["user_id"], "_id")


def profile_table(reviewer: DataFrame) -> DataFrame:
    return first_profiles(reviewer).select(
        "user_id", "name", "review_count", "average_stars", "useful", "funny", "cool", "fans",
        strict_date("member_since").alias("member_since"), "elite",
    )


def ingest_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Load user profiles, quarantine rows without user_id, keep each user's first profile document."""
    reviewer = load(spark, root, "reviewer")
    out = output_dir(spark, root, "ingest_reviewers")
    write_table(reviewer.where(F.col("user_id").isNull()).withColumn("reason", F.lit("missing user_id")),
                f"{out}/quarantine")
    return write_table(profile_table(reviewer), f"{out}/reviewer")


def first_businesses(business: DataFrame, columns=None) -> DataFrame:
    """Per business_id the first loaded document (smallest _id); ``columns`` limits the raw columns carried."""
    rows = business.where(F.col("business_id").isNotNull())
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["_id", "business_id", *columns]))
    return first_per_key(rows, ["business_id"], "_id")


def open_flag(is_open: F.Column) -> F.Column:
    """0 when ``is_open`` is 0 or null, else 1."""
    return F.when(F.coalesce(is_open, F.lit(0)) == 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint")


def business_table(business: DataFrame) -> DataFrame:
    return first_businesses(business).select(
        "business_id", "name", "city", "state", "latitude", "longitude", "stars", "review_count",
        open_flag(F.col("is_open")).alias("open"), "categories",
    )


def ingest_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Load business profiles, keep each business's first document and normalise the open flag."""
    out = output_dir(spark, root, "ingest_businesses")
    return write_table(business_table(load(spark, root, "business")), f"{out}/business")


# ---------------------------------------------------------------- check-ins

def checkin_entries(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """One row per entry of the last check-in document of each known business, with its parse.

    ``day``, ``hour`` and ``checkins`` are null for a malformed entry.
    """
    last = last_per_key(checkin.where(F.col("business_id").isNotNull()), ["business_id"], "_id")
    known = last.join(business.select("business_id").distinct(), "business_id", "left_semi")
    entries = known.select("business_id", F.col("_id").alias("loaded_id"), F.explode("time").alias("entry"))
    count = F.regexp_extract("entry", CHECKIN_ENTRY, 3).try_cast("bigint")
    ok = F.coalesce(F.col("entry").rlike(CHECKIN_ENTRY) & count.isNotNull(), F.lit(False))
    return entries.select(
        "business_id", "loaded_id", "entry",
        F.when(ok, checkin_day(F.col("entry"))).alias("day"),
        F.when(ok, F.regexp_extract("entry", CHECKIN_ENTRY, 2).cast("int")).alias("hour"),
        F.when(ok, count).alias("checkins"),
    )


def parsed_checkins(entries: DataFrame) -> DataFrame:
    """One row per business, day and hour; entries repeating a slot add up."""
    return (entries.where(F.col("day").isNotNull())
            .groupBy("business_id", "day", "hour").agg(F.sum("checkins").alias("checkins")))


def malformed_checkins(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("day").isNull()).select("business_id", "loaded_id", "entry")


def ingest_checkins(spark: SparkSession, root: str) -> DataFrame:
    """Parse weekly check-in entries into (business, day, hour, count) rows, quarantining malformed ones."""
    entries = checkin_entries(load(spark, root, "checkin"), load(spark, root, "business")).cache()
    out = output_dir(spark, root, "ingest_checkins")
    write_table(malformed_checkins(entries), f"{out}/quarantine")
    result = write_table(parsed_checkins(entries), f"{out}/checkin")
    entries.unpersist()
    return result


# ---------------------------------------------------------------- tips

def tip_table(tip: DataFrame) -> DataFrame:
    """One row per tip document (rows sharing an _id are copies), dates parsed."""
    return tip.dropDuplicates(["_id"]).select(
        F.col("_id").alias("tip_id"), "user_id", "business_id", "text", strict_date("date").alias("tip_date"),
        "likes",
    )


def ingest_tips(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "ingest_tips")
    return write_table(tip_table(load(spark, root, "tip")), f"{out}/tip")


# ---------------------------------------------------------------- follow graph

def clean_links(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Links whose two ends are both vertices; self-links and parallel repeats are kept."""
    ids = vertices.select(F.col("id")).distinct()
    src_ok = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return src_ok.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def rejected_links(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    ids = vertices.select("id").distinct()
    bad_src = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti").select(
        "src", "dst", F.lit("unknown src").alias("reason"))
    src_ok = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    bad_dst = src_ok.join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").select(
        "src", "dst", F.lit("unknown dst").alias("reason"))
    return bad_src.unionByName(bad_dst)


def ingest_network(spark: SparkSession, root: str) -> DataFrame:
    """Load vertices and directed links, quarantine links with an unknown end, write both tables."""
    vertices = load(spark, root, "network_user")
    edges = load(spark, root, "network_edge")
    out = output_dir(spark, root, "ingest_network")
    write_table(vertices, f"{out}/vertices")
    write_table(rejected_links(edges, vertices), f"{out}/quarantine")
    return write_table(clean_links(edges, vertices), f"{out}/edges")


# ---------------------------------------------------------------- the same results in SQL (DuckDB, tables as views), for tests

CURRENT_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS review_date,
       text, useful, funny, cool, _id AS loaded_id
FROM review
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  AND stars BETWEEN 1 AND 5
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id DESC) = 1
"""

INGEST_REVIEWS_SQL = CURRENT_REVIEWS_SQL

FIRST_PROFILES_SQL = """
SELECT * FROM reviewer WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _id) = 1
"""

INGEST_REVIEWERS_SQL = f"""
SELECT user_id, name, review_count, average_stars, useful, funny, cool, fans,
       CASE WHEN regexp_full_match(member_since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(member_since, '%Y-%m-%d') AS DATE) END AS member_since, elite
FROM ({FIRST_PROFILES_SQL})
"""

FIRST_BUSINESSES_SQL = """
SELECT * FROM business WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY _id) = 1
"""

INGEST_BUSINESSES_SQL = f"""
SELECT business_id, name, city, state, latitude, longitude, stars, review_count,
       CAST(CASE WHEN coalesce(is_open, 0) = 0 THEN 0 ELSE 1 END AS BIGINT) AS open, categories
FROM ({FIRST_BUSINESSES_SQL})
"""

PARSED_CHECKINS_SQL = """
WITH last AS (
  SELECT * FROM checkin WHERE business_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY _id DESC) = 1
), known AS (
  SELECT * FROM last WHERE business_id IN (SELECT business_id FROM business)
), entries AS (
  SELECT business_id, unnest(time) AS entry FROM known
), ok AS (
  SELECT business_id,
         regexp_extract(entry, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)-(0|[1-9]|1[0-9]|2[0-3]):([1-9][0-9]{0,17})$', 1) AS d,
         CAST(regexp_extract(entry, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)-(0|[1-9]|1[0-9]|2[0-3]):([1-9][0-9]{0,17})$', 2) AS INTEGER) AS hour,
         CAST(regexp_extract(entry, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)-(0|[1-9]|1[0-9]|2[0-3]):([1-9][0-9]{0,17})$', 3) AS BIGINT) AS n
  FROM entries
  WHERE regexp_full_match(entry, '(Sun|Mon|Tue|Wed|Thu|Fri|Sat)-(0|[1-9]|1[0-9]|2[0-3]):([1-9][0-9]{0,17})')
)
SELECT business_id,
       CAST(list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], d) - 1 AS INTEGER) AS day,
       hour, CAST(sum(n) AS BIGINT) AS checkins
FROM ok GROUP BY ALL
"""

INGEST_CHECKINS_SQL = PARSED_CHECKINS_SQL

INGEST_TIPS_SQL = """
SELECT DISTINCT ON (_id) _id AS tip_id, user_id, business_id, text,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS tip_date, likes
FROM tip
"""

CLEAN_LINKS_SQL = """
SELECT src, dst FROM network_edge
WHERE src IN (SELECT id FROM network_user) AND dst IN (SELECT id FROM network_user)
"""

INGEST_NETWORK_SQL = CLEAN_LINKS_SQL
