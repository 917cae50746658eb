"""Finding and removing benchmark passages in training documents.

Normalised word windows of all benchmark items form a broadcast hash set. Documents' windows probe it by hash, each
hit is compared word by word, and the words inside hits are counted or cut out. The set is broadcast in parts of
bounded size, so a large benchmark costs more passes rather than more memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, let, row_key, staged
from revlens.sources.tables import table_path

WINDOW = 10
# Windows broadcast at once: some 100 bytes each.
BROADCAST_WINDOWS = 500_000
# A document of which more than this share of words is benchmark text is dropped whole.
MAX_HIT_SHARE = 0.5

# Words are ASCII letters and digits and everything beyond ASCII.
WORD = "[0-9A-Za-z\\x{80}-\\x{10FFFF}]+"
NO_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD), "")


def windows(w: Column, n: int) -> Column:
    """Hash of each run of ``n`` words, by its start, put together from the hashes of shorter runs."""
    h, size = F.transform(w, lambda x: F.xxhash64(x)), 1
    while size < n:
        step = min(size, n - size)
        h = let(h, lambda runs: F.transform(runs, lambda x, i: F.xxhash64(x, F.get(runs, i + step))))
        size += step
    return F.when(F.size(w) >= n, F.slice(h, 1, F.size(w) - n + 1))


def item_windows(items: DataFrame, n: int = WINDOW) -> DataFrame:
    """(hash, passage, length, items): the distinct windows of (item_id, text); an item of fewer than ``n`` words is
    one window of its own length, an item without words has none."""
    w = items.select("item_id", plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.lit(n), F.size("w"))
    each = w.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))).alias("passage"))
    hashed = each.withColumn("hash", F.coalesce(*[F.when(F.col("length") == k, windows(F.col("passage"), k)[0])
                                                  for k in range(1, n + 1)]))
    return hashed.groupBy("hash", "passage", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def with_hits(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` (key, text, ...) with ``covered``, the positions of words inside benchmark windows in order, and ``items``,
    the ids of the items found, sorted as strings. Both are empty where nothing was found. Each text is carried once, and its
    words are split again only where something was found."""
    known = staged(item_windows(items))
    n, lengths = known.agg(F.count(F.lit(1)), F.sort_array(F.collect_set("length"))).first()
    parts = -(-n // BROADCAST_WINDOWS)
    found = rows.sparkSession.createDataFrame([], "key bigint, at int, passage array<string>, items array<string>")
    for length in lengths:
        probes = rows.select("key", F.posexplode(windows(plain_words(F.col("text")), length)).alias("at", "probe"))
        for part in range(parts):
            some = known.where((F.col("length") == length) & (F.pmod("hash", F.lit(parts)) == part))
            found = found.unionByName(probes.join(F.broadcast(some), F.col("probe") == F.col("hash")).select(
                "key", "at", "passage", "items"))
    by_row = staged(found.groupBy(F.col("key").alias("hit")).agg(F.collect_set(F.struct("at", "passage", "items")).alias("found")))

    def same(w: Column, x: Column) -> Column:
        return F.slice(w, x["at"] + 1, F.size(x["passage"])) == x["passage"]

    joined = rows.join(by_row, F.col("key") == F.col("hit"), "left").withColumn("found", F.when(
        F.col("found").isNotNull(), let(plain_words(F.col("text")), lambda w: F.filter("found", lambda x: same(w, x)))))
    inside = F.flatten(F.transform("found", lambda x: F.sequence(x["at"], x["at"] + F.size(x["passage"]) - 1)))
    return joined.withColumns({
        "covered": F.coalesce(F.sort_array(F.array_distinct(inside)), F.array().cast("array<int>")),
        "items": F.coalesce(F.sort_array(F.array_distinct(F.flatten(F.transform("found", lambda x: x["items"])))),
                            F.array().cast("array<string>"))}).drop("hit", "found")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its words, those inside benchmark windows, and the items that occur in it."""
    docs = documents(spark, root, "doc_id", "text").select(
        "doc_id", "text", row_key().alias("key"), F.size(plain_words(F.col("text"))).cast("bigint").alias("n_words"))
    found = with_hits(docs, spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "n_words", F.size("covered").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("covered") > 0).alias("contaminated"))


def without_words(text: Column, covered: Column) -> Column:
    """``text`` without the words at the ``covered`` positions, which are in order; what stands between words stays."""
    def cut(x: Column) -> Column:
        words, gaps, covered = x["words"], x["gaps"], x["covered"]
        # Runs of covered words, and the words kept before each run and after the last one.
        first = F.filter(covered, lambda c, k: (k == 0) | (F.get(covered, k - 1) != c - 1))
        last = F.filter(covered, lambda c, k: F.coalesce(F.get(covered, k + 1) != c + 1, F.lit(True)))

        def kept(start: Column, end: Column) -> Column:
            return F.array_join(F.zip_with(F.slice(gaps, start + 1, end - start), F.slice(words, start + 1, end - start), lambda g, w: F.concat(g, w)), "")

        runs = F.transform(first, lambda start, k: F.concat(
            kept(F.when(k == 0, 0).otherwise(F.get(last, k - 1) + 1), start),
            F.array_join(F.slice(gaps, start + 1, F.get(last, k) - start + 1), "")))
        rest = F.element_at(last, -1) + 1
        return F.concat(F.array_join(runs, ""), kept(rest, F.size(words)), F.element_at(gaps, -1))

    return let(F.struct(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"), F.split(text, WORD, -1).alias("gaps"),
                        covered.alias("covered")), cut)


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without benchmark passages: the words inside hits are cut from the text, and documents that are mostly
    benchmark text are dropped. Null and empty texts stay as they are, and repeated rows stay repeated."""
    columns = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text", row_key().alias("key"))
    found = with_hits(rows, items)
    hit = F.size("covered") > 0
    text = F.when(hit, without_words(F.col("text"), F.col("covered"))).otherwise(F.col("text"))
    few = F.when(hit, F.size("covered") <= MAX_HIT_SHARE * F.size(plain_words(F.col("text")))).otherwise(True)
    kept = found.where(few).select("row", text.alias("text"), hit.alias("cut"))
    length = F.when(F.col("cut"), F.length("text").cast("bigint"))
    return kept.select(*[F.col("text") if c == "text" else F.coalesce(length, F.col("row")[c]).alias(c) if c == "n_chars"
                         else F.col("row")[c].alias(c) for c in docs.columns])
