"""Quality rules judged per document and per host.

Every document is held against fixed rules. A host's share of failing documents is then shrunk towards the share
of all hosts with a beta prior fitted to them, so a host with three documents is not condemned by two bad ones.
On a host whose shrunken share is too high, documents must also pass stricter limits; a clean document stays
wherever it was published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, let, packed, staged, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# On a host of which more than this share of documents fails (after shrinking), the strict limits apply.
MAX_HOST_FAILURE = 0.5
STRICT_REPEAT_PERCENT = 20
STRICT_SYMBOL_PERCENT = 10
STRICT_DUPLICATE_LINES = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeat_words(tokens: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in ``tokens``. The windows' hashes are
    sorted with their positions, so equal windows are neighbours and the work stays n log n."""
    def covered(w: Column) -> Column:
        pairs = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
        starts = let(pairs, lambda p: F.filter(p, lambda x, k: (
            F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)))))
        order = F.sort_array(F.transform(starts, lambda x: x["i"]))
        return F.aggregate(order, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    return F.when(F.size(tokens) < 4, 0).otherwise(covered(tokens)).cast("bigint")


def duplicate_lines(text: Column) -> Column:
    """Number of lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``m`` of the measures the rules need; null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("w", words(F.col("text")))
    return split.withColumn("m", F.struct(
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeat_words(F.col("w")).alias("n_repeat_words"))).drop("w")


def rule_failures(m: Column) -> tuple[Column, Column]:
    """(fails the rules for all documents, fails the strict limits)."""
    repeats = 100 * m["n_repeat_words"]
    base = (m["n_words"] < MIN_WORDS) | (repeats > MAX_REPEAT_PERCENT * m["n_words"])
    strict = ((repeats > STRICT_REPEAT_PERCENT * m["n_words"])
              | (100 * m["n_symbols"] > STRICT_SYMBOL_PERCENT * m["word_chars"])
              | (m["n_dup_lines"] > STRICT_DUPLICATE_LINES))
    return base, base | strict


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, host_failure): each host's share of failing documents, shrunk by a beta prior whose mean and spread
    match those of all hosts (method of moments). With one host, or none that differ, the prior has weight one."""
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad"))
    share = F.col("bad") / F.col("n")
    prior = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(share).alias("spread"))
    variance = F.col("mean") * (1 - F.col("mean"))
    weight = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(variance, F.col("spread")) - 1, F.lit(1.0)))
    return hosts.crossJoin(F.broadcast(prior.select("mean", weight.alias("weight")))).select(
        "host", ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_failure"))


def verdicts(judged: DataFrame) -> DataFrame:
    """``judged`` (host, failed, strict, ...) with ``host_failure`` and ``kept``. Documents without a source form a
    host of their own."""
    rates = staged(host_rates(judged).withColumnRenamed("host", "rated"))
    joined = judged.join(rates, F.col("host").eqNullSafe(F.col("rated"))).drop("rated")
    return joined.withColumn("kept", ~F.col("failed") & ((F.col("host_failure") <= MAX_HOST_FAILURE) | ~F.col("strict")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its measures, whether it fails the rules, its host's failure rate and the final verdict.
    Null or empty text has no words and fails."""
    m = measured(documents(spark, root, "doc_id", "text", "source"))
    failed, strict = rule_failures(F.col("m"))
    judged = staged(m.select("doc_id", "m", F.col("source").alias("host"), failed.alias("failed"), strict.alias("strict")))
    return verdicts(judged).select("doc_id", *[F.col("m")[c].alias(c) for c in MEASURES],
                                   F.col("failed").alias("base_failed"), "kept", "host_failure")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and any others, unchanged) that pass; an empty table stays empty."""
    m = measured(packed(docs))
    failed, strict = rule_failures(F.col("m"))
    judged = staged(m.select("row", F.col("row")["source"].alias("host"), failed.alias("failed"), strict.alias("strict")))
    return verdicts(judged).where("kept").select(*[F.col("row")[c].alias(c) for c in docs.columns])
