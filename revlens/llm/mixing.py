"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates between 0 and 2 copies that meet the targets,
entropy balancing takes those closest to one copy each: ``rate = 2 / (1 + exp(-tilt * size))``, with one
``tilt`` per source. The convex dual is solved by Newton steps, each one aggregation over the distinct
(source, size) pairs. Rates are then rounded into whole copies so that rounding errors cancel within a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import documents, packed, staged, words

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-6
MAX_STEPS = 60
# Documents of one source and size are rounded in cells of about this many, so no cell grows with the data.
CELL_ROWS = 4096


def word_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """(source, source_size, target) from (source, source_size). Sources in code-point order, null last, take the
    weights in turn and share ``total_share`` of all words by weight. None gets more than ``MAX_COPIES`` times its
    size; what exceeds that is shared again among the others.

    With sources ordered by size per weight, those that reach their limit come first, so one running sum finds the
    common level: ``target = min(limit, weight * level)``.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cyclic = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    limits = sizes.select("source", "source_size", cyclic.alias("weight"), (MAX_COPIES * F.col("source_size")).alias("limit"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (total_share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    levels = limits.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everyone)
    return levels.select("source", "source_size", F.coalesce(F.least(F.col("limit").cast("double"), F.col("weight") * common),
                                                             F.col("limit").cast("double")).alias("target"))


def rate(tilt: Column, x: Column) -> Column:
    return MAX_COPIES / (1 + F.exp(-tilt * x))


def solve_tilts(pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, mean, tilt) meeting each target, from (source, size, n). Newton steps are kept inside a bracket that
    every step narrows, so sources near 0 or ``MAX_COPIES`` converge too. Sizes are measured in mean sizes."""
    means = pairs.where("size > 0").groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    of = means.withColumnRenamed("source", "of")
    state = staged(targets.join(of, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "target", "mean", F.when(full, F.lit(float("inf"))).otherwise(0.0).alias("tilt"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(1.0).alias("error")))
    tilt, target, x = F.col("tilt"), F.col("target"), F.col("size") / F.col("mean")
    for _ in range(MAX_STEPS):
        s = state.withColumnRenamed("source", "of")
        r = rate(tilt, x)
        sums = pairs.where("size > 0").join(s, F.col("source").eqNullSafe(F.col("of"))).groupBy(
            "source", "target", "mean", "tilt", "low", "high").agg(
            F.sum(F.col("n") * F.col("size") * r).alias("got"),
            F.sum(F.col("n") * F.col("size") * x * r * (1 - r / MAX_COPIES)).alias("slope"))
        over = F.col("got") > target
        low, high = F.when(over, F.col("low")).otherwise(tilt), F.when(over, tilt).otherwise(F.col("high"))
        reach = 1 + F.abs(tilt)
        step = F.coalesce(F.try_divide(target - F.col("got"), F.col("slope")), F.when(over, -reach).otherwise(reach))
        newton = tilt + F.greatest(-reach, F.least(reach, step))
        error = F.abs(F.col("got") - target) / F.greatest(target, F.lit(1.0))
        state = staged(sums.select(
            "source", "target", "mean",
            F.when(error <= TOLERANCE, tilt).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), error.alias("error")))
        if (state.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("source", "mean", "tilt")


def copies(sized: DataFrame) -> DataFrame:
    """``sized`` (source, size, pick, ...) with source_size, target and copies. ``pick`` is a hash that decides between
    documents of equal size, so reruns agree.

    Rates are rounded along each source's documents ordered by size: a document gets its whole copies plus one more
    wherever the running sum of fractions passes a whole number. Errors so cancel between neighbours of nearly
    equal size and a source misses its target by about one document.
    """
    pairs = staged(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = pairs.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = staged(word_targets(totals))
    tilts = solve_tilts(pairs, targets)
    of, by = targets.withColumnRenamed("source", "of"), tilts.withColumnRenamed("source", "by")
    rates = (pairs.join(of, F.col("source").eqNullSafe(F.col("of"))).join(by, F.col("source").eqNullSafe(F.col("by")), "left")
             .select("source", "size", "n", "source_size", "target",
                     F.when(F.col("size") == 0, 0.0).otherwise(rate(F.col("tilt"), F.col("size") / F.col("mean"))).alias("rate"),
                     F.ceil(F.col("n") / CELL_ROWS).alias("cells")))
    r = rates.withColumnsRenamed({"source": "r_source", "size": "r_size"})
    cell = F.pmod(F.col("pick"), F.col("cells"))
    dealt = sized.join(r, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("size") == F.col("r_size"))).drop(
        "r_source", "r_size", "n").withColumn("cell", cell)
    fraction = F.col("rate") - F.floor("rate")
    cells = dealt.groupBy("source", "size", "cell").agg(F.sum(fraction).alias("mass"))
    run = Window.partitionBy("source").orderBy("size", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(F.col("source").alias("c_source"), F.col("size").alias("c_size"), F.col("cell").alias("c_cell"),
                          F.coalesce(F.sum("mass").over(run), F.lit(0.0)).alias("start"))
    placed = dealt.join(starts, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("size") == F.col("c_size"))
                        & (F.col("cell") == F.col("c_cell")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy("pick"))
    end = F.col("start") + rank * fraction + 0.5
    return placed.withColumn("copies", (F.floor("rate") + F.floor(end) - F.floor(end - fraction)).cast("bigint")).drop(
        "c_source", "c_size", "c_cell", "start", "cell", "cells", "rate")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words the mix takes of it, repeats counted.
    Empty and null texts have size 0 and are not taken."""
    sized = staged(documents(spark, root, "doc_id", "text", "source").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), F.xxhash64("doc_id", "text").alias("pick")))
    return copies(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, numbered by ``copy`` from 1; a column of that name is replaced.
    The copies taken of repeated rows are dealt out over them, the first ones getting one more. Null and empty texts are not
    taken."""
    rows = packed(docs).withColumn("pick", F.xxhash64("doc_id", "text"))
    source = F.col("row")["source"].alias("source")
    sized = staged(rows.select("pick", source, F.size(words(F.col("text"))).cast("bigint").alias("size")))
    taken = staged(copies(sized).groupBy("pick", "source").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0")
                   .withColumnsRenamed({"pick": "taken", "source": "of"}))
    joined = rows.withColumn("source", source).join(taken, (F.col("pick") == F.col("taken")) & F.col("source").eqNullSafe(F.col("of")))
    single = joined.where("rows = 1").withColumn("place", F.lit(1))
    place = F.row_number().over(Window.partitionBy("pick", "source").orderBy("pick"))
    repeated = joined.where("rows > 1").withColumn("place", place)
    each = F.floor(F.col("copies") / F.col("rows")) + (F.col("place") <= F.col("copies") % F.col("rows")).cast("int")
    return single.unionByName(repeated).withColumn("each", each.cast("int")).where("each > 0").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), "each")).alias("copy"))
