"""Graph operators on DataFrames of vertices ``(id)`` and directed links ``(src, dst)``.

Iterative algorithms checkpoint to the shared checkpoint folder (components every round, PageRank every few
rounds), so lineage stays short and a lost executor only costs the rounds since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import hash_value
from revlens.operators.numbering import dense_ids
from revlens.operators.topk import top_k_per_group, top_n
from revlens.workspace import checkpoint


# ---------------------------------------------------------------- degrees

def degrees(links: DataFrame) -> DataFrame:
    """In- and out-degree of every linked vertex; parallel links count, a self-link adds one to both.

    One aggregation over both ends of each link, combined map-side, so hubs do not pile up in one task.
    """
    ends = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree"))


def degree_balance(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """balanced (vertices with in-degree equal to a non-zero out-degree), vertices (all), and their share."""
    bal = degrees(links).agg(F.count_if((F.col("in_degree") == F.col("out_degree")) & (F.col("out_degree") > 0))
                             .alias("balanced"))
    n = vertices.agg(F.count(F.lit(1)).alias("vertices"))
    return bal.crossJoin(n).select("balanced", "vertices",
                                   F.try_divide(F.col("balanced"), F.col("vertices")).alias("share"))


# ---------------------------------------------------------------- connected components

def _undirected(links: DataFrame) -> DataFrame:
    """Distinct undirected links as (a, b) with a < b; self-links dropped."""
    return (links.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest member of u's closed neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.join(m, e.a == m.u).select(F.col("m").alias("a"), F.col("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    m = e.groupBy("b").agg(F.min("a").alias("m"))
    j = e.join(m, "b")
    spokes = j.where(F.col("a") != F.col("m")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    centre = m.select(F.col("m").alias("a"), F.col("b"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component of ``e`` is a star around its smallest vertex."""
    centres = e.select(F.col("a").alias("b")).distinct()
    leaf_is_centre = e.join(centres, "b", "left_semi").limit(1).count() > 0
    if leaf_is_centre:
        return False
    return e.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count() == 0


def connected_components(vertices: DataFrame, links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each vertex with the smallest id (by UTF-8 bytes) of its component, ignoring link direction.

    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) turn every component into a star
    around its smallest vertex in O(log^2 n) rounds, however long its paths. Each round is checkpointed; the
    loop stops when the links form stars and raises at ``max_rounds``. Isolated vertices label themselves.
    """
    e = checkpoint(_undirected(links))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = checkpoint(_small_star(_large_star(e)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("id"), F.col("a").alias("component"))).distinct()
    out = vertices.select("id").distinct().join(labels, "id", "left")
    return out.select("id", F.coalesce("component", "id").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest_component(components: DataFrame) -> DataFrame:
    """Vertices ``(id)`` of the component with the most vertices, ties to the smallest label."""
    top = top_n(component_sizes(components), [F.col("size").desc(), F.col("component")], 1)
    return components.join(F.broadcast(top.select("component")), "component").select("id")


def links_within(links: DataFrame, members: DataFrame) -> DataFrame:
    """Links whose two ends are both in ``members``; repeats and self-links kept."""
    ids = members.select("id")
    return (links.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"))


# ---------------------------------------------------------------- PageRank

# Out-links of one vertex that are kept together; a hub's are spread over several cells.
LINKS_PER_CELL = 100_000


def _weighted_links(vertices: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, cells) of each vertex and (src, cell, dst, w) of each link. A link's cell is a hash of its far end, so that no
    partition holds all links of a hub."""
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"), F.ceil(F.count(F.lit(1)) / LINKS_PER_CELL).cast("int").alias("_cells"))
    w = links.join(out_deg, "src").select("src", F.pmod(F.xxhash64("dst"), F.col("_cells")).cast("int").alias("cell"), "dst",
                                          (F.lit(1.0) / F.col("_deg")).alias("w"))
    ids = vertices.select("id").distinct().join(out_deg.select(F.col("src").alias("id"), F.col("_cells").alias("cells")), "id", "left")
    return checkpoint(ids.select("id", F.coalesce("cells", F.lit(1)).alias("cells"))), checkpoint(w.repartition("src", "cell"))


def _step(w: DataFrame, ranks: DataFrame, ids: DataFrame, reset: float) -> DataFrame:
    passed_on = ranks.select(F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), "r")
    contrib = w.join(passed_on, ["src", "cell"]).groupBy("dst").agg(F.sum(F.col("r") * F.col("w")).alias("s"))
    joined = ids.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
    return joined.select("id", "cells", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("r"))


def _normalised(ranks: DataFrame, normalize: bool) -> DataFrame:
    if not normalize:
        return ranks.select("id", F.col("r").alias("pagerank"))
    tot = ranks.agg(F.count(F.lit(1)).alias("_n"), F.sum("r").alias("_t"))
    return ranks.crossJoin(F.broadcast(tot)).select(
        "id", (F.col("r") * F.col("_n") / F.col("_t")).alias("pagerank"))


def pagerank(vertices: DataFrame, links: DataFrame, reset: float = 0.01, max_iter: int = 10,
             initial: float = 1.0, normalize: bool = True, checkpoint_every: int = 5) -> DataFrame:
    """Fixed-round PageRank: r(v) = reset + (1 - reset) * sum over links u->v of r(u)/outdeg(u).

    Ranks start at ``initial``; vertices without out-links pass nothing on. With ``normalize`` the final ranks
    are scaled to sum to the vertex count. The link table is weighted, partitioned by ``src`` and cell and checkpointed
    once; each round joins it with the ranks and sums contributions per ``dst`` (combined map-side). Ranks are
    checkpointed every ``checkpoint_every`` rounds and after the last.
    """
    ids, w = _weighted_links(vertices, links)
    ranks = ids.select("id", "cells", F.lit(float(initial)).alias("r"))
    for i in range(1, max_iter + 1):
        ranks = _step(w, ranks, ids, reset)
        if i % checkpoint_every == 0 or i == max_iter:
            ranks = checkpoint(ranks)
    return _normalised(ranks, normalize)


def _extrapolated(r2: DataFrame, r1: DataFrame, r0: DataFrame) -> DataFrame | None:
    """One power-extrapolation step from three successive rank tables (oldest first).

    When the error decays along one dominant mode with ratio lam, r* = r + d * lam / (1 - lam) with d the last
    change (Kamvar et al., "Extrapolation Methods for Accelerating PageRank Computations", WWW 2003). lam is the
    least-squares ratio of the last two changes; None when it is not in (0, 1).
    """
    j = (r0.select("id", F.col("r").alias("r0")).join(r1.select("id", F.col("r").alias("r1")), "id")
         .join(r2.withColumnRenamed("r", "r2"), "id")
         .withColumn("d1", F.col("r2") - F.col("r1")).withColumn("d0", F.col("r1") - F.col("r0")))
    stats = j.agg(F.sum(F.col("d1") * F.col("d0")).alias("num"), F.sum(F.col("d0") * F.col("d0")).alias("den")
                  ).first()
    if not stats.den:
        return None
    lam = stats.num / stats.den
    if not 0.0 < lam < 1.0:
        return None
    return j.select("id", "cells", (F.col("r2") + F.col("d1") * F.lit(lam / (1.0 - lam))).alias("r"))


def pagerank_converged(vertices: DataFrame, links: DataFrame, reset: float = 0.01, tol: float = 1e-10,
                       max_iter: int = 5000, extrapolate_every: int = 10) -> DataFrame:
    """PageRank iterated to its fixed point, scaled to sum to the vertex count.

    With a small reset the plain iteration contracts by up to 1 - reset per round, so it is accelerated by a
    power-extrapolation step every ``extrapolate_every`` rounds. It stops when one plain round changes no rank
    by more than ``tol`` relative (a true fixed-point residual, whatever extrapolation did before), and raises
    if ``max_iter`` rounds do not get there. Every round's ranks are checkpointed.
    """
    ids, w = _weighted_links(vertices, links)
    hist = [checkpoint(ids.select("id", "cells", F.lit(1.0).alias("r")))]
    for i in range(1, max_iter + 1):
        new = checkpoint(_step(w, hist[-1], ids, reset))
        change = (new.join(hist[-1].select("id", F.col("r").alias("old")), "id")
                  .agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("old")).alias("c")).first().c)
        if change is None or change < tol:
            return _normalised(new, True)
        hist = (hist + [new])[-3:]
        if i % extrapolate_every == 0 and len(hist) == 3:
            jumped = _extrapolated(hist[2], hist[1], hist[0])
            if jumped is not None:
                hist = [checkpoint(jumped)]
    raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")


def top_ranked(ranks: DataFrame, n: int | None = 20) -> DataFrame:
    """(position, id, pagerank) by descending pagerank rounded to 9 places, then ascending id."""
    keyed = ranks.withColumn("_key", F.round("pagerank", 9))
    return top_n(keyed, [F.col("_key").desc(), F.col("id")], n).select("position", "id", "pagerank")


# ---------------------------------------------------------------- influence

def top_influencer(popular: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per business its reviewers whose pagerank (rounded to 9 places) is the business's highest; ties kept.
    Only the business's own reviewers compete; unranked reviewers drop out."""
    reviewers = popular.select("business_id", "user_id").distinct()
    ranked = reviewers.join(ranks.select(F.col("id").alias("user_id"), "pagerank"), "user_id")
    ranked = ranked.withColumn("_key", F.round("pagerank", 9))
    return top_k_per_group(ranked, ["business_id"], [F.col("_key").desc()], 1).select(
        "business_id", "user_id", "pagerank")


def two_hop_reach(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Per seed (``user_id``), the number of distinct z with links s->y->z (z may be s); 0 without such a walk.

    Starts from the distinct seeds and deduplicates after each hop, so hub users do not multiply the rows.
    """
    s = seeds.select(F.col("user_id").alias("s")).distinct()
    hop1 = s.join(links.select(F.col("src").alias("s"), F.col("dst").alias("y")), "s").distinct()
    hop2 = hop1.join(links.select(F.col("src").alias("y"), F.col("dst").alias("z")), "y").select("s", "z").distinct()
    reach = hop2.groupBy("s").agg(F.count(F.lit(1)).alias("reach"))
    return s.join(reach, "s", "left").select(F.col("s").alias("user_id"),
                                             F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"))


def approx_two_hop_reach(links: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated two-hop reach of every vertex with an out-link, from mergeable HLL sketches.

    Each y gets one sketch of its out-neighbours; a vertex's reach is the union of its out-neighbours' sketches.
    Sketch size is fixed by ``lg_k``, so a hub costs one sketch instead of a row per walk. Small sets are held
    exactly by the sketch (list mode), and a vertex whose out-neighbours have no links gets 0.
    """
    sketches = links.groupBy(F.col("src").alias("y")).agg(F.hll_sketch_agg("dst", lg_k).alias("sk"))
    first_hop = links.select(F.col("src").alias("s"), F.col("dst").alias("y")).distinct()
    unions = first_hop.join(sketches, "y").groupBy("s").agg(F.hll_union_agg("sk").alias("u"))
    sources = links.select(F.col("src").alias("s")).distinct()
    out = sources.join(unions, "s", "left")
    return out.select(F.col("s").alias("id"),
                      F.coalesce(F.hll_sketch_estimate("u"), F.lit(0)).cast("bigint").alias("reach_estimate"))


def random_controls(picks: DataFrame, vertices: DataFrame, seed: int = 42) -> DataFrame:
    """One reproducible random vertex per pick: vertex number md5('<seed>:' || business || ':' || user) mod N,
    vertices numbered 0..N-1 in byte order. Draws are independent and may repeat or equal the pick."""
    numbered = dense_ids(vertices, "id", "idx")
    n = numbered.agg(F.count(F.lit(1)).alias("_n"))
    h = hash_value(F.concat(F.lit(f"{seed}:"), F.col("business_id"), F.lit(":"), F.col("user_id")))
    drawn = picks.select("business_id", "user_id").crossJoin(F.broadcast(n)).withColumn(
        "idx", F.pmod(h, F.col("_n")))
    return drawn.join(numbered, "idx").select("business_id", "user_id", F.col("id").alias("control_id"))
