import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import graph as G


LINKS = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("a", "c"), ("c", "d"), ("e", "f"), ("f", "e")]


@pytest.fixture(scope="module")
def small(spark):
    v = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    e = spark.createDataFrame(LINKS, "src string, dst string")
    return v, e


def test_small_degrees_and_balance(small):
    v, e = small
    deg = {r.id: (r.in_degree, r.out_degree) for r in G.degrees(e).collect()}
    assert deg == {"a": (1, 2), "b": (2, 2), "c": (2, 2), "d": (1, 0), "e": (1, 1), "f": (1, 1)}
    bal = G.degree_balance(v, e).first()
    assert (bal.balanced, bal.vertices) == (4, 7)


def test_small_components_and_pagerank(small):
    v, e = small
    comp = {r.id: r.component for r in G.connected_components(v, e).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}
    members = G.largest_component(G.connected_components(v, e))
    inside = G.links_within(e, members)
    assert inside.count() == 6
    pr = {r.id: round(r.pagerank, 6) for r in G.pagerank(members, inside).collect()}
    assert pr == {"a": 0.77635, "d": 0.77635, "b": 1.22365, "c": 1.22365}
    raw = {r.id: round(r.pagerank, 6) for r in G.pagerank(members, inside, initial=0.01, normalize=False).collect()}
    assert raw == {"a": 0.035303, "d": 0.035303, "b": 0.052389, "c": 0.052389}


def test_small_reach(spark, small):
    v, e = small
    seeds = spark.createDataFrame([(x,) for x in "abcdefg"], "user_id string")
    got = {r.user_id: r.reach for r in G.two_hop_reach(seeds, e).collect()}
    assert got == {"a": 4, "b": 3, "c": 2, "d": 0, "e": 1, "f": 1, "g": 0}


def test_top_influencer_only_own_reviewers(spark):
    ranks = spark.createDataFrame([("a", 0.7), ("b", 1.2), ("c", 1.2)], "id string, pagerank double")
    pop = spark.createDataFrame([("x", "a", 300), ("x", "b", 300)], "business_id string, user_id string, n_rows long")
    assert [(r.user_id) for r in G.top_influencer(pop, ranks).collect()] == ["b"]


def _union_find(vertices, links):
    parent = {x: x for x in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in vertices:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_on_long_path_and_random_graph(spark):
    rng = np.random.default_rng(7)
    ids = [f"v{i:04d}" for i in range(400)]
    path = [(ids[i + 1], ids[i]) for i in range(0, 199)]          # a path of 200 vertices, linked backwards
    extra = [(ids[a], ids[b]) for a, b in rng.integers(200, 400, size=(150, 2))]
    links = path + extra + [(ids[5], ids[5])]
    v = spark.createDataFrame([(x,) for x in ids], "id string")
    e = spark.createDataFrame(links, "src string, dst string")
    got = {r.id: r.component for r in G.connected_components(v, e).collect()}
    assert got == _union_find(ids, links)


def test_converged_pagerank_matches_linear_solve(spark):
    rng = np.random.default_rng(3)
    n = 30
    links = [(f"n{a:02d}", f"n{b:02d}") for a, b in rng.integers(0, n, size=(90, 2))]
    ids = sorted({x for l in links for x in l})
    idx = {x: i for i, x in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    out = {}
    for s, _ in links:
        out[s] = out.get(s, 0) + 1
    for s, d in links:
        m[idx[d], idx[s]] += 1.0 / out[s]
    r = np.linalg.solve(np.eye(len(ids)) - 0.99 * m, np.full(len(ids), 0.01))
    r = r * len(ids) / r.sum()
    v = spark.createDataFrame([(x,) for x in ids], "id string")
    e = spark.createDataFrame(links, "src string, dst string")
    got = {x.id: x.pagerank for x in G.pagerank_converged(v, e).collect()}
    for x in ids:
        assert abs(got[x] - r[idx[x]]) <= 1e-4 * r[idx[x]]


def test_hub_links_are_spread_over_cells(spark, monkeypatch):
    # One hub that follows 300 users, a third of whom follow it back.
    vertices = spark.range(301).select(F.col("id").cast("string"))
    links = spark.createDataFrame([("0", str(k)) for k in range(1, 301)] + [(str(k), "0") for k in range(1, 301, 3)], "src string, dst string")
    want = {r.id: r.pagerank for r in G.pagerank(vertices, links).collect()}
    monkeypatch.setattr(G, "LINKS_PER_CELL", 20)
    cells = G._weighted_links(vertices, links)[1].where("src = '0'").groupBy("cell").count().collect()
    assert len(cells) == 15 and max(r["count"] for r in cells) < 60
    for got in (G.pagerank(vertices, links), G.pagerank_converged(vertices, links)):
        assert got.count() == 301
    assert {r.id: round(r.pagerank, 9) for r in G.pagerank(vertices, links).collect()} == {k: round(x, 9) for k, x in want.items()}
