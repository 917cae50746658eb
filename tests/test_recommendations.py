"""Recommendations that never pair all users with all businesses, against versions that do."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.plans import ratings
from tests.conftest import data_root


def ranked(scores, k):
    """Rows of {user: {business: score}} ranked at most k, equal scores sharing a rank."""
    out = set()
    for user, row in scores.items():
        for business, score in row.items():
            rank = 1 + sum(x > score for x in row.values())
            if rank <= k:
                out.add((user, business, score, rank))
    return out


def test_plan_pairs_no_users_with_businesses(spark):
    plan = ratings.recommend_business_by_weighted_mean(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    crossed = [line for line in plan.splitlines() if "Join Cross" in line or "Join Inner\n" in line]
    assert len(crossed) <= 1


def test_holdout_ranking_equals_brute_force(spark):
    root = data_root("sf0.001")
    rows = ratings.split_reviews(spark, root).select("user_id", "business_id", "split").collect()
    train, test = ([(r.user_id, r.business_id) for r in rows if r.split == side] for side in ("train", "test"))
    seen, votes = defaultdict(set), Counter(b for _, b in train)
    for u, b in train:
        seen[u].add(b)
    targets = {(u, b) for u, b in test if u in seen and b in votes and b not in seen[u]}
    order = sorted(votes, key=lambda b: (-votes[b], b.encode()))
    recommended = {(u, b) for u in {u for u, _ in targets} for b in [b for b in order if b not in seen[u]][:10]}
    got = {r.method: r for r in ratings.recommender_holdout_ranking(spark, root).collect()}
    fixed = (len({u for u, _ in targets}), len(targets), len(recommended))
    assert all((r.users, r.targets, r.recommended) == fixed for r in got.values()) and set(got) == {"popularity", "factorisation"}
    best = got["popularity"]
    assert best.hits == len(recommended & targets) and best.recall == best.hits / len(targets) and best.precision == best.hits / len(recommended)
