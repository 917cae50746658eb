import math
import re

import pytest
from pyspark.sql import functions as F

from revlens.functions.columns import split_tokens, strip_punctuation
from revlens.operators import text as TX
from revlens.sources.tables import load


def test_cleaning_and_splitting_examples(spark):
    df = spark.createDataFrame([("Don't pay $3.49, OK?",), ("A  b ",), (" a",), ("",), ("   ",), (None,)], "t string")
    rows = df.select(strip_punctuation(F.col("t")).alias("c"), split_tokens(F.col("t")).alias("s")).collect()
    assert rows[0].c == "Dont pay     OK"
    assert [r.s for r in rows[1:]] == [["a", "", "b"], ["", "a"], [""], [], [""]]
    num, tokens = TX.token_columns(F.col("p"))
    got = df.select(split_tokens(F.col("t")).alias("p")).select(num.alias("n"), tokens.alias("k")).collect()[1]
    assert (got.n, got.k) == (3, ["a", "b"])


def _brute_force_sentiment(tokens, lex):
    val = {k: v for k, (kind, v) in lex.items() if kind == "valence"}
    boost = {k: v for k, (kind, v) in lex.items() if kind == "booster"}
    neg = {k: v for k, (kind, v) in lex.items() if kind == "negator"}
    con = {k: v for k, (kind, v) in lex.items() if kind == "contrast"}
    first = next((i for i, t in enumerate(tokens) if t in con), None)
    vs = []
    for i, t in enumerate(tokens):
        if t not in val:
            vs.append(None)
            continue
        v = val[t]
        sign = (v > 0) - (v < 0)
        for d, damp in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d >= 0 and tokens[i - d] in boost:
                v += boost[tokens[i - d]] * damp * sign
        near = [neg[tokens[i - d]] for d in (1, 2, 3) if i - d >= 0 and tokens[i - d] in neg]
        if near:
            v *= near[0]
        if first is not None:
            v = v * 0.5 if i < first else (v * con[tokens[first]] if i > first else v)
        vs.append(v)
    p = sum(v + 1 for v in vs if v is not None and v > 0)
    q = sum(abs(v) + 1 for v in vs if v is not None and v < 0)
    u = sum(1 for v in vs if v is None or v == 0)
    total = p + q + u
    if total == 0:
        return (0, 0, 0, 0)
    s = sum(v for v in vs if v is not None)
    return (int(round(q / total, 3) * 100), int(round(u / total, 3) * 100), int(round(p / total, 3) * 100),
            int(round(s / math.sqrt(s * s + 15), 4) * 100))


def _brute_force_tags(tokens, tags):
    def tag(t):
        if t in tags:
            return tags[t]
        if t.endswith("ly"):
            return "RB"
        if t.endswith(("ing", "ed")):
            return "VB"
        if t.endswith(("ous", "ful", "less", "able", "ible", "ive")):
            return "JJ"
        return "NN"

    got = [tag(t) for t in set(tokens)]
    return tuple(sum(1 for g in got if g.startswith(p)) for p in ("JJ", "NN", "VB", "RB"))


def test_sentiment_rules_on_invented_tokens(spark):
    # A made-up lexicon and token lists exercising boosters, negators and the contrast word.
    lex = spark.createDataFrame(
        [("good", "valence", 1.9), ("bad", "valence", -2.5), ("very", "booster", 0.293),
         ("not", "negator", -0.74), ("but", "contrast", 1.5)], "token string, kind string, value double")
    toks = spark.createDataFrame(
        [("r1", ["very", "good"]), ("r2", ["not", "good"]), ("r3", ["good", "but", "bad"]), ("r4", []),
         ("r5", ["plain", "words"])], "review_id string, tokens array<string>")
    got = {r.review_id: (r.neg, r.neu, r.pos, r.compound) for r in TX.sentiment(toks, lex).collect()}
    lexd = {"good": ("valence", 1.9), "bad": ("valence", -2.5), "very": ("booster", 0.293),
            "not": ("negator", -0.74), "but": ("contrast", 1.5)}
    for rid, tk in [("r1", ["very", "good"]), ("r2", ["not", "good"]), ("r3", ["good", "but", "bad"]),
                    ("r4", []), ("r5", ["plain", "words"])]:
        assert got[rid] == _brute_force_sentiment(tk, lexd)
    assert got["r4"] == (0, 0, 0, 0) and got["r5"] == (0, 100, 0, 0)


def test_tf_idf_fixture(spark):
    terms = spark.createDataFrame([("d1", ["x", "y"]), ("d2", ["x", "y"]), ("d3", ["y"])],
                                  "review_id string, terms array<string>")
    vocab = TX.vocabulary(terms, 10, 2)
    w = {(r.review_id, r.term_index): r.weight
         for r in TX.tf_idf(TX.term_counts(terms, vocab), vocab, terms.agg(F.count("*").alias("N"))).collect()}
    idx = {r.term: r.term_index for r in vocab.collect()}
    assert round(w[("d1", idx["x"])], 4) == 0.2877 and w[("d3", idx["y"])] == 0.0
