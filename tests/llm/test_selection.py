"""Operators that choose documents: near duplicates, quality rules and mixing, and the pipeline of all."""

import random
import re
from collections import Counter

import corpus_pipeline
from revlens.llm import mixing, near_duplicates, quality_rules

from .rows import documents, odd_rows, sentences


def linked_groups(values):
    """Smallest position reachable over links of at most two bits, by comparing all pairs."""
    first = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if first[b] < first[a] and (x ^ y).bit_count() <= 2:
                    first[a], changed = first[b], True
    return first


def close_fingerprints(n):
    draw = random.Random(8)
    values = {0}
    while len(values) < n:
        x = draw.choice(sorted(values)) if draw.random() < 0.8 else draw.getrandbits(64)
        for _ in range(draw.randint(0, 3)):
            x ^= 1 << draw.randrange(64)
        values.add(x)
    return [x - (1 << 64) if x >> 63 else x for x in draw.sample(sorted(values), n)]


def test_bit_planes_find_all_links():
    values = close_fingerprints(150)
    unsigned = [x % (1 << 64) for x in values]
    assert near_duplicates.near_groups(values) == linked_groups(unsigned)


def test_components_of_fingerprints(spark):
    values = close_fingerprints(200)
    table = spark.createDataFrame([(3 * k, x) for k, x in enumerate(values)] + [(1000, values[0]), (None, values[1])], "doc_id bigint, fingerprint bigint")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_components(table).collect()}
    first = linked_groups([x % (1 << 64) for x in values])
    assert got == {3 * k: 3 * f for k, f in enumerate(first)} | {1000: 0, None: None}


def test_fingerprint_bits():
    words = ["a", "b", "c", "d"]
    hashes = [near_duplicates.xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1)
    assert near_duplicates.fingerprint("A b\tC  d") % (1 << 64) == want
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(" ") == 0
    assert near_duplicates.fingerprint("x Y") % (1 << 64) == near_duplicates.xxhash.xxh64_intdigest("x y", 42)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_rows(), True)
    out = near_duplicates.one_of_each(docs)
    ids = Counter(r.doc_id for r in out.collect())
    assert out.columns == docs.columns and ids[5] == 1 and ids[7] == 0 and ids[1] == 1 and ids[2] == 0
    assert ids[None] == 0
    assert near_duplicates.one_of_each(documents(spark, [])).count() == 0


def test_texts_that_share_an_id_or_have_none(spark):
    copied, other = sentences(1, 80), sentences(2, 80)
    rows = [(3, copied, "en", "b.example"), (3, copied, "en", "a.example"), (9, copied), (9, other), (None, sentences(3, 80)), (None, f"{sentences(3, 80)} "), (None, copied)]
    got = near_duplicates.one_of_each(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text.strip(), r.source) for r in got) == {(3, copied, "a.example"): 1, (9, other, "a.example"): 1, (None, sentences(3, 80), "a.example"): 1}


def test_quality_measures(spark):
    rows = odd_rows() + [(50, "a b c d a b c e a b c\nx y\nx y\n\n\n# $|"), (51, "a a a a a"), (52, "one two three")]
    got = quality_rules.measured(documents(spark, rows)).select("doc_id", "m").collect()
    want = []
    for i, t in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen = Counter(zip(w, w[1:], w[2:]))
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {p for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for p in range(k, k + 3)}
        want.append((i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated)))
    assert sorted([(r.doc_id, *r.m) for r in got], key=repr) == sorted(want, key=repr)


def test_hosts_change_the_verdict(spark):
    """A document with many symbols is kept on a good host and dropped on a bad one; clean documents always stay."""
    edgy = " ".join(f"w{k} ##" for k in range(80))
    rows = [(k, "too short", None, "bad.example") for k in range(60)] + [(100 + k, sentences(k, 90), None, "good.example") for k in range(60)]
    rows += [(200, edgy, None, "bad.example"), (201, edgy, None, "good.example"), (202, sentences(9, 90), None, "bad.example"), (203, sentences(9, 90), None, None)]
    docs = documents(spark, rows, True)
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {*range(100, 160), 201, 202, 203}
    assert quality_rules.keep_good_documents(documents(spark, [])).count() == 0


def test_targets_share_out_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.word_targets(sizes).collect()}
    # "a" stops at 20; the null source weighs 5 again and stops at 180; the rest is shared 2 to 1.
    assert got["a"] == 20 and got[None] == 180 and abs(got["b"] - 2 * got["c"]) < 1e-6 and abs(sum(got.values()) - 3150) < 1e-6


def test_sources_come_near_their_targets(spark):
    draw = random.Random(6)
    rows = [(k, sentences(k, draw.choice([0, 3, 20, 20, 150, 700])), None, draw.choice(["a", "b", "b", "c", "c", "c", None])) for k in range(900)]
    docs = documents(spark, rows, True)
    sized = docs.select("doc_id", "source", mixing.F.size(mixing.words(mixing.F.col("text"))).cast("bigint").alias("size"), mixing.F.xxhash64("doc_id", "text").alias("pick"))
    got = mixing.copies(sized).collect()
    taken = Counter()
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    assert len(got) == 900 and all(abs(taken[r.source] - r.target) <= 1400 for r in got)
    mixed = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in got if r.copies})


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, sentences(1, 100), None, "a")] * 100 + [(2, sentences(2, 5000), None, "b"), (3, sentences(3, 5000), None, "b")]
    docs = documents(spark, rows).withColumn("copy", mixing.F.lit("x"))
    got = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    target = {r.source: r.target for r in mixing.word_targets(spark.createDataFrame([("a", 10000), ("b", 10000)], "source string, source_size bigint")).collect()}
    assert abs(100 * got[1] - target["a"]) <= 100 and mixing.mixed(docs).columns[-1] == "copy"


def test_mixing_odd_rows(spark):
    assert mixing.mixed(documents(spark, odd_rows(), True)).count() > 0
    assert mixing.mixed(documents(spark, [])).count() == 0
    assert mixing.mixed(documents(spark, [(1, None), (2, "")])).count() == 0


def test_pipeline(spark, tmp_path):
    boilerplate, leaked, good = "all rights reserved by the owner", sentences(80, 30), {k: sentences(k, 100) for k in range(40)}
    rows = [(k, f"{boilerplate}\n{t}", "en", f"s{k % 8}.example") for k, t in good.items()]
    rows += [(100, "spam", "en", "s1.example"), (101, f"{sentences(3, 100)}", "en", "s1.example"), (102, f"{sentences(81, 90)} {leaked}", "en", "s2.example"), (103, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert len(corpus_pipeline.STAGES) == 5 and ids <= {*range(40), 102} and len(ids) > 25
    assert all(leaked[:40] not in r.text for r in out) and sum(boilerplate in r.text for r in out if r.doc_id) == 0
