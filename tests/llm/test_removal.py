"""Operators that cut repeated or foreign text, against brute force over every window."""

import re
from collections import Counter, defaultdict

from revlens.llm import decontamination, line_dedup, substring_dedup, suffix_dedup

from tests.test_plans import plan_of

from .rows import documents, odd_rows, sentences


def overlapping_rows():
    passage = sentences(3, 90)
    rows = [(20 + k, f"{sentences(30 + k, 40)} {passage[k:]} {sentences(60 + k, 20)}") for k in range(12)]
    return odd_rows() + rows + [(40, f"{passage} {passage}"), (41, "ab" * 500)]


def runs(covered):
    return sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))


def check_bytes(spark, rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = []
    for i, t in texts:
        covered = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                covered[k:k + length] = [True] * length
        want.append((i, len(t), sum(covered), runs(covered), bytes(b for b, c in zip(t, covered) if not c)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.without_repeats(documents(spark, rows, True), length).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_repeated_byte_passages(spark):
    check_bytes(spark, overlapping_rows(), 400)


def test_repeated_byte_passages_wait_on_disk(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "IN_MEMORY", 3)
    groups = suffix_dedup.Suffixes()
    for k in range(10):
        groups.append((k,))
    assert [x for x, in groups] == list(range(10)) and groups.size == 10 and len(groups.recent) < 3


def test_earlier_word_passages(spark):
    rows, length = overlapping_rows(), 13
    last = 2**63 - 1
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = defaultdict(lambda: last)
    for i, w in words:
        for k in range(len(w) - length + 1):
            x = tuple(w[k:k + length])
            first[x] = min(first[x], last if i is None else i)
    want = []
    for i, w in words:
        covered = {p for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < (last if i is None else i) for p in range(k, k + length)}
        want.append((i, len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered)))
    got = [tuple(r) for r in substring_dedup.without_earlier_passages(documents(spark, rows, True)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_large_groups_get_longer_prefixes(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_ROWS", 5)
    test_earlier_word_passages(spark)


def test_lines_of_many_sites_stay_once(spark):
    common, local = "subscribe to our weekly letter", "opening hours of this shop"
    rows = [(k, f"{sentences(k, 9)}\n{common}\n{local}", "en", f"s{k}.example" if k < 8 else None) for k in range(12)]
    rows += [(20 + k, f"{common}\nshort line\nseen on one site only", "en", "s0.example") for k in range(9)] + [(40, None, None, None), (41, "", None, "x")]
    few = [(50 + k, "a line that five sites share", "en", f"s{k}.example") for k in range(5)]
    docs = documents(spark, rows + few, True)
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs).collect()}
    assert len(got) == len(rows + few) and line_dedup.drop_boilerplate(docs).columns == docs.columns
    assert common in got[0].text and local in got[0].text
    assert all(common not in got[k].text for k in [*range(1, 12), *range(20, 29)])
    assert got[22].text == "short line\nseen on one site only" and got[22].n_chars == len(got[22].text)
    assert got[54].text == few[4][1] and got[40].text is None and got[41].text == ""


def test_short_lines_of_many_sites_stay_once(spark):
    rows = [(k, f"{sentences(k, 9)}\n\nAll rights reserved.\nHome\n\nshop {k % 5}", "en", f"s{k}.example") for k in range(20)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows)).collect()}
    assert got[0] == rows[0][1]
    assert all(got[k] == f"{sentences(k, 9)}\n\n\nshop {k % 5}" for k in range(1, 20))


def test_places_of_removed_lines_are_not_broadcast(spark):
    rows = [(k, f"{sentences(k, 9)}\nAll rights reserved.", "en", f"s{k}.example") for k in range(20)]
    plan = plan_of(line_dedup.drop_boilerplate(documents(spark, rows)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def item_table(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_benchmark_words(spark):
    items = [(1, sentences(70, 25)), (2, "Short question, here?"), (3, None), (4, "!?"), (5, sentences(70, 12)), (10, "é")]
    rows = odd_rows() + [(60, f"{sentences(71, 30)} {sentences(70, 25).upper()} {sentences(72, 30)}"), (61, "a short-question HERE b"),
                         (62, sentences(70, 9)), (63, sentences(70, 11) + " x")]
    plain = [(i, re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in rows]
    wanted = defaultdict(set)
    for i, t in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            wanted[tuple(w[k:k + 10])].add(str(i))
    want = []
    for i, w in plain:
        found = [(k, x) for x in wanted for k in range(len(w) - len(x) + 1) if tuple(w[k:k + len(x)]) == x]
        want.append((i, sorted({p for k, x in found for p in range(k, k + len(x))}), sorted({n for _, x in found for n in wanted[x]})))
    docs = documents(spark, rows).select("doc_id", "text", decontamination.row_key().alias("key"))
    got = [(r.doc_id, r.covered, r["items"]) for r in decontamination.with_hits(docs, item_table(spark, items)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_benchmark_passages_are_cut(spark):
    passage = sentences(70, 12)
    rows = [(1, f"Before, {sentences(5, 40)}: {passage}! After."), (2, passage), (3, "clean text"), (4, None), (5, "")]
    rows.append((6, f"\x00one\x00 two {sentences(6, 40)}, {passage.replace(' ', ' \x00')}\x00 and {passage} end"))
    docs = documents(spark, rows, True)
    out = decontamination.decontaminated(docs, item_table(spark, [(1, passage)]))
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and set(got) == {1, 3, 4, 5, 6}
    assert got[6] == f"\x00one\x00 two {sentences(6, 40)}, " + " \x00" * 11 + "\x00 and " + " " * 11 + " end"
    assert got[1].startswith(f"Before, {sentences(5, 40)}: ") and got[1].endswith("! After.") and passage.split()[0] not in got[1].split()[45:]
    assert decontamination.decontaminated(docs, item_table(spark, [])).count() == 6


def test_empty_tables(spark):
    docs = documents(spark, [])
    for out in (suffix_dedup.without_repeats(docs), substring_dedup.without_earlier_passages(docs), line_dedup.drop_boilerplate(docs),
                decontamination.decontaminated(docs, item_table(spark, [(1, "a b")]))):
        assert out.count() == 0


def test_passages_just_below_and_above_the_length(spark):
    below, above = sentences(91, 200)[:399], sentences(92, 200)[:401]
    rows = [(k, f"{sentences(k, 60)}\n{passage}\n{sentences(50 + k, 60)}") for k, passage in enumerate([below, above] * 2)]
    # A different letter at each end keeps the repeat from reaching beyond the passage.
    rows = [(k, t.replace("\n", "abcd"[k])) for k, t in rows]
    got = {r.doc_id: r.n_removed for r in suffix_dedup.without_repeats(documents(spark, rows)).collect()}
    assert got[0] == got[2] == 0 and got[1] == got[3] == 401
