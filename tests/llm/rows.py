"""Made-up document rows for the tests, odd ones included."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns named like those the operators use themselves.
CLASHING = ["key", "row", "found", "w", "m", "n", "host", "size", "copies", "pick", "line", "fingerprint", "hit", "kept"]


def sentences(seed: int, n_words: int, vocabulary: int = 4000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, rows, clashing=False):
    """``rows`` of (doc_id, text[, lang[, source]]) as a documents table."""
    full = [(*r, *[None, "a.example"][len(r) - 2:])[:4] for r in rows]
    schema, extra = COLUMNS, ()
    if clashing:
        schema += "".join(f", {c} string" for c in CLASHING)
        extra = tuple("x" for _ in CLASHING)
    return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None, *extra) for r in full], schema)


def odd_rows():
    """Null and repeated rows, empty, blank and very long texts, and texts beyond ASCII."""
    long, shared = sentences(1, 30000), sentences(2, 120)
    return [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, shared), (6, f"intro {shared} end"), (7, shared), (7, shared),
            (None, shared), (None, None), (8, "é ü ß " * 200), (9, "日本語 テスト\n" * 90), (10, "a" * 1200), (11, " x\x00y " * 5)]
