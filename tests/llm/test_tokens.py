"""Token counts and alignments, against the tokenizer libraries and brute force."""

import base64
import bisect
import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm import token_alignment, token_counts

from .rows import documents, odd_rows


def mixed_texts(n):
    """Random texts of letters, digits, punctuation, white space, emoji and scripts beyond Latin."""
    draw = random.Random(3)
    parts = ["the ", "Haus", "12 345", "  ", "\n\n", "\t", "don't", "ö", "日本", "語", "🙂", "👩‍👩‍👧", "!?", "...", " ", " ", "\x1c", "\x85", "aaaa", "ский", "▁", "<s>"]
    return ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(name):
    path = token_counts.vocabulary_path(name)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    library = Tokenizer.from_file(path)
    texts = [t or "" for _, t in odd_rows()] + mixed_texts(400)
    texts += ["<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endof", "a" * 5000, "ab" * 3000, " " * 700, "՘₏\U00010940x"]
    for text in texts:
        assert counter.text(text) == len(library.encode(text, add_special_tokens=False).ids), text[:80]


def test_counts_of_odd_rows(spark):
    rows = odd_rows()
    got = token_counts.with_token_counts(documents(spark, rows, True), token_counts.vocabulary_path()).collect()
    library = Tokenizer.from_file(token_counts.vocabulary_path())
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert token_counts.with_token_counts(documents(spark, []), token_counts.vocabulary_path()).count() == 0


def test_unsupported_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter('{"version": "1.0", "added_tokens": [], "model": {"type": "WordLevel", "vocab": {"a": 0}, "unk_token": "a"}}')


def brute_force_alignment(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) by direct comparison of byte ranges."""
    first, second = (token_counts.vocabulary_path(x) for x in (token_alignment.FIRST, token_alignment.SECOND))
    a_library, b_library = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_library.encode_special_tokens = True
    ids, groups = [], []
    for text in texts:
        a, b = a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)
        a_bytes = [tiktoken_bytes()[x] for x in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in map(b_library.id_to_piece, b)]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            ids.append(([], []))
            groups.append([])
            continue
        a_ends, b_ends = (list(accumulate(map(len, x))) for x in (a_bytes, b_bytes))
        both = sorted(set(a_ends) & set(b_ends))
        ids.append((a, b))
        sides = [[[x for x, _ in run] for _, run in groupby(zip(t, ends), lambda p: bisect.bisect_left(both, p[1]))] for t, ends in ((a, a_ends), (b, b_ends))]
        groups.append(list(zip(*sides)))
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    docs = Counter(p for x in links for p in set(x))
    top = {}
    for (x, _), n in docs.items():
        top[x] = max(top.get(x, 0), n)
    return [(len(a), len(b), len(g), len(x), sum(docs[p] == top[p[0]] for p in x), sum(docs[p] for p in x),
             hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g).encode()).hexdigest() if g else "")
            for (a, b), g, x in zip(ids, groups, links)]


@cache
def tiktoken_bytes():
    """Bytes of each token by its rank, from the vocabulary's other file."""
    with open(token_counts.vocabulary_path("byte_bpe_50k.tiktoken"), "rb") as file:
        return {int(k): base64.b64decode(t) for t, k in map(bytes.split, file)}


@pytest.mark.parametrize("frequent", [0, 40, 100_000])
def test_alignment_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = [t for _, t in odd_rows()] + mixed_texts(60) + ["a" * 3000, " b" + "a" * 999, "=" * 501, "<|endoftext|> </s> x", "x  y", " lead", "ﬁ ①"]
    docs = documents(spark, list(enumerate(texts)), True)
    found = token_alignment.staged(token_alignment.aligned(docs, *(token_counts.vocabulary_path(x) for x in (token_alignment.FIRST, token_alignment.SECOND))))
    got = {r.doc_id: r for r in token_alignment.with_counterparts(found).collect()}
    want = brute_force_alignment([t or "" for t in texts])
    assert sum(w[0] > 0 for w in want) > 40 and len(got) == len(texts)
    for k, w in enumerate(want):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == w, texts[k]


def test_common_ends():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (np.array(sorted(draw.sample(range(400), draw.choice([0, 1, 5, 100, 300])))) for _ in range(2))
        both = sorted(set(a.tolist()) & set(b.tolist()))
        in_a, in_b = token_alignment.common_ends(a, b)
        assert [int(a[k]) for k in in_a] == [int(b[k]) for k in in_b] == both


def test_large_groups_are_counted_by_distinct_tokens(monkeypatch):
    a, b = np.array([1, 1, 2, 3, 1]), np.array([7, 8, 7, 7])
    sizes = np.array([1, 4]), np.array([2, 2])
    want = [x.tolist() for x in token_alignment.linked_pairs(a, b, *sizes)]
    monkeypatch.setattr(token_alignment, "LINKS_WRITTEN_OUT", 1)
    assert [x.tolist() for x in token_alignment.linked_pairs(a, b, *sizes)] == want


def test_alignment_of_no_documents(spark):
    found = token_alignment.aligned(documents(spark, []), *(token_counts.vocabulary_path(x) for x in (token_alignment.FIRST, token_alignment.SECOND)))
    assert token_alignment.with_counterparts(token_alignment.staged(found)).count() == 0
