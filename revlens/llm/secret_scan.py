"""Finding secrets in texts: fixed patterns, and the formats learned from what they find.

Credentials that the patterns find serve as labelled examples. For each kind, a prefix tree of examples is reduced to a
probabilistic automaton by merging states whose statistics are compatible (the ALERGIA method). Every other token as
long as the shortest examples is then scored by how likely the automata produce it; those that fit a format as well as the
examples do, and better than they fit the way the corpus spells its words, are added.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import documents, staged
from revlens.operators.topk import top_k_per_group

# Kinds in the order in which spans of equal start are listed, with pattern, secret's group and least length.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "format")

# Runs of the characters that secrets are made of. Dots at either end are taken as the sentence's.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+(?:\.+[A-Za-z0-9+/_=-]+)*")
# The shortest secret that the fixed patterns find.
LEAST_LENGTH = 8
# Examples learned from for each kind, those with the smallest hashes, and the longest of them.
EXAMPLES = 500
MAX_EXAMPLE_LENGTH = 200
MERGE_ALPHA = 0.05
# A candidate must be at least as likely, per character, as all but this share of the examples.
REJECTED_EXAMPLES = 0.05
UNSEEN = 1e-4
# Characters whose pairs a task counts at a time, and tokens whose verdict it remembers.
COUNTED_AT_ONCE = 1_000_000
REMEMBERED = 100_000


def base_spans(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, secret) of the fixed patterns, by start and then kind."""
    found = []
    plain = text.lower()
    if any(k in plain for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(start, KINDS[k], end, secret) for start, k, end, secret in sorted(found)]


# ---------------------------------------------------------------- formats

# Character classes are the automata's symbols; a class spreads its probability evenly over its characters.
CLASSES = (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G"))
CLASS_OF = {c: name for chars, name in CLASSES for c in chars}
CLASS_BITS = {name: math.log2(len(chars)) for chars, name in CLASSES}


# The characters of tokens, numbered from 1; 0 is what lies between tokens.
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
NUMBER_OF = {c: k for k, c in enumerate(CHARACTERS, 1)}
BYTE_NUMBERS = np.array([NUMBER_OF.get(chr(b), 0) for b in range(256)])
N_CHARACTERS = len(CHARACTERS) + 1


class Spelling:
    """How likely each character follows another in the words of a corpus."""

    def __init__(self, pairs: np.ndarray):
        """``pairs`` counts each pair of successive characters."""
        pairs = pairs.reshape(N_CHARACTERS, N_CHARACTERS)
        plain = (pairs.sum(axis=0) + 1) / (pairs.sum() + N_CHARACTERS)
        kinds = np.maximum((pairs > 0).sum(axis=1, keepdims=True), 1)
        self.bits = np.log2((pairs + kinds * plain) / (pairs.sum(axis=1, keepdims=True) + kinds)).tolist()

    def score(self, text: str) -> float:
        """Mean log2-probability of each character of ``text`` and its end."""
        at, bits = 0, 0.0
        for c in text:
            to = NUMBER_OF[c]
            bits += self.bits[at][to]
            at = to
        return (bits + self.bits[at][0]) / (len(text) + 1)


def pair_counts(texts: list[str]) -> np.ndarray:
    """How often each pair of characters stands in the tokens of ``texts``, ends of tokens included."""
    numbers = BYTE_NUMBERS[np.frombuffer("\n".join(["", *texts, ""]).encode(), np.uint8)]
    counts = np.bincount(numbers[:-1] * N_CHARACTERS + numbers[1:], minlength=N_CHARACTERS ** 2)
    counts[0] = 0
    return counts


class Format:
    """A probabilistic automaton inferred from example strings, beside the ``spelling`` of ordinary words."""

    def __init__(self, examples: Iterable[str], spelling: Spelling):
        self.spelling = spelling
        self.ends, self.steps = [0], [{}]
        for example in examples:
            at = 0
            for c in example:
                step = self.steps[at].setdefault(CLASS_OF.get(c, c), [0, len(self.steps)])
                step[0] += 1
                if step[1] == len(self.steps):
                    self.ends.append(0)
                    self.steps.append({})
                at = step[1]
            self.ends[at] += 1
        self._merge_states()
        self.total = [self.visits(s) for s in range(len(self.steps))]
        scores = sorted(self.score(x) for x in examples)
        self.least = scores[int(REJECTED_EXAMPLES * len(scores))] if scores else math.inf

    def visits(self, state: int) -> int:
        return self.ends[state] + sum(n for n, _ in self.steps[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether all end and step frequencies from both states on agree within their Hoeffding bounds."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits(a), self.visits(b)
            if not n or not m:
                continue
            bound = math.sqrt(math.log(2 / MERGE_ALPHA) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            mine, theirs = self.steps[a], self.steps[b]
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in mine.keys() | theirs.keys():
                x, y = mine.get(symbol, (0, None)), theirs.get(symbol, (0, None))
                if abs(x[0] / n - y[0] / m) > bound:
                    return False
                if x[0] and y[0]:
                    pairs.append((x[1], y[1]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for symbol, (n, to) in self.steps[b].items():
                if step := self.steps[a].get(symbol):
                    step[0] += n
                    pairs.append((step[1], to))
                else:
                    self.steps[a][symbol] = [n, to]

    def _merge_states(self) -> None:
        """Visit states from the root on; merge each with the first settled state it is compatible with."""
        settled = [0]
        while True:
            done = set(settled)
            border = [(step[0], step) for s in settled for step in self.steps[s].values() if step[1] not in done]
            if not border:
                return
            step = max(border, key=lambda x: x[0])[1]
            state = step[1]
            for other in settled:
                if self._compatible(other, state):
                    step[1] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)

    def score(self, text: str) -> float:
        """Mean log2-probability of each character of ``text`` and its end."""
        at, bits = 0, 0.0
        for c in text:
            symbol = CLASS_OF.get(c, c)
            n, to = self.steps[at].get(symbol, (0, at))
            bits += math.log2(max(n / max(self.total[at], 1), UNSEEN)) - CLASS_BITS.get(symbol, 0)
            at = to
        bits += math.log2(max(self.ends[at] / max(self.total[at], 1), UNSEEN))
        return bits / (len(text) + 1)

    def fits(self, text: str) -> bool:
        """Whether ``text`` is as likely as the examples, and likelier than as an ordinary word."""
        score = self.score(text)
        return score >= self.least and score > self.spelling.score(text)


def outside(text: str, spans: list[tuple[int, str, int, str]]) -> list[str]:
    """The parts of ``text`` outside ``spans``, which are in order."""
    parts, at = [], 0
    for start, _, end, _ in spans:
        parts.append(text[at:start])
        at = max(at, end)
    return [*parts, text[at:]]


def learned_formats(docs: DataFrame) -> list[Format]:
    """A format for each kind of secret that the fixed patterns find in ``docs`` (text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, parts, size = np.zeros(N_CHARACTERS ** 2, np.int64), [], 0
        for batch in batches:
            examples = set()
            for text in batch["text"]:
                spans = base_spans(text or "")
                examples.update((kind, secret.strip(".")) for _, kind, _, secret in spans if len(secret) <= MAX_EXAMPLE_LENGTH)
                parts += outside(text or "", spans)
                size += len(text or "")
                if size > COUNTED_AT_ONCE:
                    counts += pair_counts(parts)
                    parts, size = [], 0
            yield pd.DataFrame([(*x, None, None) for x in examples if x[1]], columns=["kind", "secret", "pair", "n"])
        counts += pair_counts(parts)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"kind": None, "secret": None, "pair": seen, "n": counts[seen]})

    found = staged(docs.select("text").mapInPandas(run, "kind string, secret string, pair bigint, n bigint"))
    examples = found.where("kind is not null").select("kind", "secret").distinct()
    chosen = top_k_per_group(examples, ["kind"], [F.xxhash64("secret"), F.col("secret")], EXAMPLES).toPandas()
    pairs = np.zeros(N_CHARACTERS ** 2, np.int64)
    for pair, n in found.where("pair is not null").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    spelling = Spelling(pairs)
    return [Format(sorted(group), spelling) for _, group in chosen.groupby("kind")["secret"]]


class Formats(list):
    """Formats that remember whether a token fits any of them."""

    def __init__(self, formats: Iterable[Format]):
        super().__init__(formats)
        self.fit = lru_cache(REMEMBERED)(lambda token: any(f.fits(token) for f in self))


def all_spans(text: str, formats: list[Format]) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the fixed patterns and of further tokens that fit a learned format."""
    fit = formats.fit if isinstance(formats, Formats) else Formats(formats).fit
    spans = [(start, kind, end) for start, kind, end, _ in base_spans(text)]
    taken = [(start, end) for start, _, end in spans]
    for m in TOKEN.finditer(text) if formats else ():
        if (m.end() - m.start() >= LEAST_LENGTH and fit(m[0])
                and not any(start < m.end() and m.start() < end for start, end in taken)):
            spans.append((m.start(), "format", m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def scanned(docs: DataFrame, formats: list[Format]) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_format) of ``docs`` (doc_id, text). Spans count in code
    points and end before ``end``."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def row(text: str, formats: Formats) -> tuple:
        spans = all_spans(text, formats)
        kinds = [k for _, k, _ in spans]
        listed = [f"{k}:{start}:{end}" for start, k, end in spans]
        base = ",".join(x for x, k in zip(listed, kinds) if k != "format")
        return (*[kinds.count(k) for k in KINDS[:3]], hashlib.sha256(base.encode()).hexdigest(), ",".join(listed), kinds.count("format"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        formats = Formats(shared.value)
        for batch in batches:
            found = pd.DataFrame([row(t or "", formats) for t in batch["text"]],
                                 columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_format bigint")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the secrets found, by pattern and by learned format. Null text has none."""
    docs = documents(spark, root, "doc_id", "text")
    return scanned(docs, learned_formats(docs))
