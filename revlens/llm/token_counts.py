"""Counting the tokens of texts under a byte-pair vocabulary, without producing the tokens.

A word starts as single symbols. A heap holds its adjacent pairs by merge rank and a linked list its remaining symbols; the
lowest-ranked pair is merged until none is left, and the word has as many tokens as it had symbols, less the merges made.
The vocabulary file decides how texts are cut into words and which strings are special.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.common import documents

VOCABULARY = "byte_bpe_50k.json"
# Texts of more tokens do not fit into one training sequence.
TOKEN_LIMIT = 1024
# Each Python worker remembers the counts of so many words, none longer than so many characters.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 50
# A space between two visible characters always starts a new word.
WORD_START = re.compile("(?<=[!-~À-ɏ])(?= [!-~À-ɏ])")


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for the byte-pair vocabulary ``spec`` (the JSON text of its file)."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        model, tokenizer = described["model"], Tokenizer.from_str(spec)
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word, given in the vocabulary's own alphabet."""
        symbols: list[str | None] = list(word)
        symbols[-1] += self.suffix
        n, rank = len(symbols), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = [(r, k) for k in range(n - 1) if (r := rank((symbols[k], symbols[k + 1]))) is not None]
        heapify(pairs)
        merges = 0
        while pairs:
            r, k = heappop(pairs)
            right = after[k]
            # A pair whose symbols have changed since is out of date.
            if symbols[k] is None or right == n or rank((symbols[k], symbols[right])) != r:
                continue
            symbols[k], symbols[right] = symbols[k] + symbols[right], None
            after[k] = follower = after[right]
            merges += 1
            if follower < n:
                before[follower] = k
                if (r := rank((symbols[k], symbols[follower]))) is not None:
                    heappush(pairs, (r, k))
            if (left := before[k]) >= 0 and (r := rank((symbols[left], symbols[k]))) is not None:
                heappush(pairs, (r, left))
        return n - merges

    def text(self, text: str) -> int:
        """Tokens of ``text``; each special string in it is one."""
        if self.special is not None and (parts := self.special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.plain, parts))
        return self.plain(text)

    def plain(self, text: str) -> int:
        known, total = self.known, 0
        for part in WORD_START.split(text):
            count = known.get(part)
            if count is None:
                whole = part if self.normalizer is None else self.normalizer.normalize_str(part)
                count = sum(self.word(word) for word, _ in self.splitter.pre_tokenize_str(whole))
                if len(part) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[part] = count
            total += count
        return total


@lru_cache(maxsize=2)
def counter(spec: str) -> TokenCounter:
    """One counter for each Python worker, whatever the number of tasks it runs."""
    return TokenCounter(spec)


def with_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs``, repeated rows included; null text counts as empty. The
    vocabulary file at ``path`` is read once, on the driver."""
    with open(path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter(spec.value).text)

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), tokens(text).alias("n_tokens"))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its bytes, its tokens and whether they exceed one training sequence."""
    counts = with_token_counts(documents(spark, root, "doc_id", "text"), vocabulary_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
