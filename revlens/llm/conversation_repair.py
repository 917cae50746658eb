"""Repairing conversations whose turns are missing, blank, repeated, cut short or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn. Each turn may be kept,
given to the speaker whose turn it is, or deleted, and missing turns may be inserted; the cheapest edits are wanted.

What a turn needs depends only on its speaker and fault, so a conversation is a word over few symbols. All words are read from
their end into one word graph in which equal endings share their nodes: a node is known by its symbol and the node after it,
and nodes that call for the same edits are merged. The cheapest way on and its list of edits are worked out once for each node
and each state of the grammar, whatever the number of conversations that pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import staged

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

# States of the grammar: nothing yet, after the system's turn, after a user's turn, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
# The state after the turn that is due, and who speaks it.
DUE = [USER, USER, ASSISTANT, USER]
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
NEVER = float("inf")


class Node(NamedTuple):
    """For each state: the cost from here on beyond that of the cheapest state, the place of its list of edits in ASCII order,
    and the edits up to the next turn with the state they lead to."""

    cost: tuple[float, ...]
    order: tuple[int, ...]
    edits: tuple[tuple[str, int], ...]


def node_of(options: list[tuple[float, tuple, str, int]]) -> tuple[int, Node]:
    """The node with these ``options`` (cost, sort key of the edits, edits, next state), one for each state, after up to two
    insertions have been tried too; and the cost of its cheapest state."""
    best = []
    for state in range(4):
        tried, now = [], state
        for inserted in range(3):
            cost, key, edits, after = options[now]
            tried.append((cost + INSERT * inserted, ("I",) * inserted + key, "I" * inserted + edits, after))
            now = DUE[now]
        best.append(min(tried))
    least, keys = min(cost for cost, *_ in best), sorted({key for _, key, *_ in best})
    return int(least), Node(tuple(cost - least for cost, *_ in best), tuple(keys.index(key) for _, key, *_ in best),
                            tuple((edits, after) for *_, edits, after in best))


END = node_of([(0, ("",), "", EMPTY), (NEVER, ("",), "", SYSTEM), (NEVER, ("",), "", USER), (0, ("",), "", ASSISTANT)])[1]


@lru_cache(maxsize=None)
def before(symbol: str, node: Node) -> tuple[int, Node]:
    """The node for a turn ``symbol`` that ``node`` follows, and by how much it costs more. Symbols are ``d`` for a turn that has
    to go and the speaker's initial for others (``x`` if none is known), in capitals where the text is cut short. There are
    only a few dozen nodes."""
    def option(cost: float, edit: str, after: int) -> tuple[float, tuple, str, int]:
        return cost + node.cost[after], (edit, node.order[after]), edit, after

    options = []
    for state in range(4):
        ways = [option(DELETE, "D", state)]
        if symbol != "d":
            fault = CUT_SHORT if symbol.isupper() else 0
            ways.append(option(RELABEL + fault, "R", DUE[state]))
            if (symbol.lower(), state) in FOLLOWS:
                ways.append(option(fault, "K", FOLLOWS[symbol.lower(), state]))
        options.append(min(ways))
    return node_of(options)


def cheapest_edits(word: str) -> tuple[int, str]:
    """Cost and initials (Keep, Relabel, Delete, Insert) of the cheapest edits of a conversation, the least in ASCII order among
    equally cheap ones."""
    total, path = 0, [END]
    for symbol in reversed(word):
        more, node = before(symbol, path[-1])
        total += more
        path.append(node)
    total, state, edits = total + int(path[-1].cost[EMPTY]), EMPTY, []
    for node in reversed(path):
        some, state = node.edits[state]
        edits.append(some)
    return total, "".join(edits)


VISIBLE = "[^\\x20\\x09-\\x0D]"
SENTENCE_END = "[.!?][\\x20\\x09-\\x0D]*\\z"
PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
PLAN_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (x.split() for x in PLAN.split(", "))])
HASH_ARROW = pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of PLAN for each conversation, from its turns (conv_id, place, turn, initial, fault) in order."""
    for conv_id, rows in groupby(rows_of(batches), lambda row: row[0]):
        faults, word, illegal, turns, first, last, speaker = {"blank": 0, "duplicate": 0, "truncated": 0}, [], 0, 0, None, None, None
        for _, place, turn, initial, fault in rows:
            if not place:
                continue
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            illegal += speaker is not None and speaker + initial not in ("su", "ua", "au")
            speaker = initial
            kind = initial if initial in ("s", "u", "a") else "x"
            if fault is not None:
                faults[fault] += 1
                kind = kind.upper() if fault == "truncated" else "d"
            word.append(kind)
        cost, audit = cheapest_edits("".join(word))
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "gaps": last - first + 1 - turns if turns else 0, **faults,
                                           "illegal": illegal, "cost": cost, "audit": audit}], PLAN_ARROW)


def edited(role: str | None, text: str | None, edits: Iterator[str], state: int) -> tuple[list[str], int]:
    """The lines that stand for one turn (or, where ``edits`` end, for none) after its edits, and the state they lead to."""
    lines = []
    for edit in edits:
        if edit == "D":
            return lines, state
        if edit == "K":
            return [*lines, f"{role}:{text}"], FOLLOWS[role[0], state]
        state = DUE[state]
        lines.append(f"{SPEAKER[state]}:{text if edit == 'R' else ''}")
        if edit == "R":
            return lines, state
    return lines, state


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(of, repaired_sha256) from (conv_id, place, role, text, audit): first a conversation's audit, then its turns in
    order. Texts pass one by one, however long the conversation is."""
    for conv_id, rows in groupby(rows_of(batches), lambda row: row[0]):
        edits, state, digest, joint = iter(next(rows)[4]), EMPTY, hashlib.sha256(), ""
        for _, _, role, text, _ in chain(rows, [(None,) * 5]):
            lines, state = edited(role, text, edits, state)
            for line in lines:
                digest.update((joint + line).encode("utf-8"))
                joint = "\n"
        yield pa.RecordBatch.from_pylist([{"of": conv_id, "repaired_sha256": digest.hexdigest()}], HASH_ARROW)


def in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's ``rows`` together: first the one of place 0, then its turns by number (none first), role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn", "role", "text")


def repaired(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conv_id of ``turns`` (conv_id, turn, role, text) or ``conversations`` (conv_id): missing turn numbers, turns at fault,
    illegal successions, the cheapest repair and a hash of the repaired conversation, one ``role:text`` line for each turn.

    A turn has the first fault that applies: blank, duplicate of an earlier turn, or truncated, that is, not ending a sentence.
    Null texts are blank, null roles are no speaker's, null turn numbers come first, and null conv_ids are one conversation. A
    conversation without turns has zeros and an empty repair. The rows of a conversation pass through one task in order, as
    the hash demands, but are never held there together; only one letter for each of them is.
    """
    turns = turns.select("conv_id", F.lit(1).alias("place"), "turn", "role", "text")
    heads = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("turn"), *[F.lit(None).cast("string").alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "place", "role", "text").orderBy("turn")
    fault = (F.when(~F.coalesce(F.col("text").rlike(VISIBLE), F.lit(False)), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(SENTENCE_END), "truncated"))
    judged = in_order(turns.unionByName(heads).repartition("conv_id").withColumn("copy", F.row_number().over(copies)))
    plans = staged(judged.select("conv_id", "place", "turn", F.coalesce(F.substring("role", 1, 1), F.lit(" ")).alias("initial"), fault.alias("fault"))
                   .mapInArrow(planned, PLAN))
    heads = plans.select("conv_id", F.lit(0).alias("place"), "audit")
    hashes = in_order(turns.unionByName(heads, allowMissingColumns=True)).select("conv_id", "place", "role", "text", "audit").mapInArrow(
        hashed, "of bigint, repaired_sha256 string")
    return plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
