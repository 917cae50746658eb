"""Conversation repair against an exhaustive search. All turns are made up for the test, faults included."""

import hashlib
import random
import re
from functools import cache
from itertools import product

from revlens.llm import conversation_repair


def cheapest(rows):
    """(cost, edits, repaired turns) over all ways to edit ``rows`` of (role, text, fault), by plain search."""
    @cache
    def best(k, said, inserted):
        """``said`` are the initials so far, shortened to what the grammar still needs; ``inserted`` of the last ones are new."""
        ways = [(0, "", ())] if k == len(rows) and re.fullmatch("(s?(ua)+)?", said) else []

        def say(new, text, cost, edit, *then):
            if new and open_to(said + new[0]):
                c, e, t = best(then[0], shortened(said + new[0]), then[1])
                ways.append((cost + c, edit + e, ((new, text), *t)))

        if k < len(rows):
            role, text, fault = rows[k]
            c, e, t = best(k + 1, said, 0)
            ways.append((4 + c, "D" + e, t))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                say(role, text, more, "K", k + 1, 0)
                for new in ("user", "assistant"):
                    say(new, text, 3 + more, "R", k + 1, 0)
        # More than two insertions in a row never pay.
        for new in ("user", "assistant") if inserted < 2 else ():
            say(new, "", 3, "I", k, inserted + 1)
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def open_to(said):
    return re.fullmatch("s?(ua)*u?", said) is not None


def shortened(said):
    return re.sub("(ua)+", "ua", said)


def expected(turns):
    """The report of one conversation, from its (turn, role, text)."""
    turns = sorted(turns, key=lambda x: [(v is not None, v) for v in x])
    seen, rows = set(), []
    for _, role, text in turns:
        fault = None
        if not re.search("[^\x20\x09-\x0d]", text or ""):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not re.search("[.!?][\x20\x09-\x0d]*$", text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")):
            fault = "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [(role or " ")[0] for role, _, _ in rows]
    cost, edits, result = cheapest(rows)
    faults = [f for _, _, f in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest())


def test_repair_equals_exhaustive_search(spark):
    draw = random.Random(11)
    roles, texts = ["system", "user", "user", "assistant", "assistant", None, "tool"], ["Yes.", "No!", "Why? \n", "and then", " \t", "", None, "Ça va… ", "Good."]
    talks = {k: [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Turn {draw.random()}.")
                 for _ in range(draw.randrange(8))] for k in range(250)}
    talks[2**60 + 1] = [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(7)]
    talks[None] = [(5, "user", "Hello."), (9, "assistant", "Hello to you.")]
    turns = spark.createDataFrame([(i, *t, "x") for i, x in talks.items() for t in x], "conv_id bigint, turn bigint, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in talks] * 2, "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repaired(turns, ids).collect()}
    assert got == {i: expected(x) for i, x in talks.items()}


def test_cheapest_edits_of_all_short_words():
    kinds = {"s": ("system", None), "u": ("user", None), "a": ("assistant", None), "x": (None, None), "U": ("user", "truncated"), "d": ("user", "blank")}
    for n in range(5):
        for word in product(kinds, repeat=n):
            cost, edits, _ = cheapest([(kinds[k][0], str(i), kinds[k][1]) for i, k in enumerate(word)])
            assert conversation_repair.cheapest_edits("".join(word)) == (cost, edits), word


def test_long_conversations_share_few_nodes():
    draw = random.Random(2)
    word = "".join(draw.choices("suaxSUAXd", k=100_000))
    cost, edits = conversation_repair.cheapest_edits(word)
    assert len(edits) - edits.count("I") == len(word) and cost > 0
    assert conversation_repair.before.cache_info().currsize < 2000


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_repair.repaired(turns, turns).count() == 0
