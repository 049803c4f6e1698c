"""The conversation trie against a plain one built in memory.

All turns in these tests are made up."""

from __future__ import annotations

import hashlib
import random

from eventflow.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """(conv_id, depth) -> the other columns."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, list[tuple]] = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved, out = {}, {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        saved[p] = own + sum(saved[c] for c in children[p])
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        out[min(members[p]), len(p)] = (
            min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def built(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, TURNS)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = conversation_trie(turns, listed).collect()
    named = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got}
    assert len(named) == len(got)
    return named


def test_random_conversations(spark):
    rng = random.Random(11)
    conversations = {rng.randrange(-500, 10**12): [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(7))] for _ in range(150)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert built(spark, rows, conversations) == plain_trie(conversations)


def test_nulls_ties_and_long_conversations(spark):
    rows = [(1, None, "user", None), (1, 3, None, "b"), (2, 0, "user", ""), (2, 0, "zoe", "b"), (None, 1, "user", "x")]
    rows += [(c, t, "user", f"{t}") for c in (7, 8) for t in range(300)] + [(8, 300, "user", "more")]
    conversations = {1: [("user", ""), ("", "b")], 2: [("user", ""), ("zoe", "b")]}
    conversations |= {c: [("user", str(t)) for t in range(300)] for c in (7, 8)}
    conversations[8].append(("user", "more"))
    assert built(spark, rows) == plain_trie(conversations)


def test_equal_and_turnless_conversations(spark):
    rows = [(c, 0, "user", "same") for c in range(2, 40)]
    assert built(spark, rows, range(40)) == plain_trie({c: [("user", "same")] * (c > 1) for c in range(40)})
    assert built(spark, [], [5]) == plain_trie({5: []})
    assert built(spark, []) == {}
