"""The conversation trie against a plain nested-loop version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from barsmith.llm.prefix_trie import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1]))
                    for n in below if n)
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(n[:-1] == node for n in members if n), sum(n not in inner for n in below), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_rows(trie) -> list[tuple]:
    return [tuple(row) for row in trie.collect()]


def test_shared_beginnings(spark):
    # Made-up turns: few different ones, so that many conversations share beginnings.
    rng = random.Random(5)
    said = [("user", "a b"), ("user", "a  c\nd"), ("assistant", "x"), ("assistant", ""), ("", "a b")]
    conversations = {c: [rng.choice(said[:3] if rng.random() < 0.8 else said)
                         for _ in range(rng.choice([0, 1, 2, 3, 3, 5]))] for c in range(-3, 300)}
    conversations |= {c: [said[0]] * 2 for c in range(1000, 1400)}  # a very common conversation
    rows = [(c, n, *turn, "x") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    made = trie_rows(prefix_trie(turns, ids))
    expected = plain_trie(conversations)
    assert len(made) == len(expected) and set(made) == expected


def test_missing_numbers_roles_and_ids(spark):
    rows = [(1, None, None, "late"), (1, 0, "user", None), (1, 0, "user", None), (None, 1, "user", "lost"),
            (2, 5, "", "late")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = plain_trie({1: [("", "late"), ("user", ""), ("user", "")], 2: [("", "late")]})
    assert set(trie_rows(prefix_trie(turns))) == expected
    assert prefix_trie(turns.where("conv_id > 5")).count() == 0


def test_one_very_long_conversation(spark):
    turns = spark.range(20_000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "'w' as text")
    rows = trie_rows(prefix_trie(turns))
    assert len(rows) == 20_001 and {r[6] for r in rows} == {0} and {r[5] for r in rows} == {1}
