"""The trie of shared openings against a plain count over all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyspark.llm.trie import conversation_trie, equal_conversations

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, parent string"


def brute_trie(turns: dict[int, list[tuple]]) -> set[tuple]:
    """Every node from the list of its members."""
    members: dict[tuple, list[int]] = {}
    for conv, path in turns.items():
        path = tuple((r or "", t or "") for r, t in path)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    inner = {p[:-1] for p in members if p}
    out = set()
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(p) == len(node) + 1 for p in below)
        out.add((min(convs), len(node), parent, len(convs), children, sum(p not in inner for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def trie(spark, turns: dict[int, list[tuple]]) -> set[tuple]:
    frame = spark.createDataFrame([(c, p, "own") for c, p in turns.items()], SCHEMA).repartition(3)
    digests = {r.ends_conv_id: r.ends_sha256 for r in equal_conversations(frame).collect()}
    rows = conversation_trie(frame).collect()
    nodes = {(*r[:7], digests.get(r.ends_conv_id, hashlib.sha256(b"").hexdigest())) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.mark.parametrize("longest", [1, 3, 9])
def test_every_node_of_random_conversations(spark, longest):
    """The turns are made up from few texts, so that openings repeat; some are null, empty or not ASCII."""
    draw = random.Random(longest)
    words = [("user", "hi"), ("user", None), ("user", ""), (None, "hi"), ("assistant", "é😀 ok"), ("a", "1:b")]
    turns = {c * 700: draw.choices(words, k=draw.randint(0, longest)) for c in range(60)}
    turns |= {c: turns[0] for c in range(1, 30)}
    assert trie(spark, turns) == brute_trie(turns)


def test_one_long_conversation_and_its_openings(spark):
    """The turns are made up."""
    path = [("user", f"turn {i}") for i in range(45)]
    turns = {9: path, 4: path[:44], 5: path[:17] + [("user", "other")], 1: path[:1], 7: path[:16]}
    assert trie(spark, turns) == brute_trie(turns)


def test_conversations_without_turns_ids_or_rows(spark):
    frame = spark.createDataFrame([(3, None, "a"), (2, [], "b"), (None, [("u", "x")], "c"), (3, None, "a")], SCHEMA)
    assert [tuple(r) for r in conversation_trie(frame).collect()] == [(2, 0, None, 2, 0, 1, 0, 2)]
    assert conversation_trie(frame.limit(0)).count() == 0 == equal_conversations(frame.limit(0)).count()
