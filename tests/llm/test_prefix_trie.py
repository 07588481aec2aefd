"""Shared beginnings of conversations against a count by brute force. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from objtable.llm import prefix_trie as trie


def brute_force(sessions):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in sorted(sessions.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        cost = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += cost
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in own if len(sessions[c]) == len(node)).encode()).hexdigest()) for node, own in members.items())


def found(spark, sessions, partitions=4):
    rows = spark.createDataFrame([(c, [list(t) for t in turns]) for c, turns in sessions.items()], "conv_id long, turns array<struct<role:string,text:string>>").selectExpr("*", "1 as depth")
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.prefix_trie(spark, rows.repartition(partitions)).collect())


@pytest.mark.parametrize(("seed", "shard", "kinds"), [(1, 3, 2), (2, 40, 3), (3, 200_000, 3), (4, 25, 50)])
def test_random_conversations(spark, monkeypatch, seed, shard, kinds):
    rng = random.Random(seed)
    monkeypatch.setattr(trie, "_SHARD_TURNS", shard)
    monkeypatch.setattr(trie, "_IDS_A_ROW", 7)
    sessions = {i: tuple((rng.choice(["user", "assistant"]), "é" * rng.randrange(kinds)) for _ in range(rng.randrange(7))) for i in range(300)}
    sessions |= {i: sessions[5] for i in range(1000, 1200)}
    assert found(spark, sessions) == brute_force(sessions)


def test_long_and_turnless_conversations(spark):
    long = tuple(("user", str(i % 7)) for i in range(80))
    sessions = {1: (), 2: (), 3: long, 4: long, 5: long[:50], 6: (("", ""),)}
    assert found(spark, sessions) == brute_force(sessions)
    endless = found(spark, {1: (("user", "x"),) * 20_000, 2: (("user", "x"),) * 10_000})
    assert len(endless) == 20_001 and endless[0][3:7] == (2, 1, 1, 10_000)
    assert found(spark, {1: (), 2: ()}) == [(1, 0, -1, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())]


def test_rows_become_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", None), (1, 1, None, "b"), (None, 1, "user", "lost"), (1, 2, "user", "c"), (2, 0, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as turns")
    turns = trie.ordered_turns(df)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {1: [("user", ""), ("", "b"), ("user", "c"), ("user", "c")], 2: [("", "")]}
    assert trie.prefix_trie(spark, turns.limit(0)).collect() == []


def test_double_array_holds_only_its_sequences():
    sequences = sorted({tuple(random.Random(i).choices(range(90), k=1 + i % 6)) for i in range(500)})
    first, numbers = np.concatenate(([0], np.cumsum([len(s) for s in sequences]))), np.array([n for s in sequences for n in s])
    packed = trie.DoubleArray(numbers, first)
    nodes = {}
    for depth, (left, at) in enumerate(packed.walk(numbers, first), 1):
        for row, node in zip(left, at, strict=True):
            assert nodes.setdefault(int(node), sequences[row][:depth]) == sequences[row][:depth]
    assert len(nodes) == len({s[:d] for s in sequences for d in range(1, len(s) + 1)}) == (packed.check >= 0).sum()
    with pytest.raises(ValueError):
        list(packed.walk(np.array([89, 89, 89, 89]), np.array([0, 4])))
