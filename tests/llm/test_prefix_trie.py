"""The tree of shared beginnings against one built in memory.  All turns are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from funnelcast.llm import prefix_trie as module
from funnelcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def tree_in_memory(conversations: dict[int, tuple]) -> list[tuple]:
    """Rows of the nodes' columns after the digest, from turns in order."""
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, names in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(names) - 1) * len(node[-1][1]) if node else 0
    return [
        (min(names), len(node), min(members[node[:-1]]) if node else None, len(names), children[node], leaves[node], saved[node])
        for node, names in members.items()
    ]


def made_up(seed: int, n: int) -> dict[int, tuple]:
    draw = random.Random(seed)
    return {
        name * 7 - 20: tuple((draw.choice("ua"), "hey" * draw.randint(0, 2)) for _ in range(draw.randint(0, 6)))
        for name in range(n)
    }


def as_rows(conversations: dict[int, tuple]) -> list[tuple]:
    return [(name, i, role, text, "x") for name, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def check(spark, conversations: dict[int, tuple]) -> None:
    names = spark.createDataFrame([(name,) for name in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(as_rows(conversations), SCHEMA), names)
    nodes = trie.nodes.collect()
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(row[1:]) for row in nodes), key=key) == sorted(tree_in_memory(conversations), key=key)
    depth = {row.node: row.depth for row in nodes}
    assert len(depth) == len(nodes)
    assert {row.conv_id: depth[row.node] for row in trie.ends.collect()} == {n: len(t) for n, t in conversations.items()}


def test_nodes_equal_a_tree_in_memory(spark):
    check(spark, made_up(1, 300))


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "MAX_CELLS", 8)
    check(spark, made_up(2, 100))


def test_one_conversation(spark):
    check(spark, {5: (("u", "hi"), ("a", "hello"))})
    check(spark, {5: ()})


def test_odd_rows(spark):
    rows = [
        (1, None, "u", "first", ""), (1, 3, None, "b", ""), (1, 3, None, "b", ""), (1, 9, "a", None, ""),
        (2, 0, "u", "first", ""), (2, 1, "", "b", ""), (2, 2, "", "b", ""), (2, 3, "a", "", ""),
        (None, 0, "u", "of no conversation", ""),
    ]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()
    assert sorted((row.depth, row.n_convs, row.saved_tokens) for row in nodes) == [(0, 2, 7), (1, 2, 7), (2, 2, 2), (3, 2, 1), (4, 2, 0)]


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_sketch_never_counts_too_low(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 3000)
    keys = np.concatenate([keys, keys[:1000]])
    bits = module.crowded_cells(spark.createDataFrame([(int(k),) for k in keys], "a long").repartition(7), 2**14)
    crowded = [np.unpackbits(row)[module._cells(keys, i, 2**14)] for i, row in enumerate(bits)]
    repeated = np.isin(np.arange(4000), [*range(1000), *range(3000, 4000)])
    assert np.all((crowded[0] & crowded[1])[repeated] == 1)
    assert np.mean((crowded[0] & crowded[1])[~repeated]) < 0.2
