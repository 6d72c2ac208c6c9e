"""Shared prefixes against plain dictionaries.  The chat turns are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import prefix_trie
from strata.llm.prefix_trie import NodeSlots, prefix_nodes, prefix_paths

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def expected(conversations):
    """conv_id, depth, parent's conv_id, members, children, leaves and saved words of every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *below[n]) for n, m in members.items())


def found(spark, conversations, **options):
    rows = [(c, t, role, text, "x", "y") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_nodes(prefix_paths(spark.createDataFrame(rows, SCHEMA), ids), **options)
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens) for r in nodes.collect())


@pytest.mark.parametrize("band", [1024, 3])
def test_nodes_match_dictionaries(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    rng = random.Random(band)
    texts = ["one", "two words", "", "now three words"]
    conversations = {c: [("ua"[t % 2], rng.choice(texts[: 1 + c % 4])) for t in range(rng.choice([0, 1, 3, 6, 11]))] for c in range(150)}
    assert found(spark, conversations, shard_rows=200) == expected(conversations)


def test_many_children_of_one_node(spark):
    conversations = {c: [("user", f"text {c % 300}")] for c in range(400)}
    assert found(spark, conversations) == expected(conversations)


def test_nulls_and_empty_table(spark):
    rows = [(1, None, None, None, "x", "y"), (2, 5, "", "", "x", "y")]
    nodes = prefix_nodes(prefix_paths(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.depth, r.n_convs) for r in nodes) == [(0, 2), (1, 2)]
    assert prefix_nodes(prefix_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 2**64, (5000, 2), np.uint64)
    digests[:100, 0] = 7  # half of a digest may repeat
    table = NodeSlots(digests)
    assert sorted(table.slots) == list(range(5000)) and (table.find(digests) == table.slots).all()
    assert (table.find(digests + np.uint64(1)) == -1).all()
