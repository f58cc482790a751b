"""The prefix tree against one built conversation by conversation."""

import random
from collections import defaultdict

import pytest

from regiolens.llm.prefix_trie import prefix_trie, turn_paths


def expected(conversations):
    """``conversations``: id -> list of (role, text).  Nodes by beginning, then as rows."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), len(children[n]), leaves[n], saved[n], tuple(sorted(ends[n])))
        for n, ids in members.items()
    }


def trie(paths):
    nodes, ends = prefix_trie(paths)
    ids = defaultdict(list)
    for row in sorted(ends.collect(), key=lambda r: r.piece):
        ids[row.first_end] += row.conv_ids
    return {
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, tuple(ids[r.first_end] if r.first_end is not None else []))
        for r in nodes.collect()
    }


@pytest.mark.parametrize("parts", [1, 7])
def test_tree_equals_a_plain_one(spark, parts):
    picks = random.Random(parts)
    # Made-up turns: few different ones, so that beginnings are shared; one conversation is very common, two are long.
    turns = [("user", "hello"), ("user", ""), ("bot", "hello"), ("bot", "é👍 yes"), ("", "a" * 1000)]
    talks = {n: picks.choices(turns, weights=[9, 1, 4, 2, 1], k=picks.randint(1, 7)) for n in range(0, 12_000, 20)}
    talks |= {n: turns[:3] for n in range(5, 20_000, 40)}
    talks |= {90_001: turns * 60, 90_002: turns * 60 + turns[:1], 90_003: turns * 40}
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    picks.shuffle(rows)
    paths = turn_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5))
    silent = spark.createDataFrame([(7_777_777, [], []), (3, [], [])], paths.schema)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(parts == 1).lower())
    got = trie(paths.unionByName(silent))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == expected(talks | {7_777_777: [], 3: []})


def test_missing_and_repeated_turns(spark):
    rows = [(1, 0, "user", "b"), (1, None, None, "x"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"), (2, 5, "", "x"), (2, 6, "user", None)]
    paths = turn_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = {1: [("", "x"), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", "x"), ("user", "")]}
    assert trie(paths) == expected(want)


def test_no_conversations(spark):
    assert trie(turn_paths(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))) == set()
