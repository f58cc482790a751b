"""SimHash groups against a comparison of all pairs, and the index on its own."""

import random

import numpy as np
import pytest
import xxhash

from regiolens.llm import simhash as S
from regiolens.llm.simhash import near_duplicates, simhash


def brute_fingerprint(text, size=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(codes, distance):
    """Smallest id reachable from each id."""
    root = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i, a in codes.items():
            for j, b in codes.items():
                if bin(a ^ b).count("1") <= distance and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


# Made-up texts: non-breaking spaces, capitals beyond ASCII, few words and very many.
TEXTS = [None, "", " \t ", "One", "one", "ÉTÉ été", "a b c d", "A  B\nC\td", "a b c", "x " * 5000, "y z " * 20000, "ß İ ſ K"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert simhash(text, 3) % (1 << 64) == brute_fingerprint(text)


def test_groups_match_all_pairs(spark):
    pick = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    texts = list(TEXTS)
    for _ in range(12):
        base = [pick.choice(words) for _ in range(400)]
        for _ in range(10):
            copy = list(base)
            copy[pick.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(df).collect()}
    codes = {i: brute_fingerprint(t) for i, t, _ in rows}
    groups = brute_groups(codes, 2)
    assert got == {i: (codes[i], groups[i]) for i in codes}
    assert len(set(groups.values())) < len(groups)


def test_index_loses_no_link(spark, monkeypatch):
    # Small leaves, so that most links cross between them; codes drift apart in chains.
    monkeypatch.setattr(S, "LEAF_ROWS", 16)
    monkeypatch.setattr(S, "TWIG_ROWS", 4)
    pick = np.random.default_rng(3)
    codes = []
    for start in pick.integers(-(2**63), 2**63 - 1, 60):
        for _ in range(8):
            codes.append(int(start))
            start ^= np.int64(1) << np.int64(pick.integers(0, 63))
    marked = spark.createDataFrame(list(enumerate(codes)), "id long, fingerprint long")
    leaves = S.build_leaves(marked, 2).cache()
    links = S.compare_leaves(leaves, S.close_leaves(leaves, 2), 2).collect()
    roots = {i: r for row in leaves.collect() for c, r in zip(row.fingerprints, row.roots) for i, d in enumerate(codes) if c == d}
    parent = {r: r for r in roots.values()}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        x, y = top(a), top(b)
        parent[max(x, y)] = min(x, y)
    want = brute_groups({i: c % (1 << 64) for i, c in enumerate(codes)}, 2)
    assert {i: top(r) for i, r in roots.items()} == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
