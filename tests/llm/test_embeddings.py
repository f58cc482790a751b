"""Vector links against all pairs: exact by default, nearly complete with several clusterings."""

import numpy as np
import pytest

from regiolens.llm import embeddings
from regiolens.llm.embeddings import link_vectors


def brute(rows, least=0.93):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    for key in {(r[2], len(r[1])) for r in usable}:
        own = [r for r in usable if (r[2], len(r[1])) == key]
        unit = np.array([r[1] for r in own], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= least, 1)), strict=True):
            for x in (a, b):
                links[own[x][0]] += 1
            x, y = top(own[a][0]), top(own[b][0])
            root[max(x, y)] = min(x, y)
    return {i: (links[i], top(i), top(i) == i) for i in links}


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(5)
    out = []
    for _ in range(150):
        base = pick.normal(size=16)
        for _ in range(6):
            out.append((base + pick.normal(size=16) * 0.15).astype("f4").tolist())
    out += [out[0]] * 40
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1], [float("nan")] * 20, [1.0] * 18, [1.0] * 17 + [1.1]]
    rows = [(i, v, i % 3) for i, v in enumerate(out)] + [(5000 + i, v, 1) for i, v in enumerate(odd)]
    return [*rows, (6000, out[0], None), (6001, out[0], None)]


@pytest.mark.parametrize(("recall", "least_recall"), [(1.0, 1.0), (0.99, 0.99)])
def test_links(spark, monkeypatch, rows, recall, least_recall):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 50)
    df = spark.createDataFrame([(*r, True) for r in rows], "vec_id long, embedding array<float>, label int, kept boolean").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df, cell_rows=100, recall=recall).collect()}
    want = brute(rows)
    if recall == 1:
        assert got == want
    found, there = (sum(v[0] for v in x.values()) for x in (got, want))
    assert there > 1000 and least_recall * there <= found <= there
    # No link is counted twice, however many clusterings find it.
    assert all(got[i][0] <= want[i][0] for i in want)


def test_links_that_just_reach_the_threshold(spark):
    """Pairs of vectors at a cosine of 0.931, in 64 dimensions; cells are combined from two tables of centres."""
    pick = np.random.default_rng(8)
    rows, pairs = [], 1500
    for n in range(pairs):
        base, aside = np.linalg.qr(pick.normal(size=(64, 2)))[0].T
        rows += [(2 * n, base.tolist(), 0), (2 * n + 1, (0.931 * base + np.sqrt(1 - 0.931**2) * aside).tolist(), 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = link_vectors(df, cell_rows=150, sample_rows=300, recall=0.98).collect()
    assert {r.n_links for r in got} <= {0, 1} and all(r.component_id in (r.vec_id, r.vec_id - r.vec_id % 2) for r in got)
    assert sum(r.n_links for r in got) >= 2 * pairs * 0.97


def test_links_across_a_border_at_a_right_angle(spark):
    """Two crowds of directions in a plane, and close pairs that the border between them parts."""
    pick = np.random.default_rng(3)
    angles = [*pick.uniform(0, np.pi / 2, 400)]
    rows = [(i, [float(np.cos(a)), float(np.sin(a))] + [0.0] * 14, 0) for i, a in enumerate(angles)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df, cell_rows=100).collect()}
    assert got == brute(rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_vectors(none).collect() == link_vectors(none, recall=0.99).collect() == []
