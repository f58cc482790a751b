"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within cells.

Centres are fitted on a bounded sample; every vector is then assigned.  A link can
cross the border between two cells.  Either several independent clusterings are used, as many as
it takes for nearly every link to lie within a cell of one of them, or, where every link is wanted, a
vector near a border also visits the cell beyond it.  Cells are compared in blocks of bounded size, so a crowded cell becomes
many small products instead of one large task.  Exact copies are compared once and
counted with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.components import connected_components
from regiolens.session import materialize

BLOCK_ROWS = 1024
# Sampled vectors that a centre is fitted on, at least.
CENTRE_ROWS = 16
# Vectors that the share of found links is estimated with, and clusterings after which every link is looked for instead.
TRIAL_ROWS = 4000
MOST_CLUSTERINGS = 40


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.93,
    cell_rows: int = 4096,
    sample_rows: int = 20_000,
    recall: float = 1.0,
) -> DataFrame:
    """Links between vectors of equal label and length with a cosine of at least ``min_cosine``, and their groups.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (true for
    that smallest id).  A vector that is null, all zero, or holds a null or non-finite component
    links with nothing, and so does a null label.

    ``sample_rows`` bounds the vectors that the cell centres are fitted on; ``cell_rows`` is the average
    size of a cell within the largest label.  ``recall`` is the share of links to find among those that just reach
    ``min_cosine``; closer ones are found more often.  1 finds every link, but in many dimensions nearly every vector is
    near a border, and the comparisons grow with the square of the vectors; below 1 they grow little faster than the vectors.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    usable = (
        F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    distinct = materialize(
        rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    total, largest = distinct.groupBy("label").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.max("count")).first()
    sample = _sample(distinct, total, sample_rows)
    cells = -(-(largest or 1) // cell_rows)
    clusterings = _fit_clusterings(sample, cells, min_cosine, recall) if recall < 1 else None
    if clusterings:
        assigned = _assign_each(distinct, clusterings)
    else:
        assigned = _assign_visits(distinct, fit_centres(sample, cells), math.sqrt(2 - 2 * min_cosine))
    found = materialize(_compare(assigned, min_cosine), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "id", "root")
    groups = (
        distinct.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
        .select(
            "label", "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    joined = rows.join(groups, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def _sample(distinct: DataFrame, total: int, sample_rows: int) -> np.ndarray:
    """About ``sample_rows`` unit vectors, picked by a hash of their id.

    They have the most common length of these vectors; others are cut or filled up with zeros.
    """
    share = min(1.0, sample_rows / max(total, 1))
    picked = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("vector")
    vectors = pd.Series(picked.toArrow()["vector"].to_pylist(), dtype=object)
    return _unit_to_length(vectors, int(vectors.map(len).mode().max())) if len(vectors) else np.empty((0, 0))


def fit_centres(sample: np.ndarray, cells: int, seed: int = 0, rounds: int = 10) -> np.ndarray:
    """Unit centres of spherical k-means, at most one for every ``CENTRE_ROWS`` vectors of the sample."""
    cells = min(cells, max(1, len(sample) // CENTRE_ROWS))
    if cells < 2:
        return sample[:1]
    centres = sample[np.random.default_rng(seed).choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _fit_clusterings(sample: np.ndarray, cells: int, min_cosine: float, recall: float) -> list[list[np.ndarray]] | None:
    """Clusterings of which one at least puts both ends of a link into one cell, for a share ``recall`` of trial links.

    Each is a list of centre tables; where the sample is too small for so many cells, a cell is a combination of a centre
    from each of several tables.  A trial link joins a sampled vector to one in a random direction at ``min_cosine``.
    None if the share isn't reached.
    """
    if cells < 2 or len(sample) < 2 * CENTRE_ROWS:
        return [[sample[:1]]]
    pick = np.random.default_rng(1)
    half = len(sample) // 2 + 1
    tables = math.ceil(math.log(cells) / math.log(max(2, half // CENTRE_ROWS)))
    ends = sample[pick.permutation(len(sample))[:TRIAL_ROWS]]
    aside = pick.normal(size=ends.shape)
    aside -= (aside * ends).sum(1, keepdims=True) * ends
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    others = min_cosine * ends + math.sqrt(1 - min_cosine**2) * aside
    clusterings, apart = [], np.ones(len(ends), bool)
    while apart.mean() > 1 - recall:
        if len(clusterings) == MOST_CLUSTERINGS:
            return None
        # Each is fitted on another half of the sample, so that borders differ.
        seeds = [len(clusterings) * tables + n for n in range(tables)]
        parts = [sample[pick.permutation(len(sample))[:half]] for _ in seeds]
        fitted = [fit_centres(part, math.ceil(cells ** (1 / tables)), seed) for part, seed in zip(parts, seeds, strict=True)]
        clusterings.append(fitted)
        apart &= _cells(ends, fitted) != _cells(others, fitted)
    return clusterings


def _cells(unit: np.ndarray, clustering: list[np.ndarray]) -> np.ndarray:
    """The number of each vector's cell: its nearest centre of every table."""
    cell = np.zeros(len(unit), np.int64)
    for centres in clustering:
        cell = cell * len(centres) + (unit @ centres.T).argmax(1)
    return cell


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unit_to_length(vectors: pd.Series, length: int) -> np.ndarray:
    """Unit vectors cut or filled up with zeros to ``length``, which brings no two of them further apart."""
    out = np.zeros((len(vectors), length))
    for own, at in vectors.groupby(vectors.map(len).to_numpy()).indices.items():
        out[at, :own] = _unit(np.stack(vectors.iloc[at]).astype(np.float64))[:, :length]
    return out


def _assign_each(distinct: DataFrame, clusterings: list[list[np.ndarray]]) -> DataFrame:
    """One row per vector and clustering: its cell there, and ``cells``, those of all clusterings."""
    length = clusterings[0][0].shape[1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit_to_length(batch["vector"], length)
                yield batch.assign(cells=list(np.column_stack([_cells(unit, c) for c in clusterings])))

    kept = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    homes = materialize(distinct.mapInPandas(assign, f"{kept}, cells array<bigint>"), "vector_cells")
    return homes.select("*", F.posexplode("cells").alias("clustering", "cell"), F.lit(False).alias("guest"))


def _assign_visits(distinct: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """One row per vector and cell: its own cell, and each later cell whose border is within ``reach``.

    Only the vector of the earlier cell crosses a border, so no pair meets twice.
    """
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else np.empty((0, 0))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            closeness = _unit_to_length(batch["vector"], centres.shape[1]) @ centres.T
            home = closeness.argmax(1)
            gap = closeness[np.arange(len(batch)), home][:, None] - closeness
            visits = (gap <= reach * apart[home]) & (np.arange(len(centres)) > home[:, None])
            visits[np.arange(len(batch)), home] = True
            row, cell = np.nonzero(visits)
            yield batch.iloc[row].assign(cell=cell, guest=cell != home[row])

    kept = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    visits = materialize(distinct.mapInPandas(assign, f"{kept}, cell bigint, guest boolean"), "vector_cells")
    return visits.select("*", F.lit(0).alias("clustering"), F.array("cell").alias("cells"))


def _compare(assigned: DataFrame, min_cosine: float) -> DataFrame:
    """Per block pair and linked vector: how many vectors of the pair it links to, and the smallest id it reaches there.

    A link counts in the first clustering that has both vectors in one cell.
    """
    assigned = assigned.withColumn("length", F.size("vector"))
    home = ["label", "length", "clustering", "cell"]
    cell = [*home, "guest"]
    parts = assigned.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    blocks = materialize(
        assigned.join(parts, cell)
        .groupBy(*cell, F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("copies").alias("copies"),
             F.flatten(F.collect_list("vector")).alias("values"), F.flatten(F.collect_list("cells")).alias("cells"))
        .withColumn("block", F.xxhash64(*cell, "part")),
        "vector_blocks",
    )
    names = blocks.select(*cell, "part", "block")
    left = names.filter("NOT guest").select(*home, F.col("part").alias("x_part"), F.col("block").alias("x"))
    pairs = left.join(names, home).filter("guest OR part >= x_part").select("clustering", "x", F.col("block").alias("y"))
    packed = blocks.select("block", "ids", "copies", "values", "cells")
    joined = pairs
    for side in ("x", "y"):
        joined = joined.join(packed.select(*[F.col(c).alias(f"{side}_{c}") for c in packed.columns]),
                             F.col(side) == F.col(f"{side}_block"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                a, b = (_unit(np.asarray(v, np.float64).reshape(len(i), -1))
                        for v, i in ((pair.x_values, pair.x_ids), (pair.y_values, pair.y_ids)))
                linked = a @ b.T >= min_cosine
                if pair.x == pair.y:
                    np.fill_diagonal(linked, False)
                if pair.clustering and linked.any():
                    _drop_known(linked, pair)
                if linked.any():
                    yield _linked_rows(linked, pair)

    columns = ["clustering", "x", "y", *[f"{side}_{c}" for side in ("x", "y") for c in ("ids", "copies", "values", "cells")]]
    return joined.select(*columns).mapInPandas(link, "id bigint, links bigint, root bigint")


def _drop_known(linked: np.ndarray, pair) -> None:
    """Clear links between vectors that an earlier clustering has in one cell."""
    a, b = np.nonzero(linked)
    x, y = (np.asarray(cells).reshape(len(ids), -1) for cells, ids in ((pair.x_cells, pair.x_ids), (pair.y_cells, pair.y_ids)))
    for earlier in range(pair.clustering):
        known = x[a, earlier] == y[b, earlier]
        linked[a[known], b[known]] = False


def _linked_rows(linked: np.ndarray, pair) -> pd.DataFrame:
    """Sum the links of each side and spread the smallest id through the linked rows of both."""
    far = np.iinfo(np.int64).max
    x_ids, y_ids = np.asarray(pair.x_ids), np.asarray(pair.y_ids)
    x_root, y_root = x_ids.copy(), y_ids.copy()
    while True:
        x_next = np.minimum(x_root, np.where(linked, y_root, far).min(1))
        y_next = np.minimum(y_root, np.where(linked, x_next[:, None], far).min(0))
        if (x_next == x_root).all() and (y_next == y_root).all():
            break
        x_root, y_root = x_next, y_next
    x = pd.DataFrame({"id": x_ids, "links": linked @ np.asarray(pair.y_copies), "root": x_root})
    y = pd.DataFrame({"id": y_ids, "links": np.asarray(pair.x_copies) @ linked, "root": y_root})
    both = x if pair.x == pair.y else pd.concat([x, y])
    return both[both["links"] > 0]
