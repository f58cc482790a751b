"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are sorted by their rank in the reflected Gray code, where
neighbours differ in few bits, and cut into leaves.  A node above the leaves keeps
only the bits that all fingerprints below it share.  Pairs of nodes are compared
from the root down; a pair whose shared bits already differ too often is dropped
with everything below it, so only close leaves are ever compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.llm.components import connected_components
from regiolens.session import materialize

SEED = 42
LEAF_ROWS = 1024
TWIG_ROWS = 32
# Bits of a leaf id below its sort partition, and of a node id that each level above drops.
PARTITION_BITS = 20
LEVEL_BITS = 6


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, directly or by a chain.

    Returns one row per input row: ``id_col``, ``fingerprint`` (bigint holding 64 bits)
    and ``component_id``, the smallest id in the group.  A null text, or one without
    words, has fingerprint zero and is linked like any other.  ``id_col`` is a bigint;
    rows with a repeated id are kept.  An empty table gives an empty result.
    """
    fingerprint = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle)).astype("int64"), "bigint")
    marked = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")), "fingerprints"
    )
    leaves = materialize(build_leaves(marked, max_distance), "fingerprint_leaves")
    links = compare_leaves(leaves, close_leaves(leaves, max_distance), max_distance)
    components = connected_components(links, "a", "b")
    members = leaves.select(F.inline(F.arrays_zip("fingerprints", "roots"))).toDF("fingerprint", "root")
    grouped = members.join(components, F.col("root") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "root").alias("component_id")
    )
    return marked.join(grouped, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Only A-Z are lower-cased and only ASCII whitespace separates words.  A bit is set
    when over half of the shingles' XXH64 hashes have it; repeats count.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], ends[min(shingle, len(words)) - 1 :], strict=False)
    hashes = np.frombuffer(b"".join([digest(joined[start : end - 1], SEED) for start, end in spans]), np.uint8)
    majority = np.packbits(_bit_counts(hashes) * 2 > len(hashes) // 8)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def _bit_counts(hashes: np.ndarray, rows: int = 240) -> np.ndarray:
    """How many of the 8-byte hashes have each bit; sums of up to 255 rows fit a byte, which numpy adds fastest."""
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), rows * 8 * 256):
        bits = np.unpackbits(hashes[start : start + rows * 8 * 256]).reshape(-1, 64)
        whole = len(bits) // rows * rows
        total += bits[:whole].reshape(-1, rows, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        total += bits[whole:].sum(0, dtype=np.uint8)
    return total


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected Gray sequence (upper half first, as bigints are signed)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def build_leaves(marked: DataFrame, max_distance: int) -> DataFrame:
    """Sort distinct fingerprints by Gray rank and pack ``LEAF_ROWS`` neighbours into each row.

    ``roots`` holds, for every fingerprint, the smallest document id of the group it
    belongs to within its leaf; ``ones`` and ``any`` are the bits that all, and that
    some, of the leaf's fingerprints have.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    ranked = distinct.withColumn("rank", gray_rank(F.col("fingerprint")))
    partitions = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ranked.repartitionByRange(partitions, "rank").sortWithinPartitions("rank").select("fingerprint", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rest = TaskContext.get().partitionId() << PARTITION_BITS, np.empty((0, 2), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            while len(rest) >= LEAF_ROWS:
                yield _leaf(first, rest[:LEAF_ROWS], max_distance)
                first, rest = first + 1, rest[LEAF_ROWS:]
        if len(rest):
            yield _leaf(first, rest, max_distance)

    schema = "leaf bigint, fingerprints array<bigint>, roots array<bigint>, ones bigint, any bigint"
    return ordered.mapInArrow(pack, schema)


def _leaf(leaf: int, rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    codes, ids = rows[:, 0], rows[:, 1]
    group = np.arange(len(codes))
    left, right = _close_pairs(codes, codes, max_distance)
    while len(left):
        low = np.minimum(group[left], group[right])
        spread = group.copy()
        np.minimum.at(spread, left, low)
        np.minimum.at(spread, right, low)
        if (spread == group).all():
            break
        group = spread
    least = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    columns = [[leaf], [codes], [least[group]], [np.bitwise_and.reduce(codes)], [np.bitwise_or.reduce(codes)]]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["leaf", "fingerprints", "roots", "ones", "any"]
    )


def _close_pairs(a: np.ndarray, b: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_distance``; runs of ``TWIG_ROWS`` codes are first compared by shared bits."""
    starts_a, starts_b = np.arange(0, len(a), TWIG_ROWS), np.arange(0, len(b), TWIG_ROWS)
    ones_a, any_a = np.bitwise_and.reduceat(a, starts_a)[:, None], np.bitwise_or.reduceat(a, starts_a)[:, None]
    ones_b, any_b = np.bitwise_and.reduceat(b, starts_b), np.bitwise_or.reduceat(b, starts_b)
    apart = np.bitwise_count(((ones_a & ~any_b) | (ones_b & ~any_a)).view(np.uint64))
    i, j = np.nonzero(apart <= max_distance)
    within = np.arange(TWIG_ROWS)
    rows, cols = starts_a[i][:, None] + within, starts_b[j][:, None] + within
    codes_a, codes_b = a[np.minimum(rows, len(a) - 1)], b[np.minimum(cols, len(b) - 1)]
    near = np.bitwise_count((codes_a[:, :, None] ^ codes_b[:, None, :]).view(np.uint64)) <= max_distance
    near &= (rows < len(a))[:, :, None] & (cols < len(b))[:, None, :]
    pair, x, y = np.nonzero(near)
    return rows[pair, x], cols[pair, y]


def close_leaves(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of different leaves (``x`` < ``y``) that the index cannot rule out.

    Each level joins the pairs kept above with the nodes below them on the parent's
    id; a parent has at most 2**LEVEL_BITS children (in a sort partition: one per
    2**LEVEL_BITS leaves), so no key grows with the data.
    """
    last = leaves.agg(F.max("leaf")).first()[0] or 0
    shifts = [0, LEVEL_BITS, PARTITION_BITS]
    while last >> shifts[-1]:
        shifts.append(shifts[-1] + LEVEL_BITS)
    apart = "bit_count((x_ones & ~y_any) | (y_ones & ~x_any))"
    pairs = None
    for above, shift in zip(shifts[:0:-1], shifts[-2::-1], strict=True):
        nodes = leaves.groupBy(F.shiftright("leaf", shift).alias("id")).agg(
            F.bit_and("ones").alias("ones"), F.bit_or("any").alias("any")
        ).withColumn("parent", F.shiftright("id", above - shift))
        x, y = _prefixed(nodes, "parent", "x"), _prefixed(nodes, "parent", "y")
        # All nodes below the root share it as their parent.
        joined = x.join(y, F.col("x") == F.col("y")) if pairs is None else pairs.join(x, "x").join(y, "y")
        pairs = joined.filter(F.expr(f"x_id <= y_id AND {apart} <= {max_distance}")).select(
            F.col("x_id").alias("x"), F.col("y_id").alias("y")
        )
    return pairs.filter("x < y")


def _prefixed(nodes: DataFrame, key: str, side: str) -> DataFrame:
    """``key`` as ``side`` and the other columns as ``side``_name, for a join of nodes with nodes."""
    return nodes.select(F.col(key).alias(side), *[F.col(c).alias(f"{side}_{c}") for c in nodes.columns if c != key])


def compare_leaves(leaves: DataFrame, pairs: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between the groups of different leaves, each pair of groups once per pair of leaves."""
    codes = leaves.select("leaf", "fingerprints", "roots")
    joined = pairs.join(_prefixed(codes, "leaf", "x"), "x").join(_prefixed(codes, "leaf", "y"), "y")
    joined = joined.select("x_fingerprints", "x_roots", "y_fingerprints", "y_roots")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, a_roots, b, b_roots = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                left, right = _close_pairs(a, b, max_distance)
                if len(left):
                    found = np.unique(np.column_stack([a_roots[left], b_roots[right]]), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return joined.mapInArrow(link, "a bigint, b bigint")
