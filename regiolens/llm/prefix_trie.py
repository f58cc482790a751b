"""Prefix tree of conversations: every distinct beginning is a node, with what its subtree shares.

The tree is found by peeling.  Starting with the longest conversations, the last turn of all of them is
stripped; those that have become equal turn into one node, conversations of that length join in, and so on up to
the root.  Each level adds up the nodes of the one below, so all figures are ready when a node is found.

Conversations are compared by hashes of their turns.  They are sorted and dealt into ranges, and every task
peels its own range.  Only the beginnings of a range's first and last conversation can go on in another range;
what the ranges know of these is put together by peeling them once more, with at most two paths for each
range.  So neither a very common first turn nor thousands of equal conversations meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.operators.relational import broadcast_if_small
from regiolens.session import materialize

# Conversations with the same turns are listed in pieces of so many ids.
PIECE = 4096
# Nodes on the borders of ranges that are sent to every executor; beyond it the planner joins them.
BORDER_NODES = 4_000_000

# Stands for a missing id within a task.
NONE = 2**63 - 1
# Columns of a peeled table: the first path that passes, the smallest id, the smallest that ends here, then four sums.
ROW, CONV, END, CONVS, CHILDREN, LEAVES, SAVED = range(7)

COLUMNS = [
    "conv_id", "first_end", "n_convs", "n_children", "n_leaves", "saved_tokens", "depth", "parent_conv_id", "border", "parent_border", "path", "sizes",
]
NODES = ", ".join(f"{c} bigint" for c in COLUMNS[:-2]) + ", path array<bigint>, sizes array<int>"


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: hashes and lengths in code points of each conversation's turns in order.

    ``turns`` has ``conv_id, turn, role, text``.  A null turn comes first, equal ones are ordered by role and
    text; a null role or text is empty.  Rows without a conversation belong to none.
    """
    texts = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    hashed = texts.select("conv_id", F.struct(place.alias("place"), F.xxhash64("role", "text").alias("turn"), F.length("text").alias("size")).alias("turn"))
    return hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.col("turns.turn").alias("path"), F.col("turns.size").alias("sizes")
    )


def _shared(turns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the one before it; -1 for the first."""
    starts, shared = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64)
    shared[0] = -1
    same, depth = np.arange(1, len(lengths)), 0
    while len(same):
        same = same[np.minimum(lengths[same], lengths[same - 1]) > depth]
        same = same[turns[starts[same] + depth] == turns[starts[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def _peel(
    turns: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, added: np.ndarray, depths: np.ndarray, names: np.ndarray, last: bool
) -> Iterator[pa.RecordBatch]:
    """Nodes of all levels from the deepest to the root, in the columns of ``NODES``.

    ``turns`` and ``sizes`` hold the paths one after another, in order; ``added`` says what comes in at each of ``depths``.
    Unless this is the ``last`` peeling, the first and the last path are borders: what is known of their
    nodes is given under the border's name, and so is the parent of nodes below them.  The last
    peeling gives the id of the node for each depth of a border.
    """
    starts, shared = np.cumsum(lengths) - lengths, _shared(turns, lengths)
    longest = int(lengths.max())
    by_depth = np.argsort(depths, kind="stable")
    level = np.searchsorted(depths[by_depth], np.arange(longest + 2))
    below, is_node = np.empty((0, 7), np.int64), np.empty(0, bool)
    for depth in range(longest, -1, -1):
        more = added[by_depth[level[depth]:level[depth + 1]]]
        entries = np.concatenate([below, more])
        entries[:len(below), CHILDREN], entries[:len(below), END] = is_node, NONE
        order, node_of = np.argsort(entries[:, ROW], kind="stable"), np.empty(len(entries), np.int64)
        entries = entries[order]
        # A path opens a node unless it shares so many turns with the one before.
        opens = (shared[entries[:, ROW]] < depth) & (np.diff(entries[:, ROW], prepend=-1) > 0)
        node_of[order], first = np.cumsum(opens) - 1, np.flatnonzero(opens)
        nodes = np.hstack([np.minimum.reduceat(entries[:, :CONVS], first), np.add.reduceat(entries[:, CONVS:], first)])
        border = np.full(len(nodes), NONE)
        if not last:
            border[-1] = names[-1] if lengths[-1] >= depth else NONE
            border[0] = names[0] if lengths[0] >= depth else border[0]
        inner = border == NONE
        parents = node_of[:len(below)][is_node]
        yield _batch(below[is_node], depth + 1, parent=np.where(inner, nodes[:, CONV], NONE)[parents], parent_border=border[parents])
        if last:
            more[:, CONV] = nodes[node_of[len(below):], CONV]
            yield _batch(more, depth, border=names[more[:, ROW]])
        else:
            yield _batch(nodes[~inner], depth, border=border[~inner])
        nodes[:, LEAVES] += nodes[:, CHILDREN] == 0
        if depth:
            nodes[:, SAVED] += (nodes[:, CONVS] - 1) * sizes[starts[nodes[:, ROW]] + depth - 1]
        # A border stays as a mark of its path and adds nothing.
        nodes[~inner, CONV:] = NONE, NONE, 0, 0, 0, 0
        below, is_node = nodes, inner
    yield _batch(below[is_node], 0)


def _batch(table: np.ndarray, depth: int, parent=NONE, border=NONE, parent_border=NONE, paths=None) -> pa.RecordBatch:
    """Rows of ``NODES``; ``paths`` has the two list columns."""
    columns = [np.ascontiguousarray(np.broadcast_to(c, len(table))) for c in (*table[:, CONV:].T, depth, parent, border, parent_border)]
    lists = paths or [pa.nulls(len(table), pa.list_(pa.int64())), pa.nulls(len(table), pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays([*[pa.array(c, mask=c == NONE) for c in columns], *lists], names=COLUMNS)


def _lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paths and sizes of all rows one after another, and how long each path is."""
    flat = [pc.list_flatten(table[c]).to_numpy() for c in ("path", "sizes")]
    return *flat, pc.list_value_length(table["path"]).to_numpy().astype(np.int64)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel one range of distinct conversations, given as ``conv_id, copies, path, sizes`` in order of ``path``."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        turns, sizes, lengths = _lists(table)
        ids = table["conv_id"].to_numpy()
        nothing = np.zeros(len(ids), np.int64)
        added = np.column_stack([np.arange(len(ids)), ids, ids, table["copies"].to_numpy(), nothing, nothing, nothing])
        names = 2 * TaskContext.get().partitionId() + np.minimum(np.arange(len(ids)), 1)
        yield from _peel(turns, sizes, lengths, added, lengths, names, last=False)
        for row in {0, len(ids) - 1}:
            path = table.slice(row, 1).combine_chunks()
            yield _batch(added[row:row + 1], -1, border=names[row], paths=[path[c].chunk(0) for c in ("path", "sizes")])


def _peel_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel the borders of all ranges, given in the columns of ``NODES``."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        is_path = pc.is_valid(table["path"])
        paths, known = table.filter(is_path), table.filter(pc.invert(is_path))
        turns = paths["path"].to_pylist()
        paths = paths.take(sorted(range(len(turns)), key=turns.__getitem__))
        names = paths["border"].to_numpy()
        by_name = np.argsort(names)
        rows = by_name[np.searchsorted(names[by_name], known["border"].to_numpy())]
        added = np.column_stack([rows, *[pc.fill_null(known[c], NONE).to_numpy() for c in COLUMNS[:6]]])
        yield from _peel(*_lists(paths), added, known["depth"].to_numpy(), names, last=True)


def prefix_trie(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and which conversations end where.

    ``paths`` has distinct, non-null ids in ``conv_id``, with ``path`` and ``sizes`` as :func:`turn_paths` gives them; an empty
    path is a conversation without turns.  One row per distinct beginning, the empty one (``depth`` 0) included:

    * ``conv_id`` -- the smallest id among the conversations that begin so; with ``depth`` it names the node;
    * ``parent_conv_id`` -- that of the node without the last turn, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves`` -- conversations, next nodes, and childless nodes in its subtree, itself included;
    * ``saved_tokens`` -- over its subtree, what storing each last turn once saves, in code points;
    * ``first_end`` -- the smallest id among the conversations that end here, null if none does.

    The second table lists the conversations that end at each node as ``first_end, piece, conv_ids``: the ids ascend, in
    pieces of bounded size.  Without conversations both tables are empty.
    """
    piece = F.floor(F.col("conv_id") / PIECE).alias("piece")
    pieces = materialize(
        paths.groupBy("path", piece).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"), F.first("sizes").alias("sizes")),
        "conversation_pieces",
    )
    distinct = materialize(
        pieces.groupBy("path").agg(
            F.min(F.col("conv_ids")[0]).alias("conv_id"), F.sum(F.size("conv_ids")).alias("copies"), F.first("sizes").alias("sizes")
        ),
        "distinct_conversations",
    )
    ranges = distinct.select("conv_id", "copies", "path", "sizes").repartitionByRange("path").sortWithinPartitions("path")
    peeled = materialize(ranges.mapInArrow(_peel_range, NODES), "conversation_nodes")
    top = materialize(peeled.filter("border IS NOT NULL").repartition(1).mapInArrow(_peel_borders, NODES), "border_nodes")
    above = top.filter("border IS NOT NULL").select(F.col("border").alias("parent_border"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    inner = peeled.filter("border IS NULL").join(broadcast_if_small(above, BORDER_NODES), ["parent_border", "depth"], "left")
    nodes = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(peeled.columns)
    ends = pieces.join(distinct.select("path", F.col("conv_id").alias("first_end")), "path").select("first_end", "piece", "conv_ids")
    return nodes.unionByName(top.filter("border IS NULL")).drop("border", "parent_border", "path", "sizes"), ends
