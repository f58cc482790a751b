"""Connected components of a link table, as repeated joins and aggregates.

Every round points each node at the smallest neighbour known so far (first the
larger neighbours, then the smaller ones), so links turn into stars around the
smallest node of each component.  No task ever holds a component: minima are
partial aggregates, and the joins that hand them out are sort-merge joins whose
heavy keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every node that occurs in a link between different nodes.

    ``links[a]`` and ``links[b]`` are bigints.  Returns ``node, component`` with the
    smallest node id that ``node`` reaches; nodes without a link have no row.
    """
    edges = materialize(_downward(links.select(F.col(a).alias("x"), F.col(b).alias("y"))), "links")
    before = _state(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct()
    return edges.select(F.col("upper").alias("node"), F.col("lower").alias("component")).unionByName(roots)


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links between different nodes, from the larger id to the smaller."""
    return (
        pairs.filter("x <> y").select(F.greatest("x", "y").alias("upper"), F.least("x", "y").alias("lower")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Row count and checksum, equal for equal link sets."""
    checksum = F.sum(F.xxhash64("upper", "lower").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest neighbour of each of its smaller neighbours."""
    least = (
        edges.select(F.inline(F.array(
            F.struct(F.col("lower").alias("node"), F.col("lower").alias("least")),
            F.struct(F.col("upper").alias("node"), F.col("lower").alias("least")),
        )))
        .groupBy("node").agg(F.min("least").alias("least"))
    )
    joined = edges.join(_redealt(least), F.col("lower") == F.col("node"))
    return _downward(joined.select(F.col("upper").alias("x"), F.col("least").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy("upper").agg(F.min("lower").alias("least")).withColumnRenamed("upper", "node")
    joined = edges.join(_redealt(least), F.col("upper") == F.col("node"))
    return _downward(joined.select(F.inline(F.array(
        F.struct(F.col("lower").alias("x"), F.col("least").alias("y")),
        F.struct(F.col("upper").alias("x"), F.col("least").alias("y")),
    ))))


def _redealt(minima: DataFrame) -> DataFrame:
    """Free of the aggregate's key partitioning, so that both join sides shuffle and heavy keys can be split."""
    return minima.repartition(int(minima.sparkSession.conf.get("spark.sql.shuffle.partitions")))
