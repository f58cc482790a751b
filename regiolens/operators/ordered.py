"""Order-dependent operators over explicit order columns.

Spark rows have no intrinsic order, so every operator here takes the columns
that define it.  None of them puts a whole table or a whole file into one task:

* :func:`global_row_number` ranks rows over arbitrary sort keys with a range
  shuffle, numbering within each range partition and adding the exact counts of
  the partitions before it (a table with one row per partition).
* :func:`sectioned_scan` scans a file in row buckets: the per-bucket summary (one
  row per bucket of ``bucket_size`` rows) carries state across buckets, so a file of
  any length is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.session import materialize

DEFAULT_BUCKET = 1 << 16


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the position of each row in ``order``, counting from ``start``.

    Rows with equal sort keys get distinct, consecutive but arbitrary positions.
    The work is spread over ``partitions`` range partitions (default: the
    session's shuffle partitions); only the per-partition counts meet in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order)
    # Range boundaries are sampled anew in each shuffle, so rows and counts must come from one
    # written table: offsets of one partitioning are wrong for another.
    ranged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright("__mid", 33)),
        "ranked_rows",
    )
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # `offsets` has exactly one row per range partition (at most `n` rows).
    out = ranged.join(F.broadcast(offsets), "__pid")
    local = F.col("__mid") - F.shiftleft(F.col("__pid"), 33)
    return out.withColumn(name, (F.col("__off") + local + F.lit(start)).cast("bigint")).drop(
        "__mid", "__pid", "__off"
    )


def surrogate_keys(
    members: DataFrame,
    extras: DataFrame,
    member_order: Sequence[str],
    extra_order: Sequence[str],
    name: str = "id",
) -> DataFrame:
    """Number ``members`` from 1 in ``member_order``, then ``extras`` after them in ``extra_order``.

    Both frames must have the same columns.  One global ranking covers both, with
    a leading flag that puts every extra after every member.
    """
    cols = members.columns
    keyed_m = members.select(
        *cols,
        F.lit(0).alias("__extra"),
        *[F.col(c).alias(f"__m{i}") for i, c in enumerate(member_order)],
        *[F.lit(None).cast(members.schema[c].dataType).alias(f"__e{i}") for i, c in enumerate(extra_order)],
    )
    keyed_e = extras.select(*cols).select(
        *cols,
        F.lit(1).alias("__extra"),
        *[F.lit(None).cast(members.schema[c].dataType).alias(f"__m{i}") for i, c in enumerate(member_order)],
        *[F.col(c).alias(f"__e{i}") for i, c in enumerate(extra_order)],
    )
    order = (
        ["__extra"]
        + [F.col(f"__m{i}").asc_nulls_last() for i in range(len(member_order))]
        + [F.col(f"__e{i}").asc_nulls_last() for i in range(len(extra_order))]
    )
    ranked = global_row_number(keyed_m.unionByName(keyed_e), order, name=name, start=1)
    return ranked.select(name, *cols)


def _bucket(order: str, bucket_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(bucket_size)).cast("bigint")


def sectioned_scan(
    df: DataFrame,
    is_header: Column,
    values: dict[str, Column],
    is_marker: Column,
    partition: str,
    order: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Copy the latest header's ``values`` onto every row after it, and cut at the first marker.

    ``order`` is an integral position column.  The values of one header travel together (a
    header with a null name still replaces the previous name); rows before the first header get nulls.
    The first row of a partition that ``is_marker``, and all after it, are dropped.  One per-bucket
    summary holds the bucket's last header and its first marker.
    """
    names = list(values)
    header = F.when(is_header, F.struct(F.col(order).alias("__pos"), *[v.alias(k) for k, v in values.items()]))
    rows = df.withColumn("__bucket", _bucket(order, bucket_size)).withColumn("__hdr", header)
    summary = rows.groupBy(partition, "__bucket").agg(
        F.max("__hdr").alias("__last"), F.min(F.when(is_marker, F.col(order))).alias("__mark")
    )
    earlier = Window.partitionBy(partition).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        partition,
        "__bucket",
        F.max("__last").over(earlier).alias("__prev"),
        F.min("__mark").over(Window.partitionBy(partition)).alias("__cut"),
    )
    # Rows at or after the cut never need a header: drop them before the window.
    cut_rows = rows.join(carried, [partition, "__bucket"], "left").filter(
        F.col("__cut").isNull() | (F.col(order) < F.col("__cut"))
    )
    running = Window.partitionBy(partition, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    current = F.coalesce(F.max("__hdr").over(running), F.col("__prev"))
    return cut_rows.select(*df.columns, current.alias("__current")).select(
        *df.columns, *[F.col("__current")[k].alias(k) for k in names]
    )


def bucketed_row_number(
    df: DataFrame, partition: str, order: str, name: str = "row_id", start: int = 0, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Position of each row in (partition, order) order over the whole table, from ``start``.

    ``order`` is integral.  Rows are counted per (partition, bucket of
    ``bucket_size`` order values); the running total over that small summary
    gives each bucket's offset, and a window per bucket numbers its rows.  No
    task holds more than one bucket.
    """
    rows = df.withColumn("__bucket", _bucket(order, bucket_size))
    counts = rows.groupBy(partition, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(partition, "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(partition, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(partition, "__bucket").orderBy(order)
    numbered = rows.withColumn("__local", F.row_number().over(within)).join(offsets, [partition, "__bucket"], "left")
    return numbered.withColumn(name, (F.col("__off") + F.col("__local") - 1 + F.lit(start)).cast("bigint")).drop(
        "__bucket", "__local", "__off"
    )


def top_with_ties(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Keep every row whose ``measure`` equals the maximum of its ``keys`` group.

    A rank filter lets Spark drop all but the best rows of a group before the shuffle.
    """
    best = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(measure))
    ranked = df.filter(F.col(measure).isNotNull()).withColumn("__rank", F.rank().over(best))
    return ranked.filter("__rank = 1").drop("__rank")


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, descending for a leading ``-``; nulls come last and text sorts in code point order."""
    return df.orderBy(*[F.desc_nulls_last(k[1:]) if k.startswith("-") else F.asc_nulls_last(k) for k in keys])


def ranks_within(
    df: DataFrame, group: str, measure: str, name: str, ties: str = "mean", descending: bool = False
) -> DataFrame:
    """Add ``name``: the rank of ``measure`` within ``group`` from 1; ties share their ``mean`` or ``min`` place.

    One global numbering serves all groups, so a large group is not sorted in one task.
    """
    order = F.desc(measure) if descending else F.asc(measure)
    placed = global_row_number(df, [F.asc(group), order], name="__place")
    share = {"mean": F.avg, "min": F.min}[ties]
    shared = placed.groupBy(group, measure).agg(share("__place").alias("__shared"))
    first = placed.groupBy(F.col(group).alias("__group")).agg(F.min("__place").alias("__first"))
    rank = F.col("__shared") - F.col("__first") + 1
    ranks = shared.join(first, F.col(group).eqNullSafe(F.col("__group"))).select(
        F.col(group).alias("__group"), F.col(measure).alias("__measure"), rank.alias(name)
    )
    same = placed[group].eqNullSafe(ranks["__group"]) & placed[measure].eqNullSafe(ranks["__measure"])
    return placed.join(ranks, same).drop("__place", "__group", "__measure")


def order_groups_by_stat(stats: DataFrame, stat: str, tiebreak: str, name: str = "position") -> DataFrame:
    """Rank aggregated groups (one row each) by ascending ``stat``, ties by ``tiebreak``."""
    w = Window.orderBy(F.col(stat).asc_nulls_last(), F.col(tiebreak).asc_nulls_last())
    return stats.withColumn(name, F.row_number().over(w))
