"""Relational operators: bridges from flags, and lookups that survive a frequent key.

Joins are equi-joins.  A table is only hinted to broadcast after its rows have been
counted, because most dimensions grow with the data.  Adaptive execution broadcasts a side at run time when its
measured size allows and splits skewed keys otherwise.  Facts are aggregated per
key before they meet a dimension, so a join never multiplies fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flags_to_bridge(df: DataFrame, id_col: str, flags: Sequence[str], level_name: str = "level_id") -> DataFrame:
    """One distinct (id, level) row per flag equal to 1; level ``i`` is ``flags[i-1]``.

    Each id is reduced to one row of flags before these become rows, so there are no repeats to find among many times as many rows.
    """
    held = df.groupBy(id_col).agg(*[F.max((F.col(f) == 1).cast("int")).alias(f"__flag{i}") for i, f in enumerate(flags)])
    levels = F.array(*[F.struct(F.lit(i + 1).alias(level_name), F.col(f"__flag{i}").alias("__flag")) for i in range(len(flags))])
    return held.select(id_col, F.inline(levels)).filter(F.col("__flag") == 1).select(id_col, level_name)


# Rows of a lookup table up to which it is sent to every executor.
BROADCAST_ROWS = 100_000


def broadcast_if_small(
    lookup: DataFrame, most_rows: int = BROADCAST_ROWS, made_from: DataFrame | None = None
) -> DataFrame:
    """Hint a broadcast of ``lookup`` if it has at most ``most_rows`` rows; else leave the join to the planner.

    If ``lookup`` is reduced from another table, counting that one (``made_from``) is quicker.
    """
    rows = lookup if made_from is None else made_from
    return F.broadcast(lookup) if rows.limit(most_rows + 1).count() <= most_rows else lookup


# Rows of a table that one task takes where it makes many rows of each.
TASK_ROWS = 20_000


def spread(table: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The rows of ``table`` dealt over tasks of at most about ``task_rows`` rows.

    Small tables come in few tasks, which is too few once each row becomes hundreds.  The rows are counted first, so pass a written table.
    """
    tasks = -(-table.count() // task_rows)
    return table.repartition(tasks) if tasks > 1 else table


def interval_join(df: DataFrame, value: str, intervals: DataFrame, low: str, high: str) -> DataFrame:
    """Each row of ``df`` with each of ``intervals`` that holds its ``value``, both ends included.

    All three are integers; a null ``high`` means no upper end.  An interval lies in one or two bins of the smallest power of
    two that is as wide, and a value in one bin of each width in use.  So wide and overlapping intervals
    stay an equi-join, and no row is multiplied by the width of an interval.
    """
    top = F.coalesce(F.col(high).cast("bigint"), F.lit(2**62))
    span = (top - F.col(low)).cast("bigint")
    bits = F.when(span > 0, F.length(F.bin(span))).otherwise(0)
    binned = intervals.filter(span >= 0).select(
        "*", top.alias("__top"), bits.alias("__bits"),
        F.explode(F.array_distinct(F.array(*[F.floor(end / F.pow(F.lit(2.0), bits)) for end in (F.col(low), top)]))).alias("__bin"),
    )
    # At most one row for each bit of an integer.
    widths = [row[0] for row in binned.select("__bits").distinct().collect()]
    placed = df.select("*", F.explode(F.array(*[F.lit(n) for n in widths]).cast("array<int>")).alias("__bits")).withColumn(
        "__bin", F.floor(F.col(value) / F.pow(F.lit(2.0), F.col("__bits")))
    )
    held = placed.join(binned, ["__bits", "__bin"]).filter(F.col(value).between(F.col(low), F.col("__top")))
    return held.drop("__bits", "__bin", "__top")


# Rows of one join key above which the key is split over several tasks.
HOT_KEY_ROWS = 1_000_000
# The number of keys, most frequent first, that are split; the others are joined as they are.
HOT_KEYS = 10_000


def salted_lookup(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    key_rows: str,
    salt_from: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``dim`` (one row per ``keys``) onto ``fact`` without a hot key in one task.

    ``dim[key_rows]`` is the number of fact rows per key (known from the
    aggregate that built ``dim``).  Keys with at least ``hot_rows`` rows are
    split over ``ceil(rows / hot_rows)`` salts: fact rows pick a salt from a hash
    of ``salt_from`` and only the hot keys' dimension rows are replicated.  The
    hot-key table has at most ``HOT_KEYS`` rows, so it is safe to broadcast.  Keys are compared null-safely; ``dim`` columns other than
    ``keys`` and ``key_rows`` are added to ``fact``.
    """
    most_frequent = dim.filter(F.col(key_rows) >= hot_rows).orderBy(F.desc(key_rows), *keys).limit(HOT_KEYS)
    hot = most_frequent.select(
        *[F.col(k).alias(f"__h_{k}") for k in keys],
        F.ceil(F.col(key_rows) / F.lit(hot_rows)).cast("int").alias("__salts"),
    )
    tag = None
    for k in keys:
        c = fact[k].eqNullSafe(F.col(f"__h_{k}"))
        tag = c if tag is None else tag & c
    tagged = fact.join(F.broadcast(hot), tag, "left")
    tagged = tagged.withColumn(
        "__salt",
        F.when(F.col("__salts").isNotNull(), F.pmod(F.xxhash64(*salt_from), F.col("__salts"))).otherwise(F.lit(0)),
    ).drop(*[f"__h_{k}" for k in keys], "__salts")
    dim_keyed = dim.join(F.broadcast(hot), [dim[k].eqNullSafe(F.col(f"__h_{k}")) for k in keys], "left")
    dim_salted = dim_keyed.withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1))
    ).drop(*[f"__h_{k}" for k in keys], "__salts", key_rows)
    renamed = dim_salted.select(
        *[F.col(k).alias(f"__d_{k}") for k in keys], F.col("__salt").alias("__d_salt"),
        *[c for c in dim_salted.columns if c not in keys and c != "__salt"],
    )
    cond = tagged["__salt"] == renamed["__d_salt"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(renamed[f"__d_{k}"])
    out = tagged.join(renamed, cond, "left")
    return out.drop("__salt", "__d_salt", *[f"__d_{k}" for k in keys])
