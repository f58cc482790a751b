"""Cleaning operators: sentinels, blanks, recoding, patches, null-keeping filters.

All are single-pass column expressions or joins against small lookup tables;
lookups are left joins on de-duplicated keys, so they never add or drop rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.operators.relational import broadcast_if_small


def replace_sentinels(df: DataFrame, values: Iterable[str], cols: Sequence[str]) -> DataFrame:
    """Turn cells of ``cols`` that are exactly one of ``values`` into null."""
    return df.withColumns({c: F.when(~F.col(c).isin(*values), F.col(c)) for c in cols})


def blank_to_null(df: DataFrame, cols: Sequence[str], blanks: Sequence[str] = ("", " ")) -> DataFrame:
    """Turn exactly '' and ' ' into null, without trimming other values."""
    return df.withColumns({c: F.when(~F.col(c).isin(*blanks), F.col(c)) for c in cols})


def recode_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact values from a small literal mapping; other values pass through."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col == F.lit(k), F.lit(v))) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    return col if expr is None else expr.otherwise(col)


def recode_with_table(
    df: DataFrame, col: str, lookup: DataFrame, key: str = "alias", value: str = "canonical", out: str | None = None
) -> DataFrame:
    """Replace ``col`` by ``lookup.value`` where it equals ``lookup.key``; other values pass through.

    The lookup is reduced to one value per key first, so the join never multiplies rows.
    It is broadcast after a check of its size, so a frequent value stays where it is.
    """
    target = out or col
    once = lookup.groupBy(F.col(key).alias("__k")).agg(F.min(value).alias("__v"))
    lk = broadcast_if_small(once, made_from=lookup)
    joined = df.join(lk, df[col] == lk["__k"], "left")
    return joined.withColumn(target, F.coalesce(F.col("__v"), F.col(col))).drop("__k", "__v")


def collapse_prefix(col: Column, prefix: str, label: str) -> Column:
    """Map every value starting with ``prefix`` to ``label`` (case-sensitive)."""
    return F.when(col.startswith(prefix), F.lit(label)).otherwise(col)


def patch_rows(df: DataFrame, patches: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite cells from a long patch table ``(key, column_name, value)``.

    Every row whose ``key`` equals a patch's key exactly gets the patch's value in
    the named column; ``columns`` lists the columns that may be patched.  The patch
    table is pivoted to one row per key and left-joined, so rows are never added
    or removed.
    """
    # Rows equal in (key, column_name) are copies, so any one value per cell will do.
    wide = (
        patches.groupBy(key)
        .pivot("column_name", list(columns))
        .agg(F.first("value"))
    )
    wide = wide.select(F.col(key).alias("__pk"), *[F.col(f"`{c}`").alias(f"__p_{c}") for c in columns])
    joined = df.join(wide, df[key] == wide["__pk"], "left")
    patched = joined.withColumns({c: F.coalesce(F.col(f"__p_{c}"), F.col(c)) for c in columns})
    return patched.select(*df.columns)


def case_expression(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the first matching branch's value; ``default`` (null) otherwise."""
    expr = None
    for cond, val in branches:
        v = val if isinstance(val, Column) else F.lit(val)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def label_segments(col: Column, classes: Mapping[str, str], other: str) -> Column:
    """Label rows by exact value: ``classes`` maps a value to its label, others get ``other``."""
    return case_expression([(col == F.lit(k), v) for k, v in classes.items()], F.lit(other))
