"""Data-quality audits of the registers and the model.

* :func:`register_delivery_summary` -- per school register file: rows, repeats,
  ordinary rows and rows whose place does not resolve.
* :func:`unmatched_place_names` -- spellings that resolve to no department, to
  guide new alias entries.
* :func:`centre_duplicates` / :func:`duplicate_school_ids` -- entities listed
  more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.text import fold_accents
from regiolens.plans.model import RegionalModel


def _spelling_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumn("__j", F.col("jurisdiccion")).withColumn("__d", fold_accents("departamento"))


def _join_places(df: DataFrame, model: RegionalModel) -> DataFrame:
    places = model.school_places.withColumnsRenamed({"jurisdiccion": "__pj", "__dept_fold": "__pd"})
    cond = df["__j"].eqNullSafe(places["__pj"]) & df["__d"].eqNullSafe(places["__pd"])
    return df.join(places, cond, "left").drop("__pj", "__pd")


def register_delivery_summary(model: RegionalModel) -> DataFrame:
    """One row per school register source: rows, distinct_rows, repeated_rows, ordinary_rows, unmatched_rows.

    Rows are counted per source and spelling first, so the place lookup never meets raw rows.
    """
    rows = _spelling_keys(model.registers.school_rows)
    spellings = rows.groupBy("source", "__j", "__d", F.coalesce(F.col("comun") == "1", F.lit(False)).alias("__ordinary"))
    resolved = _join_places(spellings.agg(F.count(F.lit(1)).alias("__n")), model)

    def total(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("__n"))), F.lit(0)).cast("bigint")

    ordinary = F.col("__ordinary")
    per_source = resolved.groupBy("source").agg(
        total(F.lit(True)).alias("rows"),
        total(ordinary).alias("ordinary_rows"),
        total(ordinary & F.col("department_id").isNull()).alias("unmatched_rows"),
    )
    lines = model.registers.school_rows.groupBy("source").agg(F.count_distinct("row_no").alias("distinct_rows"))
    return per_source.join(lines, "source").select(
        "source",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "ordinary_rows",
        "unmatched_rows",
    )


def unmatched_place_names(model: RegionalModel) -> DataFrame:
    """Register rows whose place resolves to no department, per (register, province, department)."""
    rows = _spelling_keys(model.registers.school_rows.filter(F.col("comun") == F.lit("1")))
    per_spelling = rows.groupBy("__j", "__d").agg(F.count(F.lit(1)).alias("__n"))
    schools = (
        _join_places(per_spelling, model)
        .filter(F.col("department_id").isNull())
        .groupBy("province", "department")
        .agg(F.sum("__n").cast("bigint").alias("rows"))
        .select(F.lit("schools").alias("register"), "province", "department", "rows")
    )
    centres = (
        model.centres_resolved.filter(F.col("department_id").isNull())
        .groupBy("province", "department")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit("centres").alias("register"), "province", "department", "rows")
    )
    return schools.unionByName(centres)


def centre_duplicates(model: RegionalModel) -> DataFrame:
    """Clean centres sharing name, province_id and department exactly (null equals null)."""
    return (
        model.clean_centres.groupBy("name", "province_id", "department")
        .agg(F.count(F.lit(1)).cast("bigint").alias("centres"), F.min("centre_id").alias("first_centre_id"))
        .filter(F.col("centres") >= 2)
    )


def duplicate_school_ids(model: RegionalModel) -> DataFrame:
    """School ids held by more than one school-entity row, with their number of variants."""
    return (
        model.schools.groupBy("school_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
        .filter(F.col("variants") > 1)
    )
