"""Planning reports: gaps in coverage, future demand, density, contacts and alias upkeep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.numeric import to_number
from regiolens.functions.text import extract_emails, fold_accents, slice_code
from regiolens.operators.aggregates import band_sums
from regiolens.operators.ordered import ranks_within
from regiolens.operators.relational import spread
from regiolens.operators.reshape import stack_measures
from regiolens.plans.audits import unmatched_place_names
from regiolens.plans.model import RegionalModel
from regiolens.plans.registers import CITY_AREA, CITY_PROVINCE_CODE, LEVEL_FLAGS
from regiolens.plans.reports import level_offerings
from regiolens.session import materialize
from regiolens.sources.tables import inline_table

# Level groups: their education levels, first and last age, and name in the offerings.
LEVEL_GROUPS = {
    "Jardines": ((1, 2), (3, 5), "kindergartens"),
    "Primarias": ((3,), (6, 12), "primaries"),
    "Secundarios": ((4, 5), (13, 18), "secondaries"),
}
YEARS_AHEAD = 3
MOST_EDITS = 2


def coverage_gaps(model: RegionalModel) -> DataFrame:
    """Populated departments with no centre and no school of a level group, by the population this leaves out."""
    ages = {name: ages for name, (_, ages, _) in LEVEL_GROUPS.items()}
    people = model.population.filter(F.col("department_id").isNotNull())
    bands = band_sums(people, ["department_id"], "age", ages, "population")
    populated = people.groupBy("department_id").agg(F.sum("population").alias("everyone")).filter("everyone > 0")
    uncovered = model.department_places.join(bands, "department_id").join(populated, "department_id", "left_semi").join(
        model.centres.select("department_id"), "department_id", "left_anti"
    )
    per_group = stack_measures(
        uncovered, ["department_id", "province", "department"], "level_group",
        [(name, {"uncovered_population": name}) for name in LEVEL_GROUPS],
    )
    levels = [(level, name) for name, (levels, _, _) in LEVEL_GROUPS.items() for level in levels]
    groups = F.broadcast(inline_table(model.spark, levels, "level_id int, level_group string"))
    offered = (
        model.school_levels.join(groups, "level_id").join(model.schools, "school_id")
        .select("department_id", "level_group").distinct()
    )
    gaps = per_group.join(offered, ["department_id", "level_group"], "left_anti").drop("department_id")
    ranked = ranks_within(gaps, "level_group", "uncovered_population", "position", ties="min", descending=True)
    counts = [F.col(c).cast("bigint") for c in ("uncovered_population", "position")]
    return ranked.select("level_group", "province", "department", *counts)


def demand_outlook(model: RegionalModel) -> DataFrame:
    """Children in the ages of each level group in 0 to 3 years, if everyone stays, beside today's offerings."""
    years = range(YEARS_AHEAD + 1)
    bands = {f"{name}_{n}": (first - n, last - n) for name, (_, (first, last), _) in LEVEL_GROUPS.items() for n in years}
    people = model.population.filter(F.col("department_id").isNotNull())
    children = band_sums(people, ["department_id"], "age", bands, "population")
    placed = model.department_places.join(children, "department_id").join(level_offerings(model), "department_id", "left")
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("level_group"), F.lit(n).alias("years_ahead"),
            F.col(f"{name}_{n}").cast("bigint").alias("children"),
            F.coalesce(F.col(offerings), F.lit(0)).cast("bigint").alias("offerings"),
        )
        for name, (_, _, offerings) in LEVEL_GROUPS.items() for n in years
    ])
    per_offering = F.try_divide(F.col("children").cast("double"), F.col("offerings"))
    return placed.select("province", "department", F.inline(rows)).withColumn("children_per_offering", per_offering)


def population_density(model: RegionalModel, area_surfaces: DataFrame) -> DataFrame:
    """Inhabitants per km2 of every department with a census area.

    The city's surface is the sum of its districts'.  One unknown surface (null, no number,
    or not above 0) makes the whole unknown, and the density null.
    """
    number = to_number("surface_km2")
    known = F.when(number > 0, number)
    is_city = F.coalesce(slice_code(F.col("area"), 8, 2) == F.lit(CITY_PROVINCE_CODE), F.lit(False))
    surfaces = area_surfaces.groupBy(F.when(is_city, F.lit(CITY_AREA)).otherwise(F.col("area")).alias("area")).agg(
        F.when(F.count(known) == F.count(F.lit(1)), F.sum(known)).alias("surface_km2")
    )
    people = model.population.filter(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.coalesce(F.sum("population"), F.lit(0)).alias("population")
    )
    areas = model.departments_keyed.select("department_id", "area")
    placed = model.department_places.join(people, "department_id").join(areas, "department_id")
    return placed.join(surfaces, "area", "left").select(
        "province", "department", F.col("population").cast("bigint"), "surface_km2",
        (F.col("population") / F.col("surface_km2")).alias("density"),
    )


def facility_correlation(rates: DataFrame) -> DataFrame:
    """Correlation, rank correlation and least-squares line of centres over schools per inhabitant.

    One row per segment and one for all departments; the figures are null where either rate has a single value.
    """
    rated = rates.filter("schools_per_1000 IS NOT NULL AND centres_per_1000 IS NOT NULL")
    points = rated.select(
        F.explode(F.array(F.col("segment"), F.lit("all"))).alias("segment"),
        F.col("schools_per_1000").alias("x"), F.col("centres_per_1000").alias("y"),
    )
    ranked = ranks_within(ranks_within(points, "segment", "x", "x_rank"), "segment", "y", "y_rank")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))

    def bounded(correlation: Column) -> Column:
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))

    return ranked.groupBy("segment").agg(
        F.count(F.lit(1)).alias("departments"),
        bounded(F.corr("x", "y")).alias("correlation"),
        bounded(F.corr("x_rank", "y_rank")).alias("rank_correlation"),
        F.when(varied, F.regr_slope("y", "x")).alias("slope"),
        F.when(varied, F.regr_intercept("y", "x")).alias("intercept"),
    )


def address_users(model: RegionalModel) -> DataFrame:
    """``email, kind, user``: the distinct centres, schools and departments (``kind``) that use each address, in lower case."""
    school_cells = model.registers.school_rows.filter(F.col("comun") == F.lit("1")).select(
        F.col("cueanexo").try_cast("bigint").alias("school_id"), F.explode(extract_emails("mail")).alias("email")
    )
    at_schools = school_cells.select(F.lower("email").alias("email"), "school_id").distinct()
    at_centres = model.placed_addresses.select(F.lower("email").alias("email"), "centre_id", "department_id").distinct()
    school_departments = at_schools.join(model.schools.select("school_id", "department_id").distinct(), "school_id")

    def users(table: DataFrame, kind: str, user: str) -> DataFrame:
        return table.select("email", F.lit(kind).alias("kind"), F.col(user).alias("user")).filter("user IS NOT NULL")

    return (
        users(at_schools, "schools", "school_id").unionByName(users(at_centres, "centres", "centre_id"))
        .unionByName(users(at_centres, "departments", "department_id"))
        .unionByName(users(school_departments, "departments", "department_id"))
        .distinct()
    )


def contact_directory(model: RegionalModel) -> DataFrame:
    """One row per address, whatever its case: distinct centres, schools and departments that use it."""
    return address_users(model).groupBy("email").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("centres", "schools", "departments")]
    )


def _shortened(text: Column, most: int) -> Column:
    """The text and every text left by deleting up to ``most`` of its characters."""
    def cut(longer: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(longer), F.lit(1))), lambda i: F.concat(
            F.substring(longer, F.lit(1), i - 1), F.substring(longer, i + 1, F.length(longer))))

    texts = F.array(text)
    for _ in range(most):
        texts = F.array_union(texts, F.flatten(F.transform(texts, cut)))
    return texts


def alias_suggestions(model: RegionalModel) -> DataFrame:
    """For each spelling without a department, the departments of its province within two edits, nearest only.

    Two texts within some edits share a text that each of them gives by at most as many deletions, so candidates come from an
    equality join on those texts rather than from all pairs.  Only spellings without a nearer department are compared at more edits.
    """
    unmatched = materialize(unmatched_place_names(model), "unmatched_places")
    known = materialize(
        model.departments_keyed.join(model.provinces, "province_id").select(
            fold_accents("province").alias("folded"), F.col("province").alias("suggested_province"), F.col("department_key").alias("suggested_department")
        ).dropna().distinct(),
        "known_places",
    )
    waiting = materialize(unmatched.select(fold_accents("province").alias("folded"), "department").dropna().distinct(), "spellings")

    def keyed(table: DataFrame, department: str, edits: int) -> DataFrame:
        if edits == 0:
            return table.withColumn("key", F.xxhash64(department))
        return spread(table).withColumn("key", F.explode(F.transform(_shortened(F.col(department), edits), lambda text: F.xxhash64(text))))

    found = []
    for edits in range(MOST_EDITS + 1):
        distance = F.levenshtein("department", "suggested_department", edits)
        near = keyed(waiting, "department", edits).join(keyed(known, "suggested_department", edits), ["folded", "key"])
        nearest = materialize(near.filter(distance == edits).drop("key").distinct().withColumn("distance", F.lit(edits)), "near_places")
        found.append(nearest)
        if edits < MOST_EDITS:
            waiting = materialize(waiting.join(nearest, ["folded", "department"], "left_anti"), "spellings")
    suggested = reduce(DataFrame.unionByName, found)
    return unmatched.withColumn("folded", fold_accents("province")).join(suggested, ["folded", "department"], "left").select(
        "register", "province", "department", "rows", "suggested_province", "suggested_department", "distance"
    )


def register_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Schools that differ between two editions of the cleaned register: opened, closed or with other levels."""
    flags = [f"level_{number}" for number in range(1, len(LEVEL_FLAGS) + 1)]
    editions = before.select("school_id", F.lit(False).alias("later"), *flags).unionByName(
        after.select("school_id", F.lit(True).alias("later"), *flags)
    )

    def levels(later: bool) -> Column:
        present = F.col("later") == F.lit(later)
        offered = [F.when(F.max(F.when(present, F.col(flag))) == 1, F.lit(n)) for n, flag in enumerate(flags, start=1)]
        return F.when(F.count_if(present) > 0, F.array_compact(F.array(*offered)))

    compared = editions.groupBy("school_id").agg(levels(False).alias("levels_before"), levels(True).alias("levels_after"))
    change = (
        F.when(F.col("levels_before").isNull(), "opened").when(F.col("levels_after").isNull(), "closed")
        .when(F.col("levels_before") != F.col("levels_after"), "changed")
    )
    return compared.withColumn("change", change).filter("change IS NOT NULL").select(
        "school_id", "change", "levels_before", "levels_after"
    )
