"""Places compared: totals at every level, nearest and earlier centres, people in age bands, counts of contacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.functions.numeric import to_number
from regiolens.operators.relational import interval_join
from regiolens.operators.spatial import nearest_other
from regiolens.plans.model import LEVEL_NAMES, RegionalModel
from regiolens.plans.planning import address_users
from regiolens.plans.registers import numbered_centres
from regiolens.session import materialize
from regiolens.sources.tables import Registers

# Values of grouping_id over (province, department).
SCOPES = {0: "department", 1: "province", 3: "country"}
# A sketch of 2**14 registers (16 KB at most) is off by 0.8 % of the count, one time in three by more.
SKETCH_SIZE = 14


def facility_totals(model: RegionalModel) -> DataFrame:
    """Schools, centres and population of the country, of each province and of each department.

    Each place has one row per education level and one with a null level for all schools.  A school in two departments counts once in
    their province; a department whose province has two names counts once in the country.  Departments with
    the same name in a province are one place.  Levels, centres and people that a place hasn't are 0.
    """
    first = F.min("province").over(Window.partitionBy("department_id")) == F.col("province")
    places = materialize(
        model.department_places.filter("province IS NOT NULL").select("department_id", "province", "department", first.alias("first_name")).distinct(),
        "places",
    )
    country, province, department = [], [F.col("province")], [F.col("province"), F.col("department")]

    # Schools: each one meets all its places in one row, so a place only adds up what it is given.  Bit n is level n, bit 0 the school itself.
    listed = model.schools.filter("department_id IS NOT NULL AND school_id IS NOT NULL").select("school_id", "department_id").distinct()
    offers = model.school_levels.groupBy("school_id").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("level_id"))).alias("levels"))
    placed = listed.join(places.drop("first_name"), "department_id").groupBy("school_id").agg(F.collect_set(F.struct("province", "department")).alias("at"))

    def scope(n: int, province: Column, department: Column) -> Column:
        return F.struct(F.lit(n).alias("scope"), province.alias("province"), department.alias("department"))

    none = F.lit(None).cast("string")
    within = F.concat(
        F.array(scope(3, none, none)),
        F.array_distinct(F.transform("at", lambda place: scope(1, place["province"], none))),
        F.transform("at", lambda place: scope(0, place["province"], place["department"])),
    )
    level = range(len(LEVEL_NAMES) + 1)
    held = F.coalesce("levels", F.lit(0)).bitwiseOR(F.lit(1))
    counted = (
        placed.join(offers, "school_id", "left").select(held.alias("levels"), F.inline(within)).groupBy("scope", "province", "department")
        .agg(*[F.count_if(F.col("levels").bitwiseAND(F.lit(1 << n)) > 0).alias(f"level_{n}") for n in level])
    )
    per_level = F.inline(F.array(*[F.struct(F.lit(n).alias("level_id"), F.col(f"level_{n}").alias("schools")) for n in level]))
    schools = counted.select("scope", "province", "department", per_level)

    # Centres and people; provinces without departments, and a country without provinces, add rows of zeros.
    centres = model.centres.groupBy("department_id").agg(F.count(F.lit(1)).alias("centres"))
    people = model.population.groupBy("department_id").agg(F.sum("population").alias("population"))
    measured = places.join(centres, "department_id", "left").join(people, "department_id", "left")
    bare = model.provinces.filter("province IS NOT NULL").select("province").distinct().unionByName(
        model.spark.range(1).select(F.lit(None).cast("string").alias("province"))
    )

    def total(measure: str):
        once = F.sum(F.when(F.col("first_name"), F.col(measure)))
        return F.coalesce(F.when(F.grouping("province") == 1, once).otherwise(F.sum(measure)), F.lit(0)).alias(measure)

    totals = (
        measured.unionByName(bare, allowMissingColumns=True)
        .groupingSets([country, province, department], *department)
        .agg(total("centres"), total("population"), F.count("department_id").alias("departments"), F.grouping_id().alias("scope"))
        .filter("scope = 3 OR province IS NOT NULL AND (scope = 1 OR departments > 0)")
    )
    rows = totals.withColumn("level_id", F.explode(F.sequence(F.lit(0), F.lit(len(LEVEL_NAMES)))))
    same = [rows[c].eqNullSafe(schools[c]) for c in ("scope", "province", "department", "level_id")]
    name = F.create_map(*[F.lit(x) for pair in SCOPES.items() for x in pair])[rows["scope"].cast("int")]
    return rows.join(schools, same, "left").select(
        name.alias("scope"), rows["province"], rows["department"], F.nullif(rows["level_id"], F.lit(0)).alias("level_id"),
        F.coalesce("schools", F.lit(0)).cast("bigint").alias("schools"), "centres", "population",
    )


def nearest_centres(registers: Registers) -> DataFrame:
    """``centre_id, nearest_id, distance_km`` of every centre with a position.

    A position is a pair of numbers in degrees, neither of them 0, which marks a missing value.
    """
    cells = numbered_centres(registers.centre_rows, registers.centre_patches, ("nombre", "latitud", "longitud"))
    placed = cells.select("centre_id", to_number("latitud").alias("latitude"), to_number("longitud").alias("longitude"))
    known = placed.filter("latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180")
    return nearest_other(materialize(known, "centre_positions"), "centre_id", "latitude", "longitude")


def previous_openings(model: RegionalModel) -> DataFrame:
    """For each centre with a department and an opening year, the last year before in which one opened there, and which.

    A department has as many rows in the ordered step as it has distinct years, so a large city isn't one task's work.
    """
    r = model.registers
    year = F.when(F.col("anio_inicio").rlike(r"\A[0-9]{4}\z"), F.col("anio_inicio").cast("int"))
    opened = numbered_centres(r.centre_rows, r.centre_patches, ("nombre", "anio_inicio")).select("centre_id", year.alias("opening_year"))
    centres = materialize(
        model.centres.select("centre_id", "department_id").join(opened, "centre_id").filter("department_id IS NOT NULL AND opening_year IS NOT NULL"),
        "openings",
    )
    earlier = Window.partitionBy("department_id").orderBy("opening_year")
    years = centres.groupBy("department_id", "opening_year").agg(F.min("centre_id").alias("first_id")).select(
        "department_id", "opening_year", F.lag("first_id").over(earlier).alias("previous_id"), F.lag("opening_year").over(earlier).alias("previous_year")
    )
    return centres.join(years, ["department_id", "opening_year"]).select("centre_id", "opening_year", "previous_id", "previous_year")


def population_in_bands(model: RegionalModel, bands: DataFrame) -> DataFrame:
    """People of every populated department in each of ``bands`` (``band, from_age, to_age``), 0 when there are none.

    Both ends count; a null ``to_age`` means no upper end.  Bands may overlap and leave gaps.
    """
    people = materialize(model.population.filter("department_id IS NOT NULL"), "ages")
    inside = interval_join(people, "age", bands, "from_age", "to_age").groupBy("department_id", "band").agg(F.sum("population").alias("population"))
    # Every department is reported with every band.
    named = F.array_sort(F.array_agg("band"))
    wanted = people.select("department_id").distinct().join(F.broadcast(bands.select("band").distinct().agg(named.alias("names"))))
    rows = wanted.select("department_id", F.explode("names").alias("band")).join(inside, ["department_id", "band"], "left")
    return model.department_places.join(rows, "department_id").select(
        "province", "department", "band", F.coalesce("population", F.lit(0)).cast("bigint").alias("population")
    )


def contact_summaries(model: RegionalModel) -> DataFrame:
    """``province, department_id, addresses``: a sketch of bounded size of each department's distinct e-mail addresses.

    A department whose province has two names has a row for each.  Provinces without any address have one without a department.
    """
    sketches = (
        address_users(model).filter("kind = 'departments'").groupBy(F.col("user").alias("department_id"))
        .agg(F.hll_sketch_agg("email", SKETCH_SIZE).alias("addresses"))
    )
    placed = model.departments.select("department_id", "province_id").join(sketches, "department_id")
    names = model.provinces.filter("province IS NOT NULL")
    named = names.join(placed, "province_id", "left").select("province", "department_id", "addresses")
    nameless = placed.join(names, "province_id", "left_anti").select(F.lit(None).cast("string").alias("province"), "department_id", "addresses")
    return named.unionByName(nameless)


def count_contacts(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct addresses of the departments in each group of ``by``, and of all, from :func:`contact_summaries` alone."""
    keys = [F.col(c) for c in by]
    # An empty row gives the set of all departments a row even when there are none.
    nothing = summaries.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in summaries.schema])
    sets = summaries.unionByName(nothing).groupingSets([keys, []], *keys).agg(
        F.count_distinct("department_id").alias("departments"), F.hll_union_agg("addresses").alias("union"), F.grouping_id().alias("all")
    )
    real = sets.filter(" OR ".join(["all > 0", *[f"{c} IS NOT NULL" for c in by]]))
    return real.select(*by, "departments", F.coalesce(F.hll_sketch_estimate("union"), F.lit(0)).cast("bigint").alias("addresses"))
