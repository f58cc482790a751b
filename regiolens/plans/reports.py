"""Reports and chart datasets over the regional model.

Each function takes a :class:`~regiolens.plans.model.RegionalModel` (or the
output of another report) and returns a lazy DataFrame.  Facts are aggregated
per ``department_id`` first and only then joined to the geography, so joins
never multiply fact rows and the hot department is absorbed by partial
aggregation.  :data:`REPORT_ORDER` says how a finished report is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.functions.numeric import format_percent_value, rate_per
from regiolens.functions.text import email_provider, extract_emails
from regiolens.operators.aggregates import approx_quartiles, band_sums, box_stats, mode_share
from regiolens.operators.cleaning import blank_to_null, label_segments, patch_rows, recode_values, recode_with_table
from regiolens.operators.ordered import order_groups_by_stat, top_with_ties
from regiolens.operators.reshape import stack_measures
from regiolens.plans.model import RegionalModel
from regiolens.plans.registers import CENTRE_COLUMNS

# Official names of the city and the largest province, as the centres spell them.
CITY_PROVINCE = "Ciudad Autónoma de Buenos Aires"
BUENOS_AIRES_PROVINCE = "Buenos Aires"
TIERRA_DEL_FUEGO = "Tierra del Fuego, Antártida e Islas del Atlántico Sur"

# Short display names for two long province names in charts.
SHORT_PROVINCE_NAMES = {TIERRA_DEL_FUEGO: "Tierra del Fuego", CITY_PROVINCE: "CABA"}

# Inclusive age bands matched to education levels.
AGE_BANDS = {"kindergarten_pop": (3, 5), "primary_pop": (6, 12), "secondary_pop": (13, 18)}

# Capacity above which a centre counts as large (strictly greater).
LARGE_CAPACITY = 100


# How each sorted report is ordered, ``-`` for descending.
REPORT_ORDER = {
    "department_profile": ("-schools", "-centres", "province", "department"),
    "levels_vs_population": ("province", "-primaries", "department"),
    "large_centres": ("province", "-large_centres", "department"),
    "top_email_provider": ("province", "department", "provider"),
    "centres_by_province": ("-centres", "province"),
}


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _count_by_department(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias(name)
    )


def department_profile(model: RegionalModel) -> DataFrame:
    """For every department whose province is known: schools, centres and population (0 if none)."""
    return with_facilities(model, model.department_places).select("province", "department", "schools", "centres", "population")


def with_facilities(model: RegionalModel, departments: DataFrame) -> DataFrame:
    """``departments`` with the ``schools``, ``centres`` and ``population`` of each ``department_id`` (0 if none)."""
    schools = _count_by_department(model.schools, "schools")
    centres = _count_by_department(model.centres, "centres")
    people = model.population.filter(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.sum("population").alias("population")
    )
    out = (
        departments.join(schools, "department_id", "left")
        .join(centres, "department_id", "left")
        .join(people, "department_id", "left")
    )
    return out.select(*departments.columns, *[_zero_if_null(c) for c in ("schools", "centres", "population")])


def levels_vs_population(model: RegionalModel) -> DataFrame:
    """Per populated department: school offerings at three levels beside the matching age bands.

    Offerings count (school row, level row) pairs: a school with levels 1 and 2
    counts twice as a kindergarten; a school under two names counts per name.
    Departments without population rows are absent.
    """
    bands = band_sums(
        model.population.filter(F.col("department_id").isNotNull()), ["department_id"], "age", AGE_BANDS, "population"
    )
    placed = model.department_places.join(bands, "department_id", "inner")
    return placed.join(level_offerings(model), "department_id", "left").select(
        "province",
        "department",
        _zero_if_null("kindergartens"),
        F.col("kindergarten_pop").cast("bigint"),
        _zero_if_null("primaries"),
        F.col("primary_pop").cast("bigint"),
        _zero_if_null("secondaries"),
        F.col("secondary_pop").cast("bigint"),
    )


def level_offerings(model: RegionalModel) -> DataFrame:
    """Per ``department_id``: (school row, level row) pairs of the three level groups."""
    per_school = model.school_levels.groupBy("school_id").agg(
        F.count_if(F.col("level_id").isin(1, 2)).alias("k"),
        F.count_if(F.col("level_id") == 3).alias("p"),
        F.count_if(F.col("level_id").isin(4, 5)).alias("s"),
    )
    return (
        model.schools.filter(F.col("department_id").isNotNull())
        .join(per_school, "school_id", "inner")
        .groupBy("department_id")
        .agg(F.sum("k").alias("kindergartens"), F.sum("p").alias("primaries"), F.sum("s").alias("secondaries"))
    )


def large_centres(model: RegionalModel, threshold: int = LARGE_CAPACITY) -> DataFrame:
    """For every (province, department) name pair: centres with capacity above ``threshold``.

    Unknown capacity is not large; departments without centres give 0; a
    department whose province is unknown has a null province.
    """
    big = (
        model.centres.filter(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count_if(F.coalesce(F.col("capacity") > threshold, F.lit(False))).alias("n"))
    )
    depts = model.departments.join(model.provinces, "province_id", "left").join(big, "department_id", "left")
    return depts.groupBy("province", "department").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("large_centres")
    )


def _provider_centres(model: RegionalModel) -> DataFrame:
    """Distinct (centre_id, department_id, provider) of all addresses in a known department."""
    addresses = model.placed_addresses.filter(F.col("department_id").isNotNull())
    return addresses.select("centre_id", "department_id", email_provider("email").alias("provider")).distinct()


def top_email_provider(model: RegionalModel) -> DataFrame:
    """Per department: the provider used by the most distinct centres, every tie kept."""
    counts = _provider_centres(model).groupBy("department_id", "provider").agg(F.count(F.lit(1)).alias("n"))
    winners = top_with_ties(counts, ["department_id"], "n")
    return winners.join(model.department_places, "department_id", "inner").select("province", "department", "provider")


def provider_summary(top_providers: DataFrame) -> DataFrame:
    """The provider winning most rows of the top-provider report, its row count and share.

    The share's denominator is the report's rows (ties included). No row for
    an empty report.
    """
    m = mode_share(top_providers, "provider")
    return m.select(
        F.col("value").alias("provider"),
        "rows",
        F.col("share_pct").cast("double"),
        format_percent_value("share_pct").alias("share_text"),
    )


def centres_by_province(model: RegionalModel) -> DataFrame:
    """Bar-chart data: centres per province name (0 if none), two long names shortened."""
    per_dept = _count_by_department(model.centres, "n")
    per_prov = per_dept.join(model.departments.select("department_id", "province_id"), "department_id", "inner").groupBy(
        "province_id"
    ).agg(F.sum("n").alias("n"))
    out = (
        model.provinces.join(per_prov, "province_id", "left")
        .groupBy("province")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("centres"))
    )
    return out.select(recode_values(F.col("province"), SHORT_PROVINCE_NAMES).alias("province"), "centres")


def level_scatter(levels_report: DataFrame) -> DataFrame:
    """Scatter data: three (population, schools) points per department, one per level group."""
    return stack_measures(
        levels_report,
        keep=["province", "department"],
        label="level_group",
        groups=[
            ("Jardines", {"population": "kindergarten_pop", "schools": "kindergartens"}),
            ("Primarias", {"population": "primary_pop", "schools": "primaries"}),
            ("Secundarios", {"population": "secondary_pop", "schools": "secondaries"}),
        ],
    )


def _schools_per_department_outside_city(model: RegionalModel) -> DataFrame:
    counts = _count_by_department(model.schools, "schools")
    placed = counts.join(model.department_places, "department_id", "inner")
    placed = placed.filter(F.col("province") != F.lit(CITY_PROVINCE))
    return placed.select(
        recode_values(F.col("province"), {TIERRA_DEL_FUEGO: "Tierra del Fuego"}).alias("province"), "schools"
    )


def schools_distribution(model: RegionalModel) -> DataFrame:
    """Box-plot numbers of schools per department, per province outside the city.

    Departments with no school are absent (not 0). Provinces are ranked by
    ascending median (``position``), ties by name.
    """
    stats = box_stats(_schools_per_department_outside_city(model), ["province"], "schools")
    stats = stats.withColumnRenamed("n", "departments")
    ranked = order_groups_by_stat(stats, "median", "province")
    return ranked.select(
        "province",
        F.col("departments").cast("bigint"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
        F.col("position").cast("int"),
    ).orderBy("position")


def approx_schools_distribution(model: RegionalModel, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of schools per department, per province outside the city.

    Uses a bounded quantile sketch per province, for registers too large for
    exact percentiles.
    """
    q = approx_quartiles(_schools_per_department_outside_city(model), ["province"], "schools", accuracy)
    return q.select("province", F.col("n").cast("bigint").alias("departments"), "q1", "median", "q3")


def per_capita_rates(profile: DataFrame) -> DataFrame:
    """Scatter data: schools and centres per 1,000 inhabitants, labelled by segment.

    Rates are null for a department without population.
    """
    return profile.select(
        "province",
        "department",
        label_segments(F.col("province"), {CITY_PROVINCE: "city", BUENOS_AIRES_PROVINCE: "buenos_aires"}, "other").alias(
            "segment"
        ),
        F.when(F.col("population") != 0, rate_per("schools", "population")).alias("schools_per_1000"),
        F.when(F.col("population") != 0, rate_per("centres", "population")).alias("centres_per_1000"),
    )


# ---- province-level and contact summaries -----------------------------------


def province_profile(profile: DataFrame) -> DataFrame:
    """Per province: departments, schools, centres, population and rates per 1,000."""
    out = profile.groupBy("province").agg(
        F.count(F.lit(1)).cast("bigint").alias("departments"),
        F.sum("schools").cast("bigint").alias("schools"),
        F.sum("centres").cast("bigint").alias("centres"),
        F.sum("population").cast("bigint").alias("population"),
    )
    return out.select(
        "*",
        F.when(F.col("population") != 0, rate_per("schools", "population")).alias("schools_per_1000"),
        F.when(F.col("population") != 0, rate_per("centres", "population")).alias("centres_per_1000"),
    )


def province_level_coverage(levels_report: DataFrame) -> DataFrame:
    """Per province: the six level/band columns summed, with offerings per 1,000 children."""
    cols = ["kindergartens", "kindergarten_pop", "primaries", "primary_pop", "secondaries", "secondary_pop"]
    out = levels_report.groupBy("province").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    rates = {
        "kindergartens_per_1000": ("kindergartens", "kindergarten_pop"),
        "primaries_per_1000": ("primaries", "primary_pop"),
        "secondaries_per_1000": ("secondaries", "secondary_pop"),
    }
    return out.select(
        "province",
        *cols,
        *[F.when(F.col(d) != 0, rate_per(n, d)).alias(k) for k, (n, d) in rates.items()],
    )


def province_age_population(model: RegionalModel) -> DataFrame:
    """Population per province and single year of age (ages without rows are absent)."""
    per_dept = model.population.filter(F.col("department_id").isNotNull())
    placed = per_dept.join(model.departments.select("department_id", "province_id"), "department_id", "inner")
    # Pre-aggregate per province id before meeting the province names.
    per_prov = placed.groupBy("province_id", "age").agg(F.sum("population").alias("population"))
    out = per_prov.join(model.provinces, "province_id", "inner").groupBy("province", "age").agg(
        F.sum("population").cast("bigint").alias("population")
    )
    return out.select("province", F.col("age").cast("int"), "population")


def schools_per_level_by_province(model: RegionalModel) -> DataFrame:
    """Distinct schools offering each education level in each province."""
    school_prov = (
        model.schools.filter(F.col("department_id").isNotNull())
        .join(model.departments.select("department_id", "province_id"), "department_id", "inner")
        .select("school_id", "province_id")
        .distinct()
    )
    pairs = school_prov.join(model.school_levels, "school_id", "inner")
    per = pairs.join(model.provinces, "province_id", "inner").select("province", "level_id", "school_id").distinct()
    counts = per.groupBy("province", "level_id").agg(F.count(F.lit(1)).cast("bigint").alias("schools"))
    return counts.join(model.levels.withColumnRenamed("name", "level_name"), "level_id", "left").select(
        "province", F.col("level_id").cast("int"), "level_name", "schools"
    )


def top_provider_by_province(model: RegionalModel) -> DataFrame:
    """Per province: the provider used by the most distinct centres, ties kept."""
    placed = _provider_centres(model).join(model.department_places.select("department_id", "province"), "department_id", "inner")
    counts = placed.select("province", "provider", "centre_id").distinct().groupBy("province", "provider").agg(
        F.count(F.lit(1)).cast("bigint").alias("centres")
    )
    return top_with_ties(counts, ["province"], "centres")


def centre_capacity_by_province(model: RegionalModel) -> DataFrame:
    """Per province with centres: centres, those stating a capacity, total and median capacity."""
    placed = model.centres.filter(F.col("department_id").isNotNull()).join(
        model.department_places.select("department_id", "province"), "department_id", "inner"
    )
    return placed.groupBy("province").agg(
        F.count(F.lit(1)).cast("bigint").alias("centres"),
        F.count("capacity").cast("bigint").alias("known_capacity"),
        F.sum("capacity").cast("bigint").alias("total_capacity"),
        F.median("capacity").cast("double").alias("median_capacity"),
    )


def centres_without_contact(model: RegionalModel) -> DataFrame:
    """Per department with centres: centres, and those with no usable e-mail address."""
    unreachable = F.coalesce(F.size(extract_emails("mail")), F.lit(0)) <= 0
    per = model.centres_resolved.filter(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("centres"),
        F.count_if(unreachable).cast("bigint").alias("centres_without_email"),
    )
    return per.join(model.department_places, "department_id", "inner").select(
        "province", "department", "centres", "centres_without_email"
    )


def contacts_by_provider(model: RegionalModel) -> DataFrame:
    """Nationwide per provider: distinct centres with an address there, and address rows."""
    rows = model.contacts.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "centre_id", email_provider("email").alias("provider")
    )
    return rows.groupBy("provider").agg(
        F.count_distinct("centre_id").cast("bigint").alias("centres"),
        F.count(F.lit(1)).cast("bigint").alias("addresses"),
    )


def approx_contacts_by_provider(model: RegionalModel, rsd: float = 0.01) -> DataFrame:
    """Per provider: approximate distinct centres (HyperLogLog++) and exact address rows."""
    rows = model.contacts.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "centre_id", email_provider("email").alias("provider")
    )
    return rows.groupBy("provider").agg(
        F.approx_count_distinct("centre_id", rsd).cast("bigint").alias("centres"),
        F.count(F.lit(1)).cast("bigint").alias("addresses"),
    )


# ---- added summaries ----------------------------------------------------------------

AGE_GROUP_WIDTH = 5


def population_pyramid(model: RegionalModel, width: int = AGE_GROUP_WIDTH) -> DataFrame:
    """Per province: population by age group of ``width`` years and each group's share of the province.

    ``age_group`` labels a group by its first and last age ('0-4'); ``share`` is the
    group's population over the province total (null when that total is 0).
    """
    per_age = province_age_population(model)
    start = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    groups = per_age.groupBy("province", start.alias("group_start")).agg(
        F.sum("population").cast("bigint").alias("population")
    )
    total = F.sum("population").over(Window.partitionBy("province"))
    return groups.select(
        "province",
        "group_start",
        F.concat(
            F.col("group_start").cast("string"), F.lit("-"), (F.col("group_start") + width - 1).cast("string")
        ).alias("age_group"),
        "population",
        F.when(total != 0, F.col("population") / total).alias("share"),
    )


def school_sector_mix(model: RegionalModel) -> DataFrame:
    """Per province: ordinary schools by sector and setting (urban, rural, ...), with their share.

    ``schools`` counts distinct school ids of ordinary-modality rows; blank sector
    or setting cells ('' or ' ') are null.  ``share`` divides by the province's
    distinct ordinary schools, so a school listed under two sectors counts in both.
    """
    r = model.registers
    rows = r.school_rows.filter(F.col("comun") == F.lit("1")).select(
        "jurisdiccion", "sector", F.col("ambito").alias("setting"), F.col("cueanexo").try_cast("bigint").alias("school_id")
    )
    rows = blank_to_null(rows, ["sector", "setting"])
    aliases = r.place_aliases.filter(F.col("kind") == F.lit("school_province")).select("alias", "canonical")
    rows = recode_with_table(rows, "jurisdiccion", aliases, out="province").select("province", "sector", "setting", "school_id")
    per_mix = rows.distinct().groupBy("province", "sector", "setting").agg(
        F.count(F.lit(1)).cast("bigint").alias("schools")
    )
    per_province = rows.select("province", "school_id").distinct().groupBy("province").agg(
        F.count(F.lit(1)).alias("__total")
    )
    out = per_mix.join(per_province, "province", "inner")
    return out.select("province", "sector", "setting", "schools", (F.col("schools") / F.col("__total")).alias("share"))


def _year(c: str):
    """A cell holding a four-digit year as an integer, else null."""
    return F.when(F.col(c).rlike(r"^\s*\d{4}\s*$"), F.trim(F.regexp_replace(c, r"\s", "")).try_cast("int"))


def centre_register_freshness(model: RegionalModel) -> DataFrame:
    """Per province and year of last update: centres, their share, and how many state an opening year.

    Years come from the patched ``actualizacion`` and ``anio_inicio`` cells; a cell
    that is not a four-digit year counts as unknown (null year).
    """
    r = model.registers
    patched = patch_rows(r.centre_rows, r.centre_patches, key="nombre", columns=[c for c in CENTRE_COLUMNS if c != "nombre"])
    rows = patched.select(F.col("provincia").alias("province"), _year("actualizacion").alias("updated_year"),
                          _year("anio_inicio").alias("opened_year"))
    per = rows.groupBy("province", "updated_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("centres"),
        F.count("opened_year").cast("bigint").alias("with_opening_year"),
    )
    total = F.sum("centres").over(Window.partitionBy("province"))
    return per.select("province", "updated_year", "centres", (F.col("centres") / total).alias("share"), "with_opening_year")


def school_level_overlap(model: RegionalModel) -> DataFrame:
    """Per province: schools by the number of education levels they offer (1 to 7).

    A school belongs to a province through a resolved department; it is counted
    once per province whatever the number of its names.
    """
    levels_per_school = model.school_levels.groupBy("school_id").agg(F.count(F.lit(1)).alias("levels_offered"))
    school_prov = (
        model.schools.filter(F.col("department_id").isNotNull())
        .join(model.departments.select("department_id", "province_id"), "department_id", "inner")
        .join(model.provinces, "province_id", "inner")
        .select("province", "school_id")
        .distinct()
    )
    out = school_prov.join(levels_per_school, "school_id", "inner").groupBy("province", "levels_offered").agg(
        F.count(F.lit(1)).cast("bigint").alias("schools")
    )
    return out.select("province", F.col("levels_offered").cast("int"), "schools")
