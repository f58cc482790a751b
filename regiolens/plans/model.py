"""The eight-table regional model, built lazily from the raw registers.

Tables (all DataFrames, nothing collected):

* ``provinces(province_id, province)`` -- distinct pairs spelled by the centres.
* ``departments(department_id, department, province_id)`` -- census areas plus
  the extra departments, numbered by name; ``department`` is title-cased.
* ``centres(centre_id, name, capacity, department_id)``
* ``schools(school_id, name, department_id)`` -- distinct triples.
* ``levels(level_id, name)`` and ``school_levels(school_id, level_id)``
* ``population(age, department_id, population)``
* ``contacts(centre_id, email)`` -- one row per address, null for none.

Name lookups compare the untitled (folded) department name and the province
id.  A lookup table is de-duplicated on its key first (the smallest id wins), so
a lookup never adds rows.  Lookups against place names go through the distinct
spellings, never the raw rows, so the largest register meets a dimension once.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.functions.text import extract_emails, fold_accents, slice_code, title_case
from regiolens.operators.ordered import surrogate_keys
from regiolens.operators.relational import HOT_KEY_ROWS, flags_to_bridge, salted_lookup
from regiolens.plans import registers as R
from regiolens.session import materialize
from regiolens.sources.tables import Registers, range_dimension

# Names of the seven education levels, ids 1 to 7.
LEVEL_NAMES = (
    "Nivel inicial - Jardín Maternal",
    "Nivel inicial - Jardín de Infantes",
    "Primario",
    "Secundario",
    "Secundario - INET",
    "SNU",
    "SNU - INET",
)

MODEL_TABLES = (
    "provinces",
    "departments",
    "schools",
    "centres",
    "levels",
    "school_levels",
    "population",
    "contacts",
)


class RegionalModel:
    """Cleaned registers, the keyed geography and the entity tables.

    Every attribute is a lazy DataFrame computed once per model object; reports
    take a model and compose these.
    """

    def __init__(self, registers: Registers, materialize_shared: bool = True, hot_rows: int = HOT_KEY_ROWS):
        self.registers = registers
        self.spark = registers.spark
        self.materialize_shared = materialize_shared
        self.hot_rows = hot_rows

    def prepare(self, *names: str) -> RegionalModel:
        """Build independent shared tables side by side (each is its own Spark job).

        ``names`` must not depend on each other, e.g. ``'clean_centres'`` and
        ``'departments_keyed'``.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            for future in [pool.submit(getattr, self, n) for n in names]:
                future.result()
        return self

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Tables read by several outputs are written once (see :func:`regiolens.session.materialize`)."""
        return materialize(df, name) if self.materialize_shared else df

    # ---- cleaned registers -------------------------------------------------
    @functools.cached_property
    def clean_centres(self) -> DataFrame:
        r = self.registers
        return self._shared(R.clean_centres(r.centre_rows, r.centre_patches, r.place_aliases), "clean_centres")

    @functools.cached_property
    def clean_schools(self) -> DataFrame:
        return R.clean_schools(self.registers.school_rows, self.registers.place_aliases, self.hot_rows)

    @functools.cached_property
    def census_counts(self) -> DataFrame:
        return self._shared(R.census_counts(self.registers.census_rows), "census_counts")

    @functools.cached_property
    def flat_census(self) -> DataFrame:
        return R.merge_city(self.census_counts)

    # ---- geography ---------------------------------------------------------
    @functools.cached_property
    def provinces(self) -> DataFrame:
        return R.centre_provinces(self.registers.centre_rows, self.registers.centre_patches)

    @functools.cached_property
    def departments_keyed(self) -> DataFrame:
        """Departments with their lookup name (``department_key``) and census area."""
        return self._shared(number_departments(*self.department_sources), "departments")

    @property
    def department_sources(self) -> tuple[DataFrame, DataFrame]:
        """``area, department, province_id`` of the census areas, and of the extra departments."""
        members = (
            self.census_counts.select("area", "department")
            .distinct()
            .withColumn("province_id", slice_code(F.col("area"), 8, 2).try_cast("bigint"))
        )
        extras = self.registers.extra_departments.select(
            F.lit(None).cast("string").alias("area"), "department", F.col("province_id").cast("bigint")
        ).distinct()
        return members, extras

    @functools.cached_property
    def departments(self) -> DataFrame:
        return self.departments_keyed.select("department_id", "department", "province_id")

    @functools.cached_property
    def department_lookup(self) -> DataFrame:
        """(department_key, province_id) -> department_id, one row per key."""
        return self.departments_keyed.groupBy("department_key", "province_id").agg(
            F.min("department_id").alias("department_id")
        )

    @functools.cached_property
    def place_lookup(self) -> DataFrame:
        """(department_key, province name) -> department_id, the smallest over all ids of the province name."""
        placed = self.departments_keyed.join(self.provinces, "province_id")
        return placed.groupBy("department_key", F.col("province").alias("province_key")).agg(
            F.min("department_id").alias("department_id")
        )

    @functools.cached_property
    def department_places(self) -> DataFrame:
        """Departments whose province is in ``provinces``, with the province name.

        A province id spelled two ways gives two rows.
        """
        return self.departments.join(self.provinces, "province_id", "inner").select(
            "department_id", "province_id", "province", "department"
        )

    # ---- entities ----------------------------------------------------------
    @functools.cached_property
    def centres_resolved(self) -> DataFrame:
        """Clean centres with ``department_id`` (null when no department matches)."""
        c = self.clean_centres
        lk = self.department_lookup
        # One lookup row per key the centres use (matched or not), with its row count,
        # so that a hot key is split over salts in the join back to the centres.
        keys = c.groupBy("department", "province_id").agg(F.count(F.lit(1)).alias("__rows"))
        cond = (keys["department"] == lk["department_key"]) & (keys["province_id"] == lk["province_id"])
        dim = keys.join(lk, cond, "left").select(
            keys["department"], keys["province_id"], lk["department_id"], keys["__rows"]
        )
        resolved = salted_lookup(c, dim, ["department", "province_id"], "__rows", ["centre_id"], self.hot_rows)
        return resolved.select(*c.columns, "department_id")

    @functools.cached_property
    def centres(self) -> DataFrame:
        return self.centres_resolved.select("centre_id", "name", "capacity", "department_id")

    @functools.cached_property
    def placed_addresses(self) -> DataFrame:
        """(centre_id, department_id, email) of every address in the centre register."""
        return self.centres_resolved.select(
            "centre_id", "department_id", F.explode(extract_emails("mail")).alias("email")
        ).filter("email <> ''")

    @functools.cached_property
    def school_tuples(self) -> DataFrame:
        """Distinct (school_id, name, jurisdiccion, folded departamento) of ordinary-modality rows.

        Each has its level flags (1 if any of its rows has the level).  Everything the model
        knows of schools comes from this table, so the register is read and shuffled once.
        """
        rows = self.registers.school_rows.filter(F.col("comun") == F.lit("1"))
        tuples = rows.groupBy(
            F.col("cueanexo").try_cast("bigint").alias("school_id"),
            F.col("nombre").alias("name"),
            "jurisdiccion",
            fold_accents("departamento").alias("__dept_fold"),
        ).agg(*[F.max(F.when(F.col(c) == F.lit("1"), 1).otherwise(0)).alias(c) for c in R.LEVEL_FLAGS])
        return self._shared(tuples, "school_tuples")

    @functools.cached_property
    def school_flags(self) -> DataFrame:
        """``school_id, level_1`` to ``level_7``: what the register says of each school's levels, in one row or more."""
        flags = [F.col(c).alias(f"level_{n}") for n, c in enumerate(R.LEVEL_FLAGS, start=1)]
        return self.school_tuples.select("school_id", *flags)

    @functools.cached_property
    def school_places(self) -> DataFrame:
        """Distinct school place spellings with cleaned names and department_id."""
        spellings = self.school_tuples.groupBy("jurisdiccion", "__dept_fold").agg(F.count(F.lit(1)).alias("__rows"))
        places = R.resolve_school_spellings(spellings, self.registers.place_aliases)
        lk = self.place_lookup
        cond = (places["department"] == lk["department_key"]) & (places["province"] == lk["province_key"])
        resolved = places.join(lk, cond, "left").select(*places.columns, "department_id")
        return self._shared(resolved, "school_places")

    @functools.cached_property
    def schools(self) -> DataFrame:
        places = self.school_places.select("jurisdiccion", "__dept_fold", "department_id", "__rows")
        joined = salted_lookup(
            self.school_tuples, places, ["jurisdiccion", "__dept_fold"], "__rows", ["school_id", "name"], self.hot_rows
        )
        return joined.select("school_id", "name", "department_id").distinct()

    @functools.cached_property
    def levels(self) -> DataFrame:
        return range_dimension(self.spark, LEVEL_NAMES, id_name="level_id", label_name="name")

    @functools.cached_property
    def school_levels(self) -> DataFrame:
        return flags_to_bridge(self.school_tuples, "school_id", R.LEVEL_FLAGS, level_name="level_id").select(
            "school_id", F.col("level_id").cast("int")
        )

    @functools.cached_property
    def population(self) -> DataFrame:
        areas = self.departments_keyed.filter(F.col("area").isNotNull()).select("area", "department_id")
        per_area = self.census_counts.groupBy("area", "age").agg(F.sum("population").alias("population"))
        return per_area.join(areas, "area", "left").select("age", "department_id", "population")

    @functools.cached_property
    def contacts(self) -> DataFrame:
        return self.clean_centres.select("centre_id", F.explode_outer(extract_emails("mail")).alias("email"))

    def table(self, name: str) -> DataFrame:
        """A model table by name (one of :data:`MODEL_TABLES`)."""
        if name not in MODEL_TABLES:
            raise KeyError(name)
        return getattr(self, name)


def number_departments(members: DataFrame, extras: DataFrame) -> DataFrame:
    """Departments with ids from 1: census areas by name, then the extra ones by province."""
    keyed = surrogate_keys(
        members,
        extras,
        member_order=["department", "province_id", "area"],
        extra_order=["province_id", "department"],
        name="department_id",
    )
    return keyed.select(
        "department_id",
        F.col("department").alias("department_key"),
        title_case("department").alias("department"),
        "province_id",
        "area",
    )


def model_from_folder(spark, folder: str) -> RegionalModel:
    """A model over the raw register tables stored as Parquet in ``folder``."""
    return RegionalModel(Registers(spark, folder))
