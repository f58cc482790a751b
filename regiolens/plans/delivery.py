"""Later deliveries of registers and census, added to a model whose ids are already in use."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.plans import registers as R
from regiolens.plans.export import write_model
from regiolens.plans.model import RegionalModel, number_departments
from regiolens.plans.reports import with_facilities
from regiolens.sources.tables import Registers


def _highest(table: DataFrame, column: str, none: int) -> int:
    return table.agg(F.coalesce(F.max(column), F.lit(none))).first()[0]


class DeliveredModel(RegionalModel):
    """The model of ``before``'s registers and ``delivered`` ones together, in which all of ``before``'s ids stay.

    Centres are known by source and row number, departments by area, name and province.  New ones get the
    next ids, in the usual order.  Everything that refers to a place is looked up again, so a delivery can
    bring the department that an earlier row was missing.  Lines that ``before`` already has are left out, and the same
    delivery can be added any number of times.
    """

    def __init__(self, before: RegionalModel, delivered: Registers):
        line = ["source", "row_no"]
        # Repeated school rows need no check: they are the same schools.
        new = {"school_rows": delivered.school_rows} | {
            name: getattr(delivered, name).join(getattr(before.registers, name).select(*line), line, "left_anti")
            for name in ("centre_rows", "census_rows")
        }
        self.before, self.new = before, Registers(before.spark, delivered.folder, new)
        super().__init__(before.registers.joined_with(self.new), before.materialize_shared, before.hot_rows)

    @functools.cached_property
    def clean_centres(self) -> DataFrame:
        lookups, known = self.registers, self.before.clean_centres
        added = R.clean_centres(self.new.centre_rows, lookups.centre_patches, lookups.place_aliases)
        next_id = _highest(known, "centre_id", -1) + 1
        return self._shared(known.unionByName(added.withColumn("centre_id", F.col("centre_id") + next_id)), "clean_centres")

    @functools.cached_property
    def departments_keyed(self) -> DataFrame:
        known = self.before.departments_keyed
        have = known.select("area", F.col("department_key").alias("department"), "province_id")

        def unknown(source: DataFrame) -> DataFrame:
            same = [source[c].eqNullSafe(have[c]) for c in have.columns]
            return source.join(have, same, "left_anti")

        added = number_departments(*map(unknown, self.department_sources))
        ids = F.col("department_id") + self.last_known_department
        return self._shared(known.unionByName(added.withColumn("department_id", ids)), "departments")

    @functools.cached_property
    def last_known_department(self) -> int:
        """The highest department id that the delivery found in use."""
        return _highest(self.before.departments_keyed, "department_id", 0)


def add_delivery(before: RegionalModel, delivered: Registers, out_dir: str) -> DataFrame:
    """Write the eight tables of the updated model under ``out_dir``; return its departments.

    One row each: whether the delivery ``added`` it, and its schools, centres and population.
    """
    model = DeliveredModel(before, delivered)
    written = write_model(model, out_dir.rstrip("/"))
    added = (F.col("department_id") > model.last_known_department).alias("added")
    return with_facilities(written, written.departments.select("department_id", "department", "province_id", added))
