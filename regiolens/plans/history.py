"""The school register over several editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.plans.registers import LEVEL_FLAGS


def register_history(editions: DataFrame) -> DataFrame:
    """The periods in which each school was listed with the same levels.

    ``editions`` holds any number of cleaned registers, told apart by an integer ``edition``.  A school's levels in one are those of all its
    rows there.  Returns ``school_id, from_edition, to_edition, levels``, one row for each longest run of successive editions;
    one that doesn't list the school ends the run.
    """
    flags = [f"level_{n}" for n in range(1, len(LEVEL_FLAGS) + 1)]
    offered = F.array_compact(F.array(*[F.when(F.max(flag) == 1, F.lit(n)) for n, flag in enumerate(flags, start=1)]))
    listed = editions.groupBy("school_id", "edition").agg(offered.alias("levels"))
    # Editions need not be a year apart, so they are numbered; there are only a few.
    numbered = editions.select("edition").distinct().withColumn("number", F.row_number().over(Window.orderBy("edition")))
    # Within a run of equal levels, the number of the edition grows as fast as the number of the row.
    row = F.row_number().over(Window.partitionBy("school_id", "levels").orderBy("edition"))
    runs = listed.join(numbered, "edition").withColumn("run", F.col("number") - row)
    return runs.groupBy("school_id", "levels", "run").agg(
        F.min("edition").alias("from_edition"), F.max("edition").alias("to_edition")
    ).select("school_id", "from_edition", "to_edition", "levels")
