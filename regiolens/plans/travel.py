"""Ways to schools and cultural centres: who has far to go, and where new centres would help most.

A department lies at the points of its census area; the city has those of all its districts.
The distance of two departments is the shortest one between their points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.functions.numeric import to_number
from regiolens.functions.text import slice_code
from regiolens.operators.spatial import closer_than, nearest_target
from regiolens.plans.model import LEVEL_NAMES, RegionalModel
from regiolens.plans.registers import CITY_AREA, CITY_PROVINCE_CODE
from regiolens.session import materialize
from regiolens.sources.tables import inline_table


def department_points(model: RegionalModel, area_positions: DataFrame) -> DataFrame:
    """``department_id, lat, lon`` of every department with a point; cells that are no position in degrees don't count."""
    is_city = F.coalesce(slice_code(F.col("area"), 8, 2) == F.lit(CITY_PROVINCE_CODE), F.lit(False))
    points = area_positions.select(
        F.when(is_city, F.lit(CITY_AREA)).otherwise(F.col("area")).alias("area"),
        to_number("latitude").alias("lat"), to_number("longitude").alias("lon"),
    ).filter("abs(lat) <= 90 AND abs(lon) <= 180")
    placed = model.departments_keyed.select("department_id", "area").join(points, "area")
    return materialize(placed.select("department_id", "lat", "lon").distinct(), "department_points")


def travel_need(model: RegionalModel, area_positions: DataFrame) -> DataFrame:
    """For each department and education level that none of its schools offers, the nearest department with such a school.

    Ties go to the first by province, then department.  The nearest department and its distance are null where
    the department has no point, or no department with the level has one.
    """
    points = department_points(model, area_positions)
    offered = materialize(
        model.schools.filter("department_id IS NOT NULL").join(model.school_levels, "school_id").select("department_id", "level_id").distinct(),
        "offered_levels",
    )
    levels = F.explode(F.sequence(F.lit(1), F.lit(len(LEVEL_NAMES)))).alias("level_id")
    places = model.department_places.select("department_id", "province", "department")
    lacking = materialize(places.select("*", levels).join(offered, ["department_id", "level_id"], "left_anti"), "lacking_levels")
    asking = lacking.select("department_id", "level_id").distinct().join(points, "department_id")
    having = offered.join(points, "department_id").join(places, "department_id")
    nearest = nearest_target(asking, having, "level_id", ["province", "department"])
    # A department with several points goes from the one that is nearest.
    best = asking.join(nearest, ["level_id", "lat", "lon"]).groupBy("department_id", "level_id").agg(F.min("best").alias("best"))
    return lacking.join(best, ["department_id", "level_id"], "left").select(
        "province", "department", "level_id", F.col("best.province").alias("nearest_province"),
        F.col("best.department").alias("nearest_department"), F.col("best.km").alias("distance_km"),
    )


def new_sites(model: RegionalModel, area_positions: DataFrame, sites: int = 10) -> DataFrame:
    """Departments for new cultural centres, each chosen to save people most of the way to the closest centre.

    ``position, province, department, saved_person_km``: one row per new centre, at most ``sites``, fewer when no
    further one saves anything.  People go to the closest department with a centre, their own being 0 km away.
    Departments without a point take no part; ties go to the first by province, then department.

    A site helps only departments that it is closer to than today's centre, so just these pairs are looked at,
    and each new centre leaves fewer of them.
    """
    points = department_points(model, area_positions)
    everywhere = F.lit(0).alias("kind")
    served = model.centres.select("department_id").distinct().join(points, "department_id").select("*", everywhere)
    nearest = nearest_target(points.select("*", everywhere), served, "kind", ["department_id"])
    today = points.join(nearest, ["lat", "lon"]).groupBy("department_id").agg(F.min("best.km").alias("today_km"))
    people = model.population.groupBy("department_id").agg(F.sum("population").alias("people")).filter("people > 0")
    far = points.join(today.filter("today_km > 0"), "department_id").join(people, "department_id")
    named = model.department_places.groupBy("department_id").agg(F.min(F.struct("province", "department")).alias("site"))
    places = points.join(named, "department_id").withColumnRenamed("department_id", "site_id")
    ways = materialize(
        closer_than(far, places, "today_km").groupBy("department_id", "site_id", "site", "people", "today_km").agg(F.min("km").alias("km")),
        "shorter_ways",
    )
    chosen = []
    while len(chosen) < sites:
        # Decimals add up to the same sum in any order, so equal sites are equal.
        saved = F.sum((F.col("people") * (F.col("today_km") - F.col("km"))).cast("decimal(38,6)")).alias("saved")
        best = ways.groupBy("site_id", "site").agg(saved).filter("saved > 0").orderBy(F.desc("saved"), "site", "site_id").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, best.site.province, best.site.department, float(best.saved)))
        shorter = ways.filter(F.col("site_id") == best.site_id).select("department_id", F.col("km").alias("new_km"))
        ways = materialize(
            ways.join(shorter, "department_id", "left").withColumn("today_km", F.least("today_km", "new_km")).drop("new_km").filter("km < today_km"),
            "shorter_ways",
        )
    return inline_table(model.spark, chosen, "position int, province string, department string, saved_person_km double")
