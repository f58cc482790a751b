"""Nearest neighbours on the globe, through a grid that is searched in widening rings.

Points are unit vectors, and cells are cubes in that space, so nothing special happens at the
poles or the date line.  A point looks into its own cell and those around it; a neighbour found no further
than the width of a cell is the nearest one.  Only points that find none so near go on with wider cells.  The
first width comes from the data: no cell holds more than ``CELL_PLACES`` places, so dense towns make no hot cells.

The places of such a cell stay together in one row.  A point is compared with them inside that row and keeps the nearest, so the
pairs of points never become rows to sort or send.  Points that go on to wider cells lie far from each other, hence few of them meet a town.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.operators.relational import spread
from regiolens.session import materialize

EARTH_KM = 6371.0
CELL_PLACES = 32
# Cell widths as powers of 1/2, in earth radii: from half the globe to about 6 m.
WIDTHS = range(21)
# Each ring is so many times as wide as the one before.
WIDER = 4
AXES = ("x", "y", "z")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _vector() -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(width: float | Column) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"c{axis}") for axis in AXES]


def _around(points: DataFrame, width: float | Column) -> DataFrame:
    """Each point once for its own cell and each one around it, but for cells that lie wholly inside or outside the globe."""
    for axis in AXES:
        own = F.floor(F.col(axis) / width)
        points = points.select("*", F.explode(F.sequence(own - 1, own + 1)).alias(f"c{axis}"))
    ends = [(F.col(f"c{axis}") * width, (F.col(f"c{axis}") + 1) * width) for axis in AXES]
    least = sum((F.pow(F.greatest(low, -high, F.lit(0.0)), 2) for low, high in ends), F.lit(0.0))
    most = sum((F.pow(F.greatest(-low, high), 2) for low, high in ends), F.lit(0.0))
    return points.filter((least <= 1 + 1e-9) & (most >= 1 - 1e-9))


def _first_width(places: DataFrame) -> float:
    """The widest cells of which none holds too many places."""
    sized = spread(places).select(*AXES, F.explode(F.array(*[F.lit(2.0**-n) for n in WIDTHS])).alias("width"))
    cells = sized.groupBy("width", *_cell(F.col("width"))).count()
    full = cells.filter(F.col("count") > CELL_PLACES).agg(F.min("width")).first()[0]
    return 1.0 if full is None else max(full / 2, 2.0 ** -WIDTHS[-1])


def _reach_km(width: float) -> float:
    """How far the cells around a point reach at least; everything lies there once they are as wide as the globe."""
    return 2 * EARTH_KM * math.asin(width / 2) * (1 - 1e-9) if width < 2 else math.inf


def _nearest_around(asking: DataFrame, cells: DataFrame, same: Sequence[str], own: Sequence[str], answer: Sequence[str], width: float, times: float) -> DataFrame:
    """``own, best`` of the points that have a place in the cells of ``width`` around them: the distance ``km`` and the ``answer`` of the nearest.

    ``cells`` has the places of each cell ``times`` narrower in one row; ``same`` are further columns that have to be equal.
    """
    corner = [f"c{axis}" for axis in AXES]
    there = cells.select(*same, *[F.floor(F.col(c) / times).alias(c) for c in corner], "places")

    def measured(place: Column) -> Column:
        km = distance_km(F.col("lat"), F.col("lon"), place["lat"], place["lon"])
        return F.struct(km.alias("km"), *[place[c].alias(c) for c in answer])

    points = _around(spread(asking), width).select(*dict.fromkeys([*same, *own, "lat", "lon"]), *corner)
    # Where the points are among the places, none is its own neighbour.
    others = F.filter("places", lambda place: place["other"] != F.col("first")) if own == ["first"] else F.col("places")
    met = points.join(there, [*same, *corner]).select(*own, F.array_min(F.transform(others, measured)).alias("best"))
    return met.filter("best IS NOT NULL").groupBy(*own).agg(F.min("best").alias("best"))


def _in_cells(places: DataFrame, same: Sequence[str], answer: Sequence[str], width: float) -> DataFrame:
    """The places of each cell in one row."""
    return places.groupBy(*same, *_cell(width)).agg(F.collect_list(F.struct("lat", "lon", *answer)).alias("places"))


def nearest_other(points: DataFrame, id_col: str, latitude: str, longitude: str) -> DataFrame:
    """``id_col, nearest_id, distance_km``: the nearest other point of each one, the smallest id on ties.

    Ids are distinct; latitudes and longitudes are degrees, not null.  A single point has nulls.
    """
    at = points.select(F.col(id_col).alias("id"), F.col(latitude).alias("lat"), F.col(longitude).alias("lon"))
    # Points at one place are 0 km apart, so two of them are all that the place needs to know.
    number = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    two = at.withColumn("number", number).filter("number <= 2").groupBy("lat", "lon").agg(F.min("id").alias("first"), F.max("id").alias("second"))
    places = materialize(two.select("*", *_vector()), "places")
    width = narrow = _first_width(places)
    cells = materialize(_in_cells(places.withColumn("other", F.col("first")), [], ["other"], narrow), "cells")
    waiting, found = places.filter("first = second").select("first", "lat", "lon", *AXES), None
    while True:
        best = _nearest_around(waiting, cells, [], ["first"], ["other"], width, width / narrow)
        reach = _reach_km(width)
        ring = materialize(waiting.join(best, "first", "left").withColumn("sure", F.coalesce(F.col("best.km") <= reach, F.lit(width >= 2))), "ring")
        sure = ring.filter("sure").select("first", "best")
        found = sure if found is None else found.unionByName(sure)
        waiting = ring.filter("NOT sure").select("first", "lat", "lon", *AXES)
        if width >= 2 or waiting.isEmpty():
            break
        width = min(width * WIDER, 2.0)
    known = places.join(found, "first", "left").select("lat", "lon", "first", "second", "best")
    twin = F.when(F.col("first") < F.col("second"), F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")))
    return at.join(known, ["lat", "lon"]).select(
        F.col("id").alias(id_col), F.coalesce(twin, "best.other").alias("nearest_id"),
        F.when(twin.isNotNull(), F.lit(0.0)).otherwise(F.col("best.km")).alias("distance_km"),
    )


def nearest_target(asking: DataFrame, targets: DataFrame, kind: str, answer: Sequence[str]) -> DataFrame:
    """Each distinct ``kind, lat, lon`` of ``asking`` with ``best``: the distance ``km`` and the ``answer`` of the nearest target.

    Only targets of the same ``kind`` count; ties go to the smallest ``answer``.  Where there is none, ``best`` is null.
    Latitudes and longitudes are degrees, not null.
    """
    place = [kind, "lat", "lon"]
    known = targets.groupBy(*place).agg(F.min(F.struct(*answer)).alias("answer"))
    known = materialize(known.select(*place, "answer.*", *_vector()), "targets")
    waiting = materialize(asking.select(*place).distinct().select("*", *_vector()), "askers")
    width = narrow = _first_width(known)
    cells, found = materialize(_in_cells(known, [kind], answer, narrow), "cells"), None
    while True:
        best = _nearest_around(waiting, cells, [kind], place, answer, width, width / narrow)
        sure = F.coalesce(F.col("best.km") <= _reach_km(width), F.lit(False)) | F.lit(width >= 2)
        ring = materialize(waiting.join(best, place, "left").withColumn("sure", sure), "ring")
        done = ring.filter("sure").select(*place, "best")
        found = done if found is None else found.unionByName(done)
        waiting = ring.filter("NOT sure").select(*place, *AXES)
        if width >= 2 or waiting.isEmpty():
            return found
        width = min(width * WIDER, 2.0)


def closer_than(points: DataFrame, targets: DataFrame, radius: str) -> DataFrame:
    """Pairs of ``points`` and ``targets`` less than the point's ``radius`` (km) apart, with their distance ``km``.

    Both have ``lat`` and ``lon`` and no other column in common.  Each point looks into cells about as wide as its radius.
    """
    # The chord of the radius; a little more, as cells are compared in another way than distances.
    chord = 2 * F.sin(F.least(F.col(radius) / (2 * EARTH_KM), F.lit(math.pi / 2))) * (1 + 1e-9) + 1e-9
    size = F.greatest(F.lit(-1), F.least(F.floor(-F.log2(chord)), F.lit(WIDTHS[-1]))).cast("int")
    width = F.pow(F.lit(2.0), -F.col("size"))
    asking = _around(points.select("*", *_vector(), size.alias("size")), width).drop(*AXES)
    sizes = F.explode(F.sequence(F.lit(-1), F.lit(WIDTHS[-1]))).alias("size")
    there = targets.select("*", *_vector(), sizes).select("*", *_cell(width)).drop(*AXES)
    there = there.withColumnsRenamed({"lat": "lat2", "lon": "lon2"})
    km = distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    near = asking.join(there, ["size", *[f"c{axis}" for axis in AXES]]).withColumn("km", km).filter(F.col("km") < F.col(radius))
    return near.drop("size", "lat2", "lon2", *[f"c{axis}" for axis in AXES])
