"""Nearest points against a comparison of all pairs."""

import math
import random

from pyspark.sql import functions as F

from regiolens.operators.spatial import CELL_PLACES, EARTH_KM, _first_width, _in_cells, _nearest_around, _vector, nearest_other


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(1, half)))


def check(spark, points):
    frame = spark.createDataFrame([(n, *p) for n, p in points.items()], "id long, latitude double, longitude double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_other(frame.repartition(3), "id", "latitude", "longitude").collect()}
    assert got.keys() == points.keys()
    for n, (nearest, distance) in got.items():
        distances = {m: km(points[n], p) for m, p in points.items() if m != n}
        least = min(distances.values(), default=None)
        if least is None:
            assert (nearest, distance) == (None, None)
            continue
        assert math.isclose(distance, least, abs_tol=1e-6)
        assert math.isclose(distances[nearest], least, abs_tol=1e-6)
        if least == 0:
            assert nearest == min(m for m, d in distances.items() if d == 0)


def test_nearest_equals_all_pairs(spark):
    picks = random.Random(3)
    # A dense town, places all over the globe, the poles, both sides of the date line, and hundreds of points at one place.
    points = [(-34.6 + picks.gauss(0, 0.01), -58.4 + picks.gauss(0, 0.01)) for _ in range(700)]
    points += [(picks.uniform(-90, 90), picks.uniform(-180, 180)) for _ in range(60)]
    points += [(90.0, 10.0), (89.9, -170.0), (-90.0, 5.0), (12.0, 179.999), (12.0, -179.999)] + [(-31.5, -64.2)] * 400
    check(spark, dict(enumerate(picks.sample(points, len(points)))))


def test_few_points(spark):
    check(spark, {})
    check(spark, {7: (-34.6, -58.4)})
    check(spark, {7: (-34.6, -58.4), 9: (34.6, 121.6)})
    # Both neighbours are as near: the smaller id counts.
    frame = spark.createDataFrame([(5, 0.0, 10.0), (4, 0.0, 11.0), (3, 0.0, 9.0)], "id long, latitude double, longitude double")
    assert {r.id: r.nearest_id for r in nearest_other(frame, "id", "latitude", "longitude").collect()} == {5: 3, 4: 5, 3: 5}


def test_pairs_of_points_never_become_rows(spark):
    picks = random.Random(5)
    rows = [(n, n, -34.6 + picks.gauss(0, 0.01), -58.4 + picks.gauss(0, 0.01)) for n in range(2000)]
    places = spark.createDataFrame(rows, "first long, other long, lat double, lon double").select("*", *_vector())
    width = _first_width(places)
    cells = _in_cells(places, [], ["other"], width)
    assert cells.agg(F.max(F.size("places"))).first()[0] <= CELL_PLACES
    best = _nearest_around(places, cells, [], ["first"], ["other"], width, 1)
    assert best.count() > 1900
    # The join gives a row for a point and a cell, and the nearest place is found inside that row.
    assert "array_min" in best._jdf.queryExecution().optimizedPlan().toString()
