"""Ways to schools and centres against a comparison of all departments, on whole tables."""

import itertools
import math
import random

import pytest

from regiolens import jobs
from regiolens.operators.spatial import closer_than, nearest_target
from regiolens.plans.model import RegionalModel
from regiolens.sources.tables import Registers, RemoteRegisters


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def number(cell, most):
    try:
        value = float(cell)
    except (TypeError, ValueError):
        return None
    return value if abs(value) <= most else None


class Plain:
    """The model's rows in plain Python, with the distance of any two departments."""

    def __init__(self, spark, folder):
        model = RegionalModel(Registers(spark, folder).joined_with(RemoteRegisters(spark, folder)))
        self.places = [(r.department_id, r.province, r.department) for r in model.department_places.collect()]
        areas = {}
        for r in spark.read.parquet(f"{folder}/area_positions.parquet").collect():
            point = number(r.latitude, 90), number(r.longitude, 180)
            if None not in point:
                areas.setdefault("AREA # 02000" if r.area[7:9] == "02" else r.area, []).append(point)
        self.points = {r.department_id: areas[r.area] for r in model.departments_keyed.collect() if r.area in areas}
        self.levels = {tuple(r) for r in model.schools.join(model.school_levels, "school_id").select("department_id", "level_id").collect()}
        self.centres = {r.department_id for r in model.centres.collect()}
        self.people = dict(model.population.groupBy("department_id").sum("population").collect())

    def km(self, a, b):
        return min(km(p, q) for p in self.points[a] for q in self.points[b])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Plain(spark, folder)


def test_school_travel_need(spark, case):
    folder, plain = case
    want = {}
    for (i, province, department), level in itertools.product(plain.places, range(1, 8)):
        if (i, level) in plain.levels:
            continue
        ways = [(plain.km(i, j), p, d) for j, p, d in plain.places if (j, level) in plain.levels and {i, j} <= plain.points.keys()]
        want[province, department, level] = min(ways, default=(None, None, None))
    got = {tuple(r)[:3]: (r.distance_km, r.nearest_province, r.nearest_department) for r in jobs.school_travel_need(spark, folder).collect()}
    assert len(got) > 10 and got.keys() == want.keys()
    for key, (distance, *place) in got.items():
        assert place == list(want[key][1:])
        assert distance == pytest.approx(want[key][0], abs=1e-6)


def test_new_centre_sites(spark, case):
    folder, plain = case
    having, want = plain.centres & plain.points.keys(), []
    now = {i: min(plain.km(i, j) for j in having) for i in plain.points}
    for position in range(1, 11):
        saved = {
            (p, d, j): sum(plain.people.get(i, 0) * max(0, now[i] - plain.km(i, j)) for i in plain.points)
            for j, p, d in plain.places if j in plain.points
        }
        place = min(saved, key=lambda s: (-round(saved[s], 3), s))
        if saved[place] <= 0:
            break
        want.append((position, *place[:2], pytest.approx(saved[place])))
        now = {i: min(now[i], plain.km(i, place[2])) for i in now}
    assert [tuple(r) for r in jobs.new_centre_sites(spark, folder).collect()] == want
    assert want


def test_no_schools_or_centres_in_reach(spark, tiny_folder):
    """No area of these registers has a point."""
    spark.createDataFrame([("AREA # 06700", "s/d", None)], "area string, latitude string, longitude string").write.mode(
        "overwrite").parquet(f"{tiny_folder}/area_positions.parquet")
    rows = jobs.school_travel_need(spark, tiny_folder).collect()
    assert {r.level_id for r in rows if r.department == "San Jose" and r.province == "Buenos Aires"} == {5, 6, 7}
    assert {(r.nearest_province, r.nearest_department, r.distance_km) for r in rows} == {(None, None, None)}
    assert jobs.new_centre_sites(spark, tiny_folder).collect() == []


def test_targets_equal_all_pairs(spark):
    picks = random.Random(5)

    def scattered(count):
        town = [(picks.gauss(-31, 0.05), picks.gauss(-64, 0.05)) for _ in range(count)]
        return town + [(picks.uniform(-90, 90), picks.uniform(-180, 180)) for _ in range(count // 4)] + [(90.0, 0.0), (5.0, 180.0), (5.0, -180.0)]

    asking = [(n % 3, *p) for n, p in enumerate(scattered(80))]
    targets = [(n % 2, *p, n) for n, p in enumerate(scattered(600) + [(-31.0, -64.0)] * 300)]
    have = spark.createDataFrame(targets, "kind int, lat double, lon double, n int")
    found = nearest_target(spark.createDataFrame(asking, "kind int, lat double, lon double"), have, "kind", ["n"]).collect()
    assert {(r.kind, r.lat, r.lon) for r in found} == set(asking)
    for r in found:
        least = min((km((r.lat, r.lon), t[1:3]) for t in targets if t[0] == r.kind), default=None)
        assert (r.best and r.best.km) == pytest.approx(least, abs=1e-6)

    radii = [0.0, 1e-7, 0.5, 5.0, 300.0, 9000.0, 20016.0]
    circles = [(n, lat, lon, radii[n % 7]) for n, (_, lat, lon) in enumerate(asking)]
    near = closer_than(spark.createDataFrame(circles, "id int, lat double, lon double, radius double"), have, "radius").collect()
    assert sorted((r.id, r.n) for r in near) == sorted((c[0], t[3]) for c in circles for t in targets if km(c[1:3], t[1:3]) < c[3])
