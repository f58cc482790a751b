"""Age bands, register history, contact summaries and totals on rows worked out by hand."""

import random

from regiolens import jobs
from regiolens.operators.relational import interval_join
from regiolens.plans.history import register_history
from regiolens.plans.model import model_from_folder
from regiolens.plans.totals import count_contacts, population_in_bands

BA, CAT = "Buenos Aires", "Catamarca"


def test_intervals_equal_all_pairs(spark):
    picks = random.Random(2)
    values = [picks.choice([0, 1, 17, 18, 19, 110, 2**40, -3]) for _ in range(30)] + [None]
    spans = [(low, high) for low in (-5, 0, 3, 18) for high in (None, 0, 5, 18, 18 + 2**35)]
    got = interval_join(
        spark.createDataFrame([(v,) for v in values], "v long"), "v", spark.createDataFrame(spans, "low long, high long"), "low", "high"
    ).collect()
    want = [(v, low, high) for v in values for low, high in spans if v is not None and low <= v and (high is None or v <= high)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_age_bands(spark, tiny_folder):
    bands = spark.createDataFrame([("young", 4, 7), ("all", 0, None), ("seven", 7, 7), ("none", 8, 14)], "band string, from_age int, to_age int")
    got = {tuple(r) for r in population_in_bands(model_from_folder(spark, tiny_folder), bands).collect()}
    places = {(BA, "San Jose"): (30, 30, 20, 0), (CAT, "San Jose"): (0, 30, 0, 0), (CAT, "Capital"): (0, 0, 0, 0)}
    assert got == {(*place, band, n) for place, counts in places.items() for band, n in zip(("young", "all", "seven", "none"), counts, strict=True)}


def test_facility_totals(spark, tiny_folder):
    got = {tuple(r) for r in jobs.facility_totals(spark, tiny_folder).filter("level_id IS NULL OR level_id IN (3, 4)").collect()}
    # Place: schools in all and at levels 3 and 4, centres, people.
    places = {
        ("country", None, None): (3, 2, 1, 5, 60), ("province", BA, None): (2, 1, 1, 4, 30), ("province", CAT, None): (1, 1, 0, 1, 30),
        ("department", BA, "San Jose"): (2, 1, 1, 4, 30), ("department", BA, "Pigue"): (0, 0, 0, 0, 0),
        ("department", CAT, "San Jose"): (0, 0, 0, 1, 30), ("department", CAT, "Capital"): (1, 1, 0, 0, 0),
    }
    assert got == {(*place, level, n, *rest) for place, (*counts, centres, people) in places.items()
                   for level, n, rest in zip((None, 3, 4), counts, [(centres, people)] * 3, strict=True)}


def test_contact_counts(spark, tiny_folder):
    got = {tuple(r) for r in jobs.contact_count_summaries(spark, tiny_folder).collect()}
    # The address of the centre in an unknown department counts nowhere.
    assert got == {(BA, 1, 3), (CAT, 1, 1), (None, 2, 4)}
    none = spark.createDataFrame([], "province string, department_id long, addresses binary")
    assert [tuple(r) for r in count_contacts(none, ["province"]).collect()] == [(None, 0, 0)]


def test_history(spark):
    # School, edition, levels; made-up editions with a gap, a return and repeated rows.
    listed = [(1, 2018, {1}), (1, 2018, {2}), (1, 2020, {1, 2}), (1, 2021, {1}), (1, 2023, {1}), (2, 2020, set()), (2, 2020, set()), (3, 2018, {7}), (3, 2021, {7}), (3, 2023, {7})]
    rows = [(school, edition, *[int(n in levels) for n in range(1, 8)]) for school, edition, levels in listed]
    editions = spark.createDataFrame(rows, "school_id long, edition int, " + ", ".join(f"level_{n} int" for n in range(1, 8)))
    got = sorted(tuple(r) for r in register_history(editions.repartition(4)).collect())
    assert got == [
        (1, 2018, 2020, [1, 2]), (1, 2021, 2023, [1]), (2, 2020, 2020, []), (3, 2018, 2018, [7]), (3, 2021, 2023, [7]),
    ]
