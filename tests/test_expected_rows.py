"""Every job with a fixed result against rows worked out by hand from the small invented registers."""

from types import SimpleNamespace

import pytest

from regiolens import jobs
from regiolens.plans import audits as A
from regiolens.plans.planning import register_changes

BA, CAT = "Buenos Aires", "Catamarca"

# In the order in which the job returns them.
SORTED = {
    "department_profile": [(BA, "San Jose", 2, 4, 30), (CAT, "Capital", 1, 0, 0), (CAT, "San Jose", 0, 1, 30), (BA, "Pigue", 0, 0, 0)],
    "levels_vs_population": [
        (BA, "San Jose", 2, 10, 1, 20, 1, 0), (CAT, "Capital", 0, 0, 1, 0, 0, 0), (CAT, "San Jose", 0, 0, 0, 0, 0, 30)],
    "large_centres": [(BA, "San Jose", 2), (BA, "Pigue", 0), (CAT, "Capital", 0), (CAT, "San Jose", 0)],
    "top_email_provider": [(BA, "San Jose", "one"), (BA, "San Jose", "two"), (CAT, "San Jose", "one")],
    "centres_by_province": [(BA, 4), (CAT, 1)],
    "schools_distribution": [(CAT, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 1), (BA, 1, 2.0, 2.0, 2.0, 2.0, 2.0, 0, 2)],
}

UNSORTED = {
    "clean_centres": [
        (0, 6, BA, "san jose", "A", "a@one.example; b@one.example", 100), (1, 6, BA, "san jose", "B", "c@Two.example.org", 101),
        (2, 6, BA, "san jose", "C", "s/d", 200), (3, 6, BA, "san jose", "D", None, None),
        (4, 10, CAT, "san jose", "E", "e@one.example", 50), (5, 10, CAT, "nowhere", "F", "f@one.example", 150)],
    "clean_schools": [
        ("escuelas.xlsx", 0, 1, "Escuela 1", BA, "san jose", 1, 1, 1, 0, 0, 0, 0),
        ("escuelas.xlsx", 1, 1, "Escuela 1", BA, "san jose", 1, 1, 1, 0, 0, 0, 0),
        ("escuelas.xlsx", 2, 2, "Escuela 2", BA, "san jose", 0, 0, 0, 1, 0, 0, 0),
        ("escuelas.xlsx", 4, 4, "Escuela 4", CAT, "nowhere", 0, 0, 1, 0, 0, 0, 0),
        ("escuelas.xlsx", 5, 5, "Escuela 5", CAT, "capital", 0, 0, 1, 0, 0, 0, 0)],
    "build_provinces": [(6, BA), (10, CAT)],
    "build_schools": [(1, "Escuela 1", 2), (2, "Escuela 2", 2), (4, "Escuela 4", None), (5, "Escuela 5", 1)],
    "build_population": [(4, 2, 10), (7, 2, 20), (15, 3, 30), (30, 1, 0)],
    "census_total_check": [
        ("AREA # 06700", "san jose", 30, None, None), ("AREA # 10700", "san jose", 30, None, None),
        ("AREA # 10001", "capital", 0, None, None)],
    "top_provider_by_province": [(BA, "one", 1), (BA, "two", 1), (CAT, "one", 1)],
    "centre_capacity_by_province": [(BA, 4, 3, 401, 101.0), (CAT, 1, 1, 50, 50.0)],
    "province_profile": [
        (BA, 2, 2, 4, 30, 2000 / 30, 4000 / 30), (CAT, 2, 1, 1, 30, 1000 / 30, 1000 / 30)],
    "province_age_population": [(BA, 4, 10), (BA, 7, 20), (CAT, 15, 30), (CAT, 30, 0)],
    "province_level_coverage": [
        (BA, 2, 10, 1, 20, 1, 0, 200.0, 50.0, None), (CAT, 0, 0, 1, 0, 0, 30, None, None, 0.0)],
    "schools_per_level_by_province": [
        (BA, 1, "Nivel inicial - Jardín Maternal", 1), (BA, 2, "Nivel inicial - Jardín de Infantes", 1),
        (BA, 3, "Primario", 1), (BA, 4, "Secundario", 1), (CAT, 3, "Primario", 1)],
    "centres_without_contact": [(BA, "San Jose", 4, 2), (CAT, "San Jose", 1, 0)],
    "contacts_by_provider": [("one", 3, 4), ("two", 1, 1)],
    "level_scatter": [
        (BA, "San Jose", "Jardines", 10, 2), (BA, "San Jose", "Primarias", 20, 1), (BA, "San Jose", "Secundarios", 0, 1),
        (CAT, "San Jose", "Jardines", 0, 0), (CAT, "San Jose", "Primarias", 0, 0), (CAT, "San Jose", "Secundarios", 30, 0),
        (CAT, "Capital", "Jardines", 0, 0), (CAT, "Capital", "Primarias", 0, 1), (CAT, "Capital", "Secundarios", 0, 0)],
    "population_pyramid": [
        (BA, 0, "0-4", 10, 10 / 30), (BA, 5, "5-9", 20, 20 / 30), (CAT, 15, "15-19", 30, 1.0), (CAT, 30, "30-34", 0, 0.0)],
    "school_sector_mix": [(BA, None, None, 2, 1.0), (CAT, None, None, 2, 1.0)],
    "centre_register_freshness": [(BA, None, 4, 1.0, 0), (CAT, None, 2, 1.0, 0)],
    "school_level_overlap": [(BA, 3, 1), (BA, 1, 1), (CAT, 1, 1)],
    "level_missing_share": [(32, 42, 32 / 42, "76.19%")],
    "population_density": [(BA, "San Jose", 30, 15.0, 2.0), (CAT, "Capital", 0, None, None), (CAT, "San Jose", 30, None, None)],
    "contact_directory": [
        ("a@one.example", 1, 1, 1), ("b@one.example", 1, 0, 1), ("c@two.example.org", 1, 0, 1),
        ("e@one.example", 1, 0, 1), ("f@one.example", 1, 0, 0)],
    "centre_coverage_gaps": [
        ("Jardines", CAT, "Lejos", 5, 1), ("Primarias", CAT, "Lejos", 7, 1), ("Secundarios", CAT, "Lejos", 0, 1)],
    "place_alias_suggestions": [
        ("centres", CAT, "nowhere", 1, None, None, None), ("schools", CAT, "nowhere", 1, None, None, None)],
}


@pytest.mark.parametrize("name", SORTED)
def test_sorted_report(spark, tiny_folder, name):
    assert [tuple(r) for r in getattr(jobs, name)(spark, tiny_folder).collect()] == SORTED[name]


@pytest.mark.parametrize("name", UNSORTED)
def test_rows(spark, tiny_folder, name):
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, tiny_folder).collect()), key=repr)
    assert got == sorted(UNSORTED[name], key=repr)


def test_demand_outlook_looks_at_younger_ages(spark, tiny_folder):
    rows = jobs.school_demand_outlook(spark, tiny_folder).filter("province = 'Buenos Aires'").collect()
    got = {(r.level_group, r.years_ahead): (r.children, r.offerings, r.children_per_offering) for r in rows}
    assert [got["Jardines", n] for n in range(4)] == [(10, 2, 5.0), (10, 2, 5.0), (0, 2, 0.0), (0, 2, 0.0)]
    assert [got["Primarias", n][0] for n in range(4)] == [20, 20, 30, 30]


def test_entities_listed_twice(spark):
    centres = spark.createDataFrame(
        [(0, "A", 6, None), (3, "A", 6, None), (4, "A", 6, "x"), (5, "B", 6, "x")],
        "centre_id long, name string, province_id long, department string")
    assert [tuple(r) for r in A.centre_duplicates(SimpleNamespace(clean_centres=centres)).collect()] == [("A", 6, None, 2, 0)]
    schools = spark.createDataFrame([(1, "A", 2), (1, "A ", 2), (2, "B", 2)], "school_id long, name string, department_id long")
    assert [tuple(r) for r in A.duplicate_school_ids(SimpleNamespace(schools=schools)).collect()] == [(1, 2)]


def test_register_changes(spark):
    def edition(*schools):
        flags = [(s, *[int(n in levels) for n in range(1, 8)]) for s, levels in schools]
        return spark.createDataFrame(flags, "school_id long, " + ", ".join(f"level_{n} int" for n in range(1, 8)))

    before = edition((1, {1}), (1, {2}), (2, {3}), (3, set()), (4, {5}))
    after = edition((1, {2, 1}), (2, {3, 4}), (3, set()), (5, set()))
    got = sorted(tuple(r) for r in register_changes(before, after).collect())
    assert got == [(2, "changed", [3], [3, 4]), (4, "closed", [5], None), (5, "opened", None, [])]
    swapped = sorted(tuple(r) for r in register_changes(after, before).collect())
    assert swapped == [(2, "changed", [3, 4], [3]), (4, "opened", None, [5]), (5, "closed", [], None)]
