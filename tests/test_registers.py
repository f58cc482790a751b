"""Edge cases of the register cleaning jobs and the model, on small invented tables."""

import pytest

from regiolens import jobs
from regiolens.plans.registers import CENSUS_COLUMNS, census_counts, merge_city


def census_frame(spark, rows):
    return spark.createDataFrame(
        [("f.xlsx", i, *r) for i, r in enumerate(rows)],
        "source string, row_no long, " + ", ".join(f"{c} string" for c in CENSUS_COLUMNS),
    )


def test_flatten_census_example(spark):
    rows = [
        (None, "AREA # 02007", "Comuna 1", None, None),
        (None, "Edad", "Casos", "%", "Acumulado %"),
        (None, "3", "10", "100", "100"),
        (None, "Total", "10", "100", None),
        (None, None, None, None, None),
        (None, "AREA # 02014", "Comuna 2", None, None),
        (None, "3", "5", "100", "100"),
        (None, "AREA # 06001", "Peñón", None, None),
        (None, "6", "7", "100", "100"),
        (None, "RESUMEN", None, None, None),
        (None, "3", "15", "68", "68"),
    ]
    got = sorted(tuple(r) for r in merge_city(census_counts(census_frame(spark, rows))).collect())
    assert got == [("AREA # 02000", "ciudad autonoma de buenos aires", 3, 15), ("AREA # 06001", "penon", 6, 7)]


def test_flatten_census_without_summary_keeps_rows_and_drops_null_pct(spark):
    rows = [
        (None, "AREA # 10049", "O'Higgins", None, None),
        (None, "1", "4", "50.00", "50.00"),
        (None, "2", "4", None, None),
        (None, "Total", "8", "100", None),
    ]
    got = [tuple(r) for r in merge_city(census_counts(census_frame(spark, rows))).collect()]
    assert got == [("AREA # 10049", "o'higgins", 1, 4)]


def test_departments_ids_and_titles(spark, tiny_folder):
    got = sorted(tuple(r) for r in jobs.build_departments(spark, tiny_folder).collect())
    assert got == [(1, "Capital", 10), (2, "San Jose", 6), (3, "San Jose", 10), (4, "Pigue", 6)]


def test_centres_resolve_by_name_and_province(spark, tiny_folder):
    got = {r.centre_id: r.department_id for r in jobs.build_centres(spark, tiny_folder).collect()}
    assert got == {0: 2, 1: 2, 2: 2, 3: 2, 4: 3, 5: None}


def test_large_centres_threshold_is_strict(spark, tiny_folder):
    got = {(r.province, r.department): r.large_centres for r in jobs.large_centres(spark, tiny_folder).collect()}
    assert got[("Buenos Aires", "San Jose")] == 2
    assert got[("Catamarca", "San Jose")] == 0
    assert got[("Buenos Aires", "Pigue")] == 0


def test_levels_count_pairs_and_drop_unpopulated(spark, tiny_folder):
    rows = {r.department: r for r in jobs.levels_vs_population(spark, tiny_folder).collect()}
    assert set(rows) == {"San Jose", "Capital"}
    ba = [r for r in jobs.levels_vs_population(spark, tiny_folder).collect() if r.province == "Buenos Aires"][0]
    assert (ba.kindergartens, ba.primaries, ba.secondaries) == (2, 1, 1)
    assert (ba.kindergarten_pop, ba.primary_pop, ba.secondary_pop) == (10, 20, 0)


def test_profile_zero_for_missing(spark, tiny_folder):
    got = {(r.province, r.department): (r.schools, r.centres, r.population)
           for r in jobs.department_profile(spark, tiny_folder).collect()}
    assert got[("Buenos Aires", "Pigue")] == (0, 0, 0)
    assert got[("Buenos Aires", "San Jose")] == (2, 4, 30)
    assert got[("Catamarca", "Capital")] == (1, 0, 0)


def test_top_provider_keeps_ties(spark, tiny_folder):
    got = sorted(tuple(r) for r in jobs.top_email_provider(spark, tiny_folder).collect())
    assert got == [("Buenos Aires", "San Jose", "one"), ("Buenos Aires", "San Jose", "two"), ("Catamarca", "San Jose", "one")]
    summary = jobs.provider_summary(spark, tiny_folder).collect()[0]
    assert (summary.provider, summary.rows, summary.share_text) == ("one", 2, "66.67%")


def test_contacts_keep_centres_without_address(spark, tiny_folder):
    got = sorted((r.centre_id, r.email) for r in jobs.build_contacts(spark, tiny_folder).collect())
    assert got == [(0, "a@one.example"), (0, "b@one.example"), (1, "c@Two.example.org"), (2, None), (3, None),
                   (4, "e@one.example"), (5, "f@one.example")]


def test_per_capita_null_without_population(spark, tiny_folder):
    rows = {(r.province, r.department): r for r in jobs.per_capita_rates(spark, tiny_folder).collect()}
    assert rows[("Catamarca", "Capital")].schools_per_1000 is None
    assert rows[("Buenos Aires", "San Jose")].centres_per_1000 == pytest.approx(1000 * 4 / 30)
    assert rows[("Buenos Aires", "San Jose")].segment == "buenos_aires"


def test_unmatched_names_are_reported(spark, tiny_folder):
    got = sorted(tuple(r) for r in jobs.unmatched_place_names(spark, tiny_folder).collect())
    assert got == [("centres", "Catamarca", "nowhere", 1), ("schools", "Catamarca", "nowhere", 1)]


def test_school_levels_and_duplicates(spark, tiny_folder):
    levels = sorted(tuple(r) for r in jobs.build_school_levels(spark, tiny_folder).collect())
    assert levels == [(1, 1), (1, 2), (1, 3), (2, 4), (4, 3), (5, 3)]
    summary = jobs.register_delivery_summary(spark, tiny_folder).collect()[0]
    assert (summary.rows, summary.distinct_rows, summary.ordinary_rows, summary.unmatched_rows) == (6, 6, 5, 1)


def test_clean_schools_same_with_hot_spellings_split(spark, sf001):
    from regiolens.plans.registers import clean_schools
    from regiolens.sources.tables import read_table

    rows = read_table(spark, sf001, "school_rows")
    aliases = read_table(spark, sf001, "place_aliases")
    split = clean_schools(rows, aliases, hot_rows=200)
    whole = clean_schools(rows, aliases)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
