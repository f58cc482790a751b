"""Suggested departments for misspelled ones, on made-up names."""

import functools
from types import SimpleNamespace

import pytest

from regiolens.plans import planning
from regiolens.plans.planning import alias_suggestions


@pytest.fixture()
def suggest(spark, monkeypatch):
    def run(misspelled, known):
        unmatched = spark.createDataFrame(misspelled, "register string, province string, department string, rows long")
        monkeypatch.setattr(planning, "unmatched_place_names", lambda model: unmatched)
        model = SimpleNamespace(
            departments_keyed=spark.createDataFrame([(6, d) for d in known], "province_id long, department_key string"),
            provinces=spark.createDataFrame([(6, "C\u00f3rdoba")], "province_id long, province string"),
        )
        return sorted(((r.department, r.suggested_department, r.distance) for r in alias_suggestions(model).collect()), key=repr)

    return run


def test_nearest_departments_only(suggest):
    misspelled = [("schools", "CORDOBA", d, 1) for d in ("mitre", "mitra", "mtr", "xxtre", "roca", "", None)] + [("schools", None, "mitre", 2)]
    assert suggest(misspelled, ["mitre", "mitro", "rocas", "rocha"]) == sorted([
        ("mitre", "mitre", 0), ("mitra", "mitre", 1), ("mitra", "mitro", 1), ("mtr", "mitre", 2), ("mtr", "mitro", 2), ("xxtre", "mitre", 2),
        ("roca", "rocas", 1), ("roca", "rocha", 1), ("", None, None), (None, None, None), ("mitre", None, None),
    ], key=repr)


def test_names_are_cut_in_as_many_tasks_as_they_need(suggest, monkeypatch):
    tasks = []

    def spread(table):
        tasks.append(dealt := functools.partial(planning_spread, task_rows=10)(table))
        return dealt

    planning_spread = planning.spread
    monkeypatch.setattr(planning, "spread", spread)
    suggest([("schools", "Cordoba", f"pueblo {n:03}x", 1) for n in range(40)], [f"villa {n:03}" for n in range(60)])
    assert [t.rdd.getNumPartitions() for t in tasks] == [4, 6, 4, 6]
