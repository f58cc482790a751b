"""A later delivery added to a model: ids stay, everything else equals a model built from all rows at once."""

import pytest

from regiolens import jobs
from regiolens.plans.delivery import DeliveredModel, add_delivery
from regiolens.plans.model import MODEL_TABLES, RegionalModel, model_from_folder
from regiolens.sources.tables import Registers, RemoteRegisters


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_small_delivery(spark, tiny_folder):
    got = rows(jobs.model_delivery_update(spark, tiny_folder))
    assert got == [
        (1, "Capital", 10, False, 1, 0, 0), (2, "San Jose", 6, False, 2, 4, 30), (3, "San Jose", 10, False, 0, 1, 30),
        (4, "Pigue", 6, False, 0, 0, 0), (5, "Lejos", 10, True, 0, 0, 12),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ids_stay(spark, data_root, scratch, name):
    folder = f"{data_root}/{name}"
    before, remote = model_from_folder(spark, folder), RemoteRegisters(spark, folder)
    once = DeliveredModel(before, remote)
    whole = RegionalModel(Registers(spark, folder).joined_with(remote))

    # Department ids of both models, through what names a department.
    def ids(model):
        return {(r.area, r.department_key, r.province_id): r.department_id for r in model.departments_keyed.collect()}

    old, new, all_at_once = ids(before), ids(once), ids(whole)
    assert old.items() <= new.items() and new.keys() == all_at_once.keys()
    added = sorted((i, key) for key, i in new.items() if key not in old)
    assert [i for i, _ in added] == list(range(len(old) + 1, len(new) + 1))
    assert [key for _, key in added] == sorted((key for _, key in added), key=lambda k: (k[1], k[2], k[0]))

    centres = {r.centre_id: tuple(r) for r in once.clean_centres.collect()}
    assert {r.centre_id: tuple(r) for r in before.clean_centres.collect()}.items() <= centres.items()
    assert sorted(centres) == list(range(whole.clean_centres.count()))
    assert sorted((c[1:] for c in centres.values()), key=repr) == sorted((tuple(r)[1:] for r in whole.clean_centres.collect()), key=repr)
    people = {new[key]: i for key, i in all_at_once.items()}
    assert {(r.age, people[r.department_id], r.population) for r in once.population.collect()} == set(rows(whole.population))

    first = rows(add_delivery(before, remote, f"{scratch}/once"))
    again = rows(add_delivery(once, remote, f"{scratch}/twice"))
    assert [r[:3] + r[4:] for r in first] == [r[:3] + r[4:] for r in again]
    assert not any(r[3] for r in again) and sum(r[3] for r in first) == len(added) > 0
    for table in MODEL_TABLES:
        assert rows(spark.read.parquet(f"{scratch}/once/{table}")) == rows(spark.read.parquet(f"{scratch}/twice/{table}"))
