import random

import pytest
from pyspark.sql import functions as F

from regiolens.operators.ordered import (
    bucketed_row_number,
    global_row_number,
    sectioned_scan,
    top_with_ties,
    surrogate_keys,
)


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(f"s{rnd.randint(0, 4)}", rnd.randint(0, 10_000)) for _ in range(3000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "source string, row_no long").repartition(13)
    got = {(r.source, r.row_no): r.row_id for r in global_row_number(df, ["source", "row_no"], start=0).collect()}
    want = {k: i for i, k in enumerate(sorted(rows))}
    assert got == want


def _brute_carry(rows):
    out = {}
    state = {}
    for src, pos, is_hdr, name in sorted(rows, key=lambda r: (r[0], r[1])):
        if is_hdr:
            state[src] = (f"H{pos}", name)
        out[(src, pos)] = state.get(src, (None, None))
    return out


def test_headers_carry_across_buckets(spark):
    rnd = random.Random(3)
    rows = []
    for src in ("a", "b", "c"):
        for pos in rnd.sample(range(500), 200):
            hdr = rnd.random() < 0.05
            rows.append((src, pos, hdr, None if rnd.random() < 0.2 else f"n{pos}"))
    df = spark.createDataFrame(rows, "source string, pos long, hdr boolean, name string").repartition(7)
    got = sectioned_scan(
        df,
        F.col("hdr"),
        {"area": F.concat(F.lit("H"), F.col("pos").cast("string")), "area_name": F.col("name")},
        F.lit(False),
        partition="source",
        order="pos",
        bucket_size=16,
    ).collect()
    got = {(r.source, r.pos): (r.area, r.area_name) for r in got}
    assert got == _brute_carry(rows)


def test_top_with_ties_keeps_all_maxima(spark):
    df = spark.createDataFrame([(1, "g", 2), (1, "y", 2), (1, "h", 1), (2, "g", 5)], "k int, p string, n int")
    got = sorted((r.k, r.p) for r in top_with_ties(df, ["k"], "n").collect())
    assert got == [(1, "g"), (1, "y"), (2, "g")]


def test_sectioned_scan_cuts_at_the_first_marker(spark):
    rows = [("a", 0, "x"), ("a", 1, "RESUMEN"), ("a", 2, "y"), ("a", 3, "RESUMEN"), ("b", 0, "x"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "source string, pos long, edad string")
    marked = F.coalesce(F.col("edad") == "RESUMEN", F.lit(False))
    got = sectioned_scan(df, F.col("edad") == "x", {"name": F.col("edad")}, marked, "source", "pos", bucket_size=2)
    assert sorted((r.source, r.pos, r.name) for r in got.collect()) == [("a", 0, "x"), ("b", 0, "x"), ("b", 1, "x")]


def test_bucketed_row_number_matches_sort(spark):
    rnd = random.Random(5)
    rows = list({(f"s{rnd.randint(0, 3)}", rnd.randint(0, 5000)) for _ in range(2000)})
    df = spark.createDataFrame(rows, "source string, row_no long").repartition(9)
    got = {(r.source, r.row_no): r.row_id for r in bucketed_row_number(df, "source", "row_no", bucket_size=64).collect()}
    assert got == {k: i for i, k in enumerate(sorted(rows))}


@pytest.mark.parametrize("partitions", [8, 200])
def test_surrogate_keys_are_gapless_and_ordered_with_more_columns(spark, partitions):
    # Enough rows for sampled range boundaries, and columns besides the sort keys.
    members = spark.range(50_000).select(
        F.concat(F.lit("d"), F.hex(F.xxhash64("id"))).alias("name"), (F.col("id") % 24).alias("province"), F.uuid().alias("area")
    )
    extras = members.limit(5)
    default = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = surrogate_keys(members, extras, ["name", "province"], ["province", "name"], name="id").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    assert [r.id for r in got] == list(range(1, 50_006))
    assert [r.name for r in got[:50_000]] == sorted(r.name for r in got[:50_000])
