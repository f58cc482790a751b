"""Operators on small rows built here, including nulls, repeats and duplicate keys."""

from pyspark.sql import functions as F
from regiolens.operators import cleaning as C
from regiolens.operators import ordered as O
from regiolens.operators import relational as J
from regiolens.sources.tables import inline_table, range_dimension


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_sentinels_and_blanks(spark):
    df = spark.createDataFrame([("0", "-", "a"), ("", " ", "  "), (None, "x", None)], "a string, b string, c string")
    assert rows(C.replace_sentinels(df, ["0", "-"], ["a", "b"])) == sorted(
        [(None, None, "a"), ("", " ", "  "), (None, "x", None)], key=repr)
    assert rows(C.blank_to_null(df, ["a", "b", "c"])) == sorted(
        [("0", "-", "a"), (None, None, "  "), (None, "x", None)], key=repr)


def test_recode_and_prefix(spark):
    df = spark.createDataFrame([("gral paz",), ("comuna 3",), ("otra",), (None,)], "d string")
    aliases = spark.createDataFrame([("gral paz", "general paz"), ("gral paz", "general paz")], "alias string, canonical string")
    out = C.recode_with_table(df, "d", aliases)
    assert out.count() == 4
    assert rows(out) == sorted([("general paz",), ("comuna 3",), ("otra",), (None,)], key=repr)
    expr = C.collapse_prefix(F.col("d"), "comuna", "ciudad")
    assert rows(df.select(expr)) == sorted([("gral paz",), ("ciudad",), ("otra",), (None,)], key=repr)
    assert rows(df.select(C.recode_values(F.col("d"), {"otra": "other"}))) == sorted(
        [("gral paz",), ("comuna 3",), ("other",), (None,)], key=repr)


def test_patch_rows(spark):
    df = spark.createDataFrame([("A", "1", "x"), ("A", "2", "y"), ("B", "3", "z")], "nombre string, cp string, mail string")
    # Made-up patch values; the empty text must be applied as a value.
    patches = spark.createDataFrame([("A", "mail", ""), ("A", "mail", ""), ("C", "cp", "9")],
                                    "nombre string, column_name string, value string")
    assert rows(C.patch_rows(df, patches, "nombre", ["cp", "mail"])) == sorted(
        [("A", "1", ""), ("A", "2", ""), ("B", "3", "z")], key=repr)


def test_case_and_segments(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "n int")
    expr = C.case_expression([(F.col("n") < 3, "low"), (F.col("n") >= 3, "high")])
    assert rows(df.select(expr)) == sorted([("low",), ("high",), (None,)], key=repr)
    seg = C.label_segments(F.col("n").cast("string"), {"1": "one"}, "other")
    assert rows(df.select(seg)) == [("one",), ("other",), ("other",)]


def test_bridge_and_child_counts(spark):
    df = spark.createDataFrame([(1, 1, 1, 0), (1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 1)], "id long, a int, b int, c int")
    assert rows(J.flags_to_bridge(df, "id", ["a", "b", "c"])) == [(1, 1), (1, 2), (3, 3)]


def test_sorting_and_ranking(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], "p string, n int")
    assert [r.p for r in O.sort_rows(df, ["p"]).collect()] == ["a", "b", None]
    stats = spark.createDataFrame([("x", 3.0), ("y", 1.0), ("z", 3.0)], "p string, median double")
    assert rows(O.order_groups_by_stat(stats, "median", "p")) == [("x", 3.0, 2), ("y", 1.0, 1), ("z", 3.0, 3)]
    assert [r.n for r in O.sort_rows(df, ["-n"]).collect()] == [3, 2, 1]
    marks = spark.createDataFrame([("x", 5.0), ("x", 7.0), ("x", 7.0), ("x", 9.0), (None, 1.0)], "g string, v double")
    assert rows(O.ranks_within(marks, "g", "v", "r")) == sorted(
        [("x", 5.0, 1.0), ("x", 7.0, 2.5), ("x", 7.0, 2.5), ("x", 9.0, 4.0), (None, 1.0, 1.0)], key=repr)
    assert rows(O.ranks_within(marks.filter("g = 'x'"), "g", "v", "r", ties="min", descending=True)) == [
        ("x", 5.0, 4), ("x", 7.0, 2), ("x", 7.0, 2), ("x", 9.0, 1)]
    members = spark.createDataFrame([("b", 1), ("a", 2)], "name string, p long")
    extras = spark.createDataFrame([("z", 0), ("c", 5)], "name string, p long")
    keyed = O.surrogate_keys(members, extras, ["name", "p"], ["p", "name"], name="id")
    assert rows(keyed) == [(1, "a", 2), (2, "b", 1), (3, "z", 0), (4, "c", 5)]


def test_small_tables(spark):
    assert rows(range_dimension(spark, ["x", "y"], "id", "name")) == [(1, "x"), (2, "y")]
    assert rows(inline_table(spark, [(6, "pigue")], "p long, d string")) == [(6, "pigue")]


def test_salted_lookup_matches_plain_join(spark):
    # One made-up key holds most rows; with a small threshold it is split over several salts.
    fact = spark.createDataFrame([("hot" if i % 10 else f"k{i % 7}", i) for i in range(500)] + [(None, 999)],
                                 "k string, i long")
    counts = fact.groupBy("k").count().withColumnRenamed("count", "n")
    dim = counts.withColumn("v", F.concat(F.lit("v-"), F.coalesce(F.col("k"), F.lit("null"))))
    lookup = dim.select(F.col("k").alias("dk"), "v")
    plain = fact.join(lookup, fact["k"].eqNullSafe(lookup["dk"]), "left").select("k", "i", "v")
    salted = J.salted_lookup(fact, dim, ["k"], "n", ["i"], hot_rows=40).select("k", "i", "v")
    assert rows(salted) == rows(plain)
    assert salted.count() == fact.count()


def test_rows_are_spread_over_tasks_by_their_number(spark):
    table = spark.range(95).coalesce(1)
    assert J.spread(table, 10).rdd.getNumPartitions() == 10
    assert J.spread(table, 100).rdd.getNumPartitions() == 1
    assert sorted(r.id for r in J.spread(table, 10).collect()) == list(range(95))
