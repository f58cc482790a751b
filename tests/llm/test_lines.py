"""Dropped lines against a plain reading of the documents in order."""

import random

import pytest

from regiolens.llm.lines import FAN_OUT, LineRuns, drop_repeated_lines

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(UPPER, UPPER.lower())


def expected(rows, min_length):
    first = {}

    def keys(text):
        return [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")]

    def place(doc_id):
        return 2**63 - 1 if doc_id is None else doc_id

    for doc_id, text in rows:
        for key in keys(text):
            first[key] = min(first.get(key, place(doc_id)), place(doc_id))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x, key in zip(lines, keys(text), strict=True) if len(key) < min_length or first[key] == place(doc_id)]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("batches", [1, 6])
def test_lines_equal_a_plain_reading(spark, batches):
    picks = random.Random(batches)
    # Made-up lines, some alike but for case and white space.
    lines = ["All rights reserved", "  all RIGHTS reserved\t", "short", "", "Émile was here", "émile was here", "ten chars!", "\x0bten chars!\r", "👍" * 10]
    lines += [f"line number {n}" for n in range(60)]
    rows = [(n, "\n".join(picks.choices(lines, k=picks.randint(1, 12)))) for n in picks.sample(range(1000), 150)]
    rows += [rows[0], (rows[1][0], "All rights reserved\nline number 1"), (None, "All rights reserved\nnew in here"), (None, None), (5000, "")]
    rows.append((4000, "\n".join(f"line number {n % 900}" for n in range(30_000))))
    docs = spark.createDataFrame([(*row, "x", 7) for row in rows], "doc_id long, text string, key string, n_lines int")
    got = drop_repeated_lines(docs.repartition(5), batches=batches).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, 10)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_are_merged_and_read_without_a_shuffle(spark):
    runs = LineRuns(spark)
    for batch in range(FAN_OUT + 1):
        runs.add(spark.createDataFrame([(k, 0, batch) for k in range(batch * 5, batch * 5 + 10)], "key long, key2 long, doc long"))
    assert [len(names) for names in runs.levels] == [1, 1]
    assert {tuple(r) for r in runs.table().collect()} == {(k, 0, max(0, k // 5 - 1)) for k in range(FAN_OUT * 5 + 10)}
    merged = spark.table(runs.names()[0])
    plan = merged.hint("merge").join(spark.table(runs.names()[1]), ["key", "key2"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
