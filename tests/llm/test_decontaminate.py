"""Benchmark passages against a plain search, and what is left of a text without them."""

import re

import pytest

from regiolens.llm.decontaminate import decontaminate, find_passages

# Made-up benchmark items: one long, one shorter than a window, one that repeats another, and empty ones.
BENCH = [
    ("q1", "one two three four five six seven eight nine ten eleven twelve"), ("q2", "Alpha, beta; GAMMA"),
    ("q3", "zero one two three four five six seven eight nine ten"), ("q4", None), ("q5", " ... "), (None, "never found here"),
    ("q2", "Alpha, beta; GAMMA"),
]
DOCS = [
    (1, "Intro. One two three, four five six seven eight nine TEN eleven! After."), (2, "alpha beta gamma delta alpha-beta-gamma"),
    (3, "alpha beta"), (4, None), (5, ""), (6, "?!"), (7, "été alpha beta gamma"), (8, "un " * 30000 + "alpha beta gamma"),
    (9, "zero one two three four five six seven eight nine ten eleven twelve"), (10, "alphabeta gamma ÉALPHA beta gamma"),
]


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, window=10):
    found, hits, items = words(text), set(), set()
    for item, passage in BENCH:
        wanted = words(passage)
        size = min(window, len(wanted))
        runs = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(found)):
            if size and tuple(found[i : i + size]) in runs:
                hits |= set(range(i + 1, i + size + 1))
                if item is not None:
                    items.add(item)
    return len(found), sorted(hits), sorted(items)


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item string").repartition(3)
    return docs, spark.createDataFrame(BENCH, "item_id string, text string")


def test_matches_plain_search(tables):
    got = {r.doc_id: (r.n_words, sorted(r.hit_words), r["items"]) for r in find_passages(*tables).collect()}
    assert got == {i: brute(text) for i, text in DOCS}


def test_documents_and_spans(tables):
    docs = decontaminate(*tables)
    assert docs.columns == ["doc_id", "text", "item"]
    assert sorted(r.doc_id for r in docs.collect()) == [3, 4, 5, 6, 10]
    cut = {r.doc_id: r.text for r in decontaminate(*tables, drop="spans").collect()}
    assert cut[1] == "Intro. After." and cut[2] == "delta " and cut[9] == "" and cut[4] is None and cut[6] == "?!"


def test_empty_tables(spark, tables):
    docs, bench = tables
    assert find_passages(docs.limit(0), bench).collect() == []
    assert all(not r.hit_words for r in find_passages(docs, bench.limit(0)).collect())
