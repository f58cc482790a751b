"""Mixed sources meet their targets, and every document of an uncut source is drawn."""

import math
from collections import Counter

import pytest

from regiolens.llm.mixing import fit_exponent, mix_sources

SIZES = {"big": 6000, "mid": 1500, "small": 400, None: 100}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(f"{s}{i}", s, "word " * (1 + i % 3), "x") for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, source string, text string, draw string").repartition(4).cache()


def words(rows):
    total = Counter()
    for r in rows:
        total[r.source] += len(r.text.split())
    return total


def test_repeats_stay_within_the_limit(docs):
    rows = mix_sources(docs, max_repeats=3).collect()
    before, after = words(docs.collect()), words(rows)
    passes = {s: after[s] / before[s] for s in SIZES}
    assert passes["big"] == 1 and passes[None] == pytest.approx(3, abs=0.05)
    assert 1 < passes["mid"] < passes["small"] < 3
    drawn = Counter(r.doc_id for r in rows)
    assert len(drawn) == sum(SIZES.values()) and max(drawn.values()) == 3
    assert all(0 <= r.position <= 1 for r in rows)
    first_half = words(r for r in rows if r.position < 0.5)
    assert first_half["big"] == pytest.approx(after["big"] / 2, rel=0.05)


def test_entropy_and_budget(docs):
    rows = mix_sources(docs, min_entropy=0.9, budget=5000).collect()
    after = words(rows)
    total = sum(after.values())
    assert total == pytest.approx(5000, rel=0.02)
    entropy = -sum(n / total * math.log(n / total) for n in after.values())
    assert entropy / math.log(4) == pytest.approx(0.9, abs=0.01)
    assert after["big"] > after["mid"] > after["small"] > after[None]


def test_exponent_of_equal_few_or_no_sources(spark):
    def fit(*sizes, **target):
        return fit_exponent(spark.createDataFrame([(n,) for n in sizes], "words long"), **target)

    assert fit(5, 5, max_repeats=2)[0] == pytest.approx(0, abs=1e-5)
    assert fit(7, min_entropy=0.5)[0] == pytest.approx(1)
    assert fit(100, 10, max_repeats=1)[0] == pytest.approx(1)
    assert fit(100, 10, max_repeats=math.sqrt(10))[0] == pytest.approx(0.5, abs=1e-4)
    assert fit(max_repeats=2) == (1.0, 1.0)
    with pytest.raises(ValueError):
        fit(1, 2)


def test_sources_without_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "a", ""), (3, "b", "x y")], "doc_id long, source string, text string")
    assert sorted(r.doc_id for r in mix_sources(docs, max_repeats=2).collect()) == [1, 2, 3]
    assert mix_sources(docs.limit(0), max_repeats=2).collect() == []
