"""Spelling variants against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from regiolens.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, min_length, min_count, ratio):
    known = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    rows, forms = {}, {}
    for word, n in known.items():
        near = [w for w in known if one_edit(w, word)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= ratio * n else None
        rows[word] = (n, len(near))
    result = set()
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, forms[word], root, n, n_near, known.get(forms[word])))
    return result


def variants(spark, rows, **limits):
    words = spark.createDataFrame(rows, "word string, n long, form string")
    return {tuple(r) for r in spelling_variants(words.repartition(3), **limits).collect()}


def test_variants_equal_all_pairs(spark):
    picks = random.Random(5)
    counts = {}
    # Made-up words over few letters, so that many are near each other, with runs of equal letters and accents.
    for _ in range(900):
        word = "".join(picks.choice("abé") for _ in range(picks.randint(1, 9)))
        counts[word] = picks.choice([1, 4, 5, 25, 124, 125, 3000])
    counts["b" * 4000] = 7
    rows = [(w, n, None) for w, n in counts.items()]
    for limits in ({"min_length": 6, "min_count": 5, "ratio": 5}, {"min_length": 1, "min_count": 1, "ratio": 2}):
        want = expected(counts, *limits.values())
        assert variants(spark, rows, **limits) == want
    assert sum(row[1] is not None for row in want) > 100


def test_repeated_missing_and_no_words(spark):
    rows = [("planet", 3, None), ("planet", 22, "x"), (None, 50, None), ("planets", 5, None), ("", 9, None), ("lonely", 5, None)]
    assert variants(spark, rows) == {
        ("planet", None, "planet", 25, 1, None), ("planets", "planet", "planet", 5, 1, 25), ("lonely", None, "lonely", 5, 0, None),
    }
    assert variants(spark, []) == set()


def test_words_that_share_many_letters(spark):
    words = ["ab", "a", "b", "ba", "abc", "abcd", "abdd", "a" * 300, "a" * 301, "a" * 299 + "b", "b" + "a" * 299, "ab" * 90, "ab" * 91]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    got = {tuple(r) for r in near_words(frame, levels=3).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_runs_of_letters(spark):
    texts = [("Über-STRASSE ÉCOLE1école abc xABC",), ("",), (None,)]
    got = spark.createDataFrame(texts, "text string").select(letter_runs(F.col("text"), 4)).collect()
    assert [r[0] for r in got] == [["Über", "strasse", "École", "école", "xabc"], [], None]
