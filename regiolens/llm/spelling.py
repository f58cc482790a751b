"""Spelling variants: each word's neighbours at one edit, and the more frequent word it is a form of.

All words make up a trie, kept as a table of edges.  A second table, the frontier, says where reading
each word has led: ``word, position, node, edits``.  Level by level the frontier is joined with the
edges of its nodes.  A word may leave its own path once, by skipping a letter or by reading another one;
the words that such states end at are its neighbours.

An edit leaves the first or the second half of a word as it is.  So only edits in the second half are
tried, once from the front and once with all words read backwards.  This keeps edits away from the top of
the trie, where every word passes and every letter follows.

Some words, such as very long runs of one letter, share hundreds of letters.  What is left of them after
``LEVELS`` levels is compared at once, through hashes of the rest without each of its letters.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_LENGTH = 6
MIN_COUNT = 5
LEVELS = 24
# A form is at least so many times as frequent as its variants.
FORM_RATIO = 5


def letter_runs(text: Column, at_least: int = MIN_LENGTH) -> Column:
    """Array of the maximal runs of at least so many Latin letters, with A to Z in lower case; null for a null text."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{at_least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, UPPER.lower()))


def _letter(position: Column) -> Column:
    """The letter after so many; empty at the end of the word, which makes every word a path of its own."""
    return F.substring(F.col("word"), position + 1, F.lit(1))


def _finish(states: DataFrame) -> DataFrame:
    """``word, near``: the pairs that ``states`` of the same position lead to, without going on level by level."""
    rest = F.substring(F.col("word"), F.col("position") + 1, F.length("word"))
    tails = materialize(states.select("word", "node", "edits", rest.alias("rest")), "spelling_tails")
    whole = tails.filter("edits = 0").select(F.col("word").alias("near"), "node", F.xxhash64("rest").alias("key"))
    left, right = F.left("rest", F.col("at") - 1), F.substring(F.col("rest"), F.col("at") + 1, F.length("rest"))
    shorter = (
        tails.filter("edits = 0 AND rest <> ''").select("*", F.explode(F.sequence(F.lit(1), F.length("rest"))).alias("at"))
        .select("word", "node", "at", F.xxhash64(F.concat(left, right)).alias("key"))
    )
    ends = tails.filter("edits = 1").select("word", "node", F.xxhash64("rest").alias("key")).unionByName(shorter.drop("at"))
    inserted = ends.join(whole, ["node", "key"]).select("word", "near")
    # At most as many words as there are letters share a key and a place.
    replaced = shorter.join(shorter.withColumnRenamed("word", "near"), ["node", "key", "at"]).filter("word < near")
    return inserted.unionByName(replaced.select("word", "near")).filter(F.levenshtein("word", "near", 1) == 1)


def _walk(words: DataFrame, shortest: int, backwards: bool, levels: int) -> DataFrame:
    """``word, near``: pairs that differ by an edit in the half read last, most of them in one direction only."""
    start = shortest // 2
    position, length = F.col("position"), F.length("word")
    late = position * 2 + int(backwards) >= length
    states = materialize(
        words.select(F.reverse("word").alias("word") if backwards else F.col("word")).select(
            "word", F.lit(start).alias("position"), F.xxhash64(F.left("word", F.lit(start))).alias("node"), F.lit(0).alias("edits")
        ),
        "spelling_states",
    )
    found = []
    for _ in range(levels):
        own = states.filter("edits = 0")
        edges = materialize(
            own.groupBy("node", _letter(position).alias("letter"))
            .agg(F.count(F.lit(1)).alias("below"), F.min("word").alias("only"))
            .withColumn("child", F.xxhash64("node", "letter")),
            "spelling_edges",
        )
        changeable = own.filter(late & (position < length))
        # In a run of equal letters only the last one is skipped: the others give the same word.
        skipped = changeable.filter(_letter(position) != _letter(position + 1)).select(
            "word", (position + 1).alias("position"), "node", F.lit(1).alias("edits")
        )
        reading = states.unionByName(skipped).withColumn("letter", _letter(position))
        read = reading.join(edges, ["node", "letter"]).drop("node", "letter")
        # The word with the smaller letter finds the other one.
        branches = edges.withColumnRenamed("letter", "other")
        replaced = changeable.join(branches, "node").filter(F.col("other") > _letter(position)).drop("node", "other")
        ahead = read.unionByName(replaced.withColumn("edits", F.lit(1))).withColumn("position", position + 1)
        # Where a single word is left below, no edge is followed any more: the two words are compared.
        differ = F.levenshtein("word", "only", 1) == 1
        ahead = materialize(ahead.filter((F.col("below") > 1) | ((F.col("edits") == 1) & differ)), "spelling_states")
        found.append(ahead.filter("below = 1").select("word", F.col("only").alias("near")))
        states = ahead.filter("below > 1").select("word", "position", F.col("child").alias("node"), "edits")
        if states.isEmpty():
            break
    else:
        found.append(_finish(states))
    pairs = functools.reduce(DataFrame.unionByName, found)
    return pairs.select(F.reverse("word").alias("word"), F.reverse("near").alias("near")) if backwards else pairs


def near_words(words: DataFrame, shortest: int = 1, levels: int = LEVELS) -> DataFrame:
    """``word, near``: every pair of words with one letter inserted, deleted or replaced, in both directions.

    ``words`` has distinct, non-null texts in ``word``, none shorter than ``shortest``.  ``levels``
    changes the time taken only.
    """
    pairs = _walk(words, shortest, False, levels).unionByName(_walk(words, shortest, True, levels))
    both = F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from word to word ends.  Every round doubles the steps taken."""
    moving = forms.select("word", F.col("form").alias("root"))
    arrived = moving.limit(0)
    while True:
        ahead = arrived.unionByName(moving).toDF("root", "next")
        moved = materialize(moving.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        arrived = arrived.unionByName(moved.filter("next IS NULL").drop("next"))
        moving = moved.filter("next IS NOT NULL").drop("next")
        if moving.isEmpty():
            return arrived


def spelling_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = FORM_RATIO
) -> DataFrame:
    """Words with their frequency, neighbours and form.

    ``words`` has a ``word`` and its count ``n`` in each row; counts of equal words are added up, null words are
    left out, and other columns play no part.  Words of fewer than ``min_length`` code points or ``min_count``
    occurrences take no part.  Returns one row for each of the others:

    * ``n_near`` -- words that differ by one inserted, deleted or replaced code point;
    * ``form`` -- the most frequent of these (the first in code point order on ties) if it is at least ``ratio``
      times as frequent as the word, and its count ``form_n``; else null;
    * ``root`` -- the last word reached by going from form to form; the word itself if it has none.
    """
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    known = materialize(counted.filter(F.col("n") >= min_count), "spelling_words")
    near = near_words(known, max(min_length, 1)).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    around = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = known.join(around, "word", "left").withColumn("form_n", -F.col("best.rank"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    formed = materialize(
        joined.select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
