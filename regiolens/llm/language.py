"""Language identification by words, with a backoff to ever shorter character n-grams.

A word that the training texts contain is scored by its log frequency in each
language.  An unseen word is scored by the longest character n-grams of it that
any language knows.  A text's score is the sum over its words.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.session import materialize

UNDETERMINED = "und"
# Signs such as a superscript two or a half are word characters, but neither letters nor decimal digits.
NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")
WORD = re.compile(r"[^\W\d_]+")
MEMO_WORDS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words and of n-grams of space-padded words.

    ``features`` maps them to their row of ``scores``: words at 0, n-grams at their length.  The last column of
    ``scores`` is 1, so what adds up or averages rows also counts the words that have a known part.
    """

    languages: list[str]
    features: list[dict[str, int]]
    scores: np.ndarray


def words_of(text: str | None) -> list[str]:
    """Lower-case letter sequences of a text; none for null."""
    if not isinstance(text, str):
        return []
    words = WORD.findall(text.lower())
    # The exact pattern takes much longer, and few texts need it.
    return words if "".join(words).isalpha() else LETTERS.findall(text.lower())


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 20_000,
    longest: int = 5,
    min_share: float = 2e-5,
    most_languages: int = 500,
) -> LanguageModel:
    """Count words and character n-grams per language in the labelled rows of ``docs``.

    About ``sample_rows`` rows of each language, picked by a hash of their text, are counted as
    a whole; a language with fewer is counted in full.
    The ``most_languages`` languages with most rows are learnt (the first in code point order on ties), so that a column full of
    stray labels doesn't fill the model.
    A word, or an n-gram of up to ``longest`` characters, is kept if it makes up at least
    ``min_share`` of its language's; so each language has at most ``1 / min_share`` of each
    length, which bounds what is sent to the executors.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    sizes = F.broadcast(frequent.select("lang", (sample_rows / F.col("count")).alias("share")))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(sizes, "lang").filter(place < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found: Counter = Counter()
                for word, n in Counter(w for text in texts for w in words_of(text)).items():
                    found[0, word] += n
                    for size in range(1, longest + 1):
                        for gram in _grams(word, size):
                            found[size, gram] += n
                yield pd.DataFrame([(lang, k, gram, n) for (k, gram), n in found.items()],
                                   columns=["lang", "size", "feature", "n"])

    counts = materialize(
        sample.mapInPandas(count, "lang string, size int, feature string, n bigint")
        .groupBy("lang", "size", "feature").agg(F.sum("n").alias("n")),
        "language_features",
    )
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    kept = (
        # One row per language and length.
        counts.join(F.broadcast(totals), ["lang", "size"])
        .filter(F.col("n") >= F.col("total") * min_share)
        .select("lang", "size", "feature", F.log(F.col("n") / F.col("total")).alias("score"))
        .toArrow().to_pandas()
    )
    languages = sorted(kept["lang"].unique())
    # A feature that a language lacks scores below the rarest one that any language has.
    missing = float(kept["score"].min()) - 1 if len(kept) else 0.0
    features: list[dict[str, int]] = [{} for _ in range(longest + 1)]
    rows = {key: row for row, key in enumerate(dict.fromkeys(zip(kept["size"], kept["feature"], strict=True)))}
    for (size, feature), row in rows.items():
        features[size][feature] = row
    scores = np.full((len(rows), len(languages) + 1), missing)
    scores[:, -1] = 1
    at = [rows[key] for key in zip(kept["size"], kept["feature"], strict=True)]
    scores[at, pd.Categorical(kept["lang"], languages).codes] = kept["score"]
    return LanguageModel(languages, features, scores)


def _grams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def _backoff(model: LanguageModel, word: str) -> np.ndarray:
    """Mean score of the word's longest n-grams that any language knows; zeros if none is known."""
    for size in range(min(len(model.features) - 1, len(word) + 2), 0, -1):
        known = [row for row in map(model.features[size].get, _grams(word, size)) if row is not None]
        if known:
            return model.scores.take(known, 0).sum(0) / len(known)
    return np.zeros(len(model.languages) + 1)


def score_texts(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """``lang``, ``score`` (the probability of that language) and ``known`` (share of words with a known part) of each text."""
    memo: dict[str, int] = {}
    table = np.empty((1024, len(model.languages) + 1))

    def row(word: str) -> int:
        nonlocal table
        if len(memo) == len(table):
            table = np.concatenate([table, np.empty_like(table)])
        known = model.features[0].get(word)
        table[len(memo)] = model.scores[known] if known is not None else _backoff(model, word)
        return memo.setdefault(word, len(memo))

    langs, scores, shares = [], [], []
    for text in texts:
        words = words_of(text)
        if not words or not model.languages:
            langs.append(UNDETERMINED)
            scores.append(0.0)
            shares.append(0.0)
            continue
        if len(memo) > MEMO_WORDS:
            memo.clear()
        rows = list(map(memo.get, words))
        if None in rows:
            rows = [row(w) if at is None and w not in memo else memo[w] for w, at in zip(words, rows, strict=True)]
        sums = table.take(rows, 0).sum(0)
        total = sums[:-1]
        shares.append(float(sums[-1]) / len(words))
        best = int(total.argmax())
        langs.append(model.languages[best])
        scores.append(float(1 / np.exp(total - total[best]).sum()))
    return pd.DataFrame({"lang": langs, "score": scores, "known": shares})


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` and ``known`` (both 0 to 1) for a text column.

    ``known`` is the share of words that are known, or have a letter that any language knows.  It is near 0
    for a text in a foreign script, which gets the least unlikely language all the same; of equally likely ones, the first.

    A null text, or one without a letter, gives ``und`` with score 0; so does every
    text when the model was fitted on no labelled row.
    """
    @F.pandas_udf("lang string, score double, known double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield score_texts(model, batch)

    # Else Spark may run it once for each column and filter that uses the result.
    return identify.asNondeterministic()(text)
