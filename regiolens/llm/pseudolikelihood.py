"""Document scores by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the word
that is hidden there.  The log-probabilities of a document's words, each predicted
from its neighbours, add up to the document's score.

The network is trained on the whole corpus: every task trains a copy on its own
rows, and the copies' parameters are averaged, weighted by the words that each has
seen.  The next round starts from the average.

Frequent words have an output of their own; the others share outputs by a hash.  The
probability of a shared output is divided among its words by their counts in the corpus,
so every word has its own.  The counts stay a distributed table: only the larger ones are
sent to the tasks, and the rest are joined to the words that need them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.session import materialize

# Word 0 stands for the space before and after a document.  Words are ordered by frequency and
# predicted in two steps: first the group of ``side`` consecutive words, then the word in it.
LEAST_SIDE = 32
# One output in so many, at the end, is shared by words outside the vocabulary.
SHARED_EVERY = 8
# Counts of words that make up at least this share of the corpus (so at most a million) are sent to the tasks.
MIN_SHARE = 1e-6
WINDOW = 3
WIDTH = 16
# Words in one training step, and words scored at once.
CHUNK = 8192
SCORED = 16384
# Texts whose words are held in memory at once when scoring.
TEXTS = 500


def _shapes(side: int) -> dict[str, tuple[int, ...]]:
    """Arrays hold one column per word of the text, which lets numpy add up over rows at full speed."""
    return {
        "words": (WIDTH, side * side), "left": (WIDTH, WIDTH), "right": (WIDTH, WIDTH), "bias": (WIDTH, 1),
        "group": (side, WIDTH), "group_bias": (side, 1),
        "member": (side, side, WIDTH), "member_bias": (side, side, 1),
    }


@dataclass(frozen=True)
class Vocabulary:
    """Ranks of the words whose counts are at hand; other words have one of the last ranks, by a hash.

    ``outputs`` and ``log_shares`` hold, by rank, the network's output for a word and the logarithm of
    the word's share in it.  For the last ranks the share is that of a word which occurs once.
    """

    side: int
    ranks: dict[bytes, int]
    outputs: np.ndarray
    log_shares: np.ndarray


class WindowNetwork:
    """Predicts each word from the ``WINDOW`` words on either side of it."""

    def __init__(self, flat: np.ndarray | None = None, side: int = LEAST_SIDE):
        shapes = _shapes(side)
        sizes = [int(np.prod(shape)) for shape in shapes.values()]
        if flat is None:
            flat = np.random.default_rng(0).normal(0, 0.1, sum(sizes))
        self.side = side
        self.flat = np.array(flat, np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.weights = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts, strict=True)}
        self.squares = np.full_like(self.flat, 1e-6)

    def _hidden(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context sums and hidden layer of all positions but the ``WINDOW`` first and last."""
        vectors, w = np.take(self.weights["words"], ids, axis=1), self.weights
        left = sum(_shifted(vectors, k) for k in range(WINDOW))
        right = sum(_shifted(vectors, k) for k in range(WINDOW + 1, 2 * WINDOW + 1))
        return left, right, np.tanh(w["left"] @ left + w["right"] @ right + w["bias"])

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Log-probability of each word given its neighbours; the ends are only context."""
        hidden, w = self._hidden(ids)[2], self.weights
        order, group, member, spans = _by_group(ids[WINDOW:-WINDOW], self.side)
        hidden = np.take(hidden, order, axis=1)
        total = _log_probability(w["group"] @ hidden + w["group_bias"], group)
        for g, at in spans:
            total[at] += _log_probability(w["member"][g] @ hidden[:, at] + w["member_bias"][g], member[at])
        out = np.empty_like(total)
        out[order] = total
        return out

    def train(self, ids: np.ndarray, rate: float) -> None:
        """One adaptive gradient step on every word, each hidden from its own prediction; the ends are only context."""
        targets = ids[WINDOW:-WINDOW]
        if not len(targets):
            return
        left, right, hidden = self._hidden(ids)
        w = self.weights
        order, group, member, spans = _by_group(targets, self.side)
        ordered = np.take(hidden, order, axis=1)
        step = WindowNetwork(np.zeros_like(self.flat), self.side)
        to = step.weights
        error = _error(w["group"] @ ordered + w["group_bias"], group)
        to["group"][:], to["group_bias"][:] = error @ ordered.T, error.sum(1, keepdims=True)
        blame = w["group"].T @ error
        for g, at in spans:
            seen = ordered[:, at]
            error = _error(w["member"][g] @ seen + w["member_bias"][g], member[at])
            to["member"][g], to["member_bias"][g] = error @ seen.T, error.sum(1, keepdims=True)
            blame[:, at] += w["member"][g].T @ error
        back = np.empty_like(blame)
        back[:, order] = blame
        back *= 1 - hidden**2
        to["left"][:], to["right"][:], to["bias"][:] = back @ left.T, back @ right.T, back.sum(1, keepdims=True)
        from_left, from_right = w["left"].T @ back, w["right"].T @ back
        vectors = np.zeros((WIDTH, len(ids)), np.float32)
        for k in range(WINDOW):
            _shifted(vectors, k)[:] += from_left
            _shifted(vectors, k + WINDOW + 1)[:] += from_right
        for row, gradient in zip(to["words"], vectors, strict=True):
            row[:] = np.bincount(ids, gradient, self.side**2)
        step.flat /= len(targets)
        self.squares += step.flat**2
        self.flat -= rate * step.flat / np.sqrt(self.squares)


def _shifted(vectors: np.ndarray, k: int) -> np.ndarray:
    """The vectors that stand ``k`` places after the start of each position's window."""
    return vectors[:, k : k + vectors.shape[1] - 2 * WINDOW]


def _by_group(ids: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """An order that puts the words of a group side by side; their groups, places in it, and the span of each group."""
    order = np.argsort(ids, kind="stable")
    group, member = np.divmod(ids[order], side)
    ends = np.cumsum(np.bincount(group, minlength=side))
    starts = [0, *ends[:-1]]
    return order, group, member, [(g, slice(a, b)) for g, (a, b) in enumerate(zip(starts, ends, strict=True)) if a < b]


def _log_probability(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
    logits -= logits.max(0)
    chosen = logits[target, np.arange(len(target))]
    return chosen - np.log(np.exp(logits, out=logits).sum(0))


def _error(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gradient of the cross entropy: probabilities, less one at the target."""
    logits -= logits.max(0)
    np.exp(logits, out=logits)
    logits /= logits.sum(0)
    logits[target, np.arange(len(target))] -= 1
    return logits


def _words(text: str | None) -> list[bytes]:
    return text.encode().split() if isinstance(text, str) else []


def _word_ranks(vocabulary: Vocabulary, texts: Iterable[list[bytes]]) -> np.ndarray:
    """Ranks of all words, with ``WINDOW`` zeros before each text and at the end."""
    gap, known = np.zeros(WINDOW, np.int32), vocabulary.ranks.get
    first, shared = len(vocabulary.ranks) + 1, _shared(vocabulary.side)
    pieces = []
    for words in texts:
        pieces += gap, np.array([known(w) or first + zlib.crc32(w) % shared for w in words], np.int32)
    return np.concatenate([*pieces, gap])


def _shared(side: int) -> int:
    """Number of outputs that words outside the vocabulary share."""
    return side * side // SHARED_EVERY


def _chunks(ids: np.ndarray, length: int) -> Iterator[np.ndarray]:
    for start in range(0, len(ids) - 2 * WINDOW, length):
        yield ids[start : start + length + 2 * WINDOW]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, count`` of every lower-case word of the corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(chain.from_iterable(map(_words, batch["text"])))
            yield pd.DataFrame({"word": [*map(bytes.decode, counts)], "count": [*counts.values()]})

    counted = docs.select(F.lower(F.col(text_col)).alias("text")).mapInPandas(count, "word string, count bigint")
    return materialize(counted.groupBy("word").agg(F.sum("count").alias("count")), "word_counts")


def fit_vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Outputs and shares of all words, and the part of ``counts`` that is too long to send to the tasks.

    The most frequent words have an output of their own; ties go by the word.  There are about 25
    times the fourth root of the corpus's words, and ``LEAST_SIDE ** 2`` at least.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    side = max(LEAST_SIDE, int(5 * total**0.125))
    shared = _shared(side)
    own = side * side - shared - 1
    sent = F.col("count") >= total * MIN_SHARE
    table = counts.filter(sent).toArrow()
    words = sorted(zip(table["count"].to_pylist(), map(str.encode, table["word"].to_pylist()), strict=True),
                   key=lambda row: (-row[0], row[1]))
    rest = counts.filter(~sent)
    slots = np.array([zlib.crc32(word) % shared for _, word in words[own:]], np.int64)
    often = np.array([count for count, _ in words[own:]], np.float64)
    totals = np.bincount(slots, often, shared)
    for slot, count in rest.groupBy(F.crc32("word") % shared).agg(F.sum("count")).collect():
        totals[slot] += count
    log_totals = np.log(np.maximum(totals, 1))
    alone = min(own, len(words)) + 1
    outputs = np.concatenate([np.arange(alone), own + 1 + slots, own + 1 + np.arange(shared)])
    log_shares = np.concatenate([np.zeros(alone), np.log(often) - log_totals[slots], -log_totals])
    ranks = {word: i for i, (_, word) in enumerate(words, start=1)}
    # The smallest type that fits, as numpy sorts short integers faster.
    return Vocabulary(side, ranks, outputs.astype(np.min_scalar_type(side * side)), log_shares), rest


def fit_network(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", rounds: int = 2, rate: float = 0.1
) -> WindowNetwork:
    """Train on the whole corpus once; each round takes another share of the texts."""
    network = WindowNetwork(side=vocabulary.side)
    for k in range(rounds):
        start = network.flat

        def train(batches: Iterator[pd.DataFrame], start: np.ndarray = start) -> Iterator[pd.DataFrame]:
            own, seen = WindowNetwork(start, vocabulary.side), 0
            for batch in batches:
                ranks = _word_ranks(vocabulary, map(_words, batch["text"]))
                for chunk in _chunks(vocabulary.outputs[ranks], CHUNK):
                    own.train(chunk, rate)
                seen += len(ranks) - WINDOW * (len(batch) + 1)
            if seen:
                value = own.flat.astype(float) * seen
                yield pd.DataFrame({"position": np.arange(len(value)), "value": value, "seen": seen})

        share = docs.select(F.lower(F.col(text_col)).alias("text")).filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k)
        averages = (
            share.mapInPandas(train, "position int, value double, seen bigint")
            .groupBy("position").agg((F.sum("value") / F.sum("seen")).alias("value"))
            .toArrow()
        )
        if averages.num_rows:
            flat = np.empty(len(start), np.float32)
            flat[averages["position"].to_numpy()] = averages["value"].to_numpy()
            network = WindowNetwork(flat, vocabulary.side)
    return network


def score_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2
) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them.

    Returns one row per input row: ``id_col``, ``n_words``, ``log_likelihood`` (sum of the
    words' conditional log-probabilities) and ``score`` (their mean).  A null text, or one
    without words, has ``log_likelihood`` 0 and a null ``score``.
    """
    vocabulary, rest = fit_vocabulary(count_words(docs, text_col))
    weights = fit_network(docs, vocabulary, text_col, rounds).flat

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, known = WindowNetwork(weights, vocabulary.side), len(vocabulary.ranks)
        for batch in (whole.iloc[at : at + TEXTS] for whole in batches for at in range(0, len(whole), TEXTS)):
            texts = [*map(_words, batch["text"])]
            counts = np.array([*map(len, texts)], np.int64)
            ranks = _word_ranks(vocabulary, texts)
            each = np.concatenate([*map(network.log_probabilities, _chunks(vocabulary.outputs[ranks], SCORED)), np.zeros(1)])
            each[:-1] += vocabulary.log_shares[ranks[WINDOW:-WINDOW]]
            sums = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
            # ``each`` starts after the first gap; every later text follows another one.
            starts = np.concatenate([[0], np.cumsum(counts + WINDOW)[:-1]])
            total = sums[starts + counts] - sums[starts]
            others = [
                [words[i].decode() for i in np.flatnonzero(ranks[at : at + len(words)] > known)]
                for words, at in zip(texts, starts + WINDOW, strict=True)
            ]
            yield pd.DataFrame({"id": batch["id"].array, "n_words": counts, "total": total, "others": others})

    rows = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = materialize(
        rows.mapInPandas(score, f"id {kind}, n_words bigint, total double, others array<string>")
        .withColumn("row", F.monotonically_increasing_id()),
        "word_scores",
    )
    # So far these words count as if they occurred once, which adds nothing for those that do.
    more = (
        scored.select("row", F.explode("others").alias("word")).join(rest.filter("count > 1"), "word")
        .groupBy("row").agg(F.sum(F.log("count")).alias("more"))
    )
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("score"),
    )
