"""The network predicts words from their neighbours: real word order beats a shuffled one."""

import random
import zlib

import numpy as np
import pytest

from regiolens.llm import pseudolikelihood
from regiolens.llm.pseudolikelihood import WindowNetwork, count_words, fit_network, fit_vocabulary, score_documents


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences in which every word is certain from its neighbours."""
    cycle = [f"w{i}" for i in range(20)]
    pick = random.Random(1)
    return [" ".join((cycle * 12)[start : start + 150]) for start in (pick.randrange(20) for _ in range(4000))]


def test_word_order_raises_the_score(spark, texts):
    words = texts[0].split()
    random.Random(2).shuffle(words)
    rows = [*enumerate(texts), (9000, " ".join(words)), (9001, None), (9002, ""), (9003, "  \n ")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in score_documents(df).collect()}
    assert len(got) == len(rows)
    in_order = np.mean([got[i].score for i in range(4000)])
    assert in_order > got[9000].score + 1
    assert got[0].n_words == 150 and got[0].log_likelihood == pytest.approx(150 * got[0].score)
    assert all((got[i].n_words, got[i].log_likelihood, got[i].score) == (0, 0.0, None) for i in (9001, 9002, 9003))


def test_probabilities_of_a_position_sum_to_one():
    network = WindowNetwork()
    context = np.array([5, 9, 700, 0, 3, 44, 1000])
    total = 0.0
    for word in range(1024):
        context[3] = word
        total += np.exp(network.log_probabilities(context)[0])
    assert total == pytest.approx(1, abs=1e-3)


def test_gradient_matches_differences():
    network, ids = WindowNetwork(), np.array([1, 2, 3, 40, 500, 6, 7, 8, 9])
    before = network.flat.astype(float).copy()
    network.train(ids, 1e-3)
    moved = np.flatnonzero(network.flat != before)[::97]
    for at in moved:
        up, down = before.copy(), before.copy()
        up[at] += 1e-2
        down[at] -= 1e-2
        slope = WindowNetwork(up).log_probabilities(ids).sum() - WindowNetwork(down).log_probabilities(ids).sum()
        assert abs(slope) < 1e-4 or np.sign(slope) == np.sign(network.flat[at] - before[at])


def lead_over_unseen_words(network, text):
    """How much likelier each word of ``text`` is than words 6 to 31, on average, in its place."""
    def at(place, word):
        changed = np.array([0, 0, 0, *text, 0, 0, 0])
        changed[place + 3] = word
        return network.log_probabilities(changed)[place]

    return np.array([at(i, word) - np.mean([at(i, other) for other in range(6, 32)]) for i, word in enumerate(text)])


def test_every_word_is_a_training_target(spark):
    # With the gap of three between texts, each word stands at the same place of every eight.
    df = spark.createDataFrame([("a b c d e",)] * 500, "text string").coalesce(1)
    network = fit_network(df, fit_vocabulary(count_words(df))[0])
    text = [1, 2, 3, 4, 5]
    gained = lead_over_unseen_words(network, text) - lead_over_unseen_words(WindowNetwork(), text)
    assert gained.min() > 0.1, gained


@pytest.mark.parametrize("min_share", [1e-6, 1e-4])
def test_words_that_share_an_output_differ_by_their_counts(spark, monkeypatch, min_share):
    """With the larger share, the counts of both words compared are joined instead of sent."""
    monkeypatch.setattr(pseudolikelihood, "MIN_SHARE", min_share)
    often, once = "rare7", next(w for w in (f"odd{i}" for i in range(9999)) if (zlib.crc32(w.encode()) - zlib.crc32(b"rare7")) % 128 == 0)
    frequent = [f"w{i}" for i in range(900)]
    rows = [(i, " ".join(frequent)) for i in range(100)] + [(200 + i, often) for i in range(5)] + [(300, once), (None, often)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows)
    scores = {r.doc_id: r.score for r in got}
    assert scores[200] - scores[300] == pytest.approx(np.log(6), abs=1e-3) and scores[None] == pytest.approx(scores[200], abs=1e-3)


def test_vocabulary_grows_with_the_corpus(spark):
    counts = spark.range(20_000).selectExpr("concat('w', id) AS word", "CAST(1000000 AS bigint) AS count")
    small, large = (fit_vocabulary(table)[0] for table in (counts.limit(1), counts))
    assert small.side == 32 and large.side > 90
    assert len(np.unique(large.outputs)) == large.side**2


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
