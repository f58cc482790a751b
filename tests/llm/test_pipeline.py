"""The corpus pipeline on made-up documents: each stage's decision takes effect and clean documents stay."""

import os
import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    pick = random.Random(6)
    vocabulary = {lang: [f"{stem}{i}" for i in range(200)] for lang, stem in (("en", "the"), ("de", "sch"))}

    def text(lang):
        return " ".join(pick.choice(vocabulary[lang]) for _ in range(120))

    passage = text("en")
    docs = [(i, text(lang), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 30)]
    docs += [(100, docs[0][1], "en", "s0"), (101, docs[1][1] + " end", None, "s1")]
    docs += [(200, text("en") + " " + passage, "en", "s0"), (300, None, "en", "s0"), (301, "123 456", None, None)]
    # Texts in scripts that no labelled document uses.
    docs += [(302, "Все счастливые семьи похожи друг на друга", None, "s1"), (303, "吾輩は猫である。名前はまだ無い。", None, "s1")]
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    got = {r.doc_id for r in out.collect()}
    assert got >= set(range(2, 60)) and not got & {200, 300, 301, 302, 303}
    assert len(got & {0, 100}) == 1


def test_repeated_and_missing_ids_keep_one_of_each_text(spark):
    pick = random.Random(7)
    a, b, c, d, e = (" ".join(f"w{pick.randrange(5000)}" for _ in range(100)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (0, c), (None, d), (None, d), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(got, key=repr) == sorted([(1, a), (3, b), (0, c), (None, d), (None, e)], key=repr)


def test_contaminated_rows_go_whatever_their_id(spark, scratch):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, f"a {passage}"), (1, "clean"), (None, f"b {passage}"), (None, "clean too"), (2, passage), (2, passage), (3, None), (3, None)]
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.without_benchmark(spark, docs, scratch).collect()]
    assert sorted(got, key=repr) == sorted([(1, "clean"), (None, "clean too"), (3, None), (3, None)], key=repr)


def test_copies_are_spread_over_their_shard(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    placed = corpus_pipeline.sharded(spark, docs.unionByName(docs), "").groupBy("doc_id", "shard").agg({"slot": "min", "*": "count"})
    last = corpus_pipeline.sharded(spark, docs.unionByName(docs), "").groupBy("doc_id").agg({"slot": "max"})
    apart = [r["max(slot)"] - r["min(slot)"] for r in placed.join(last, "doc_id").collect()]
    assert len(apart) == 20_000 and min(apart) > 0
    # A shard has about 1,000 rows, so copies at random places are about 330 apart.
    assert 250 < sum(apart) / len(apart) < 400 and sum(d == 1 for d in apart) < 200


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).collect() == []
