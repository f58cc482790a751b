"""Shards keep to their weights, number their rows without gaps and lose few rows when one is added."""

import zlib
from collections import Counter

from regiolens.llm import sharding
from regiolens.llm.sharding import assign_shards, shard_manifest


def test_weights_slots_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 100)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'old' AS shard", "id AS slot")
    got = assign_shards(docs, "doc_id", [1.0, 2.0, 1.0]).collect()
    sizes = Counter(r.shard for r in got)
    assert abs(sizes[1] / 20_000 - 0.5) < 0.02 and abs(sizes[0] - sizes[2]) < 500
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))


def test_new_shard_only_takes_rows(spark):
    texts = ["héllo", "", None, "x" * 100_000] * 500
    docs = spark.createDataFrame([(i * 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = shard_manifest(docs, 40).collect()
    moved = [r for r in got if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {40} and len(moved) < 2 * len(texts) / 41
    for r in got:
        text = (texts[r.doc_id // 7] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")


def test_null_repeated_and_no_keys(spark):
    docs = spark.createDataFrame([(None, 1), (None, 2), (5, 3), (5, 4)], "doc_id long, n int")
    got = assign_shards(docs, "doc_id", [1.0, 1.0]).collect()
    assert len({r.shard for r in got if r.doc_id is None}) == 1 and len({r.shard for r in got if r.doc_id == 5}) == 1
    assert len({(r.shard, r.slot) for r in got}) == 4
    assert assign_shards(docs.limit(0), "doc_id", [1.0]).collect() == []
