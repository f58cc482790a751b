"""Corpus jobs: each takes a Spark session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.llm.decontaminate import find_passages
from regiolens.llm.embeddings import link_vectors
from regiolens.llm.language import fit_languages, identify_language
from regiolens.llm.lines import drop_repeated_lines
from regiolens.llm.mixing import mix_sources
from regiolens.llm.pseudolikelihood import score_documents
from regiolens.llm.secrets import scan_secrets
from regiolens.llm.sharding import shard_manifest
from regiolens.llm.simhash import near_duplicates

SHARDS = 40
MAX_REPEATS = 2.0
BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, fingerprint`` (hex), ``component_id``."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that no source is seen more than twice as often as the largest one."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=MAX_REPEATS).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document, with a digest of the items they come from."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("bigint"), F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document among 40 equal shards, and its shard if there were 41."""
    return shard_manifest(_table(spark, folder, "documents"), SHARDS)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of vectors with the same label; finds 99 % of the links that are hardest to find, or more."""
    return link_vectors(_table(spark, folder, "embeddings"), recall=0.99)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    guess = identify_language(fit_languages(docs.filter(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_SECRETS]
    digest = F.sha2(_listed(of_kinds(*BASE_SECRETS)), 256).alias("base_sha256")
    found = scan_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those that an earlier document has too, and a digest of the text without them."""
    counts = [F.col(c).cast("bigint").alias(c) for c in ("n_lines", "n_dropped")]
    kept = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", *counts, F.sha2("text", 256).alias("kept_sha256"))
