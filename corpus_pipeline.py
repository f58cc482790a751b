"""Training corpus pipeline: from raw documents to sharded, mixed, clean ones.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
as Parquet and read back as the next stage's ``docs``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.llm.decontaminate import decontaminate
from regiolens.llm.ids import without_ids
from regiolens.llm.jobs import MAX_REPEATS, SHARDS
from regiolens.llm.language import UNDETERMINED, fit_languages, identify_language
from regiolens.llm.mixing import mix_sources
from regiolens.llm.sharding import assign_shards
from regiolens.llm.simhash import near_duplicates
from regiolens.session import materialize

# Share of words with letters that some learnt language uses, below which a text is in none of them.
MIN_KNOWN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; fill in missing language labels.

    A text goes if it has no letters, or if most of its words have none that the labelled texts use.
    """
    guess = identify_language(fit_languages(docs), F.col("text"))
    known = docs.withColumn("guess", guess).filter((F.col("guess.lang") != UNDETERMINED) & (F.col("guess.known") >= MIN_KNOWN))
    return known.withColumn("lang", F.coalesce("lang", "guess.lang")).drop("guess")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a hash of all their columns, as ids may be missing or repeated.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    groups = near_duplicates(keyed, "row_key", shingle=3, max_distance=2)
    copies = groups.groupBy("row_key").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
    rows = materialize(copies.join(keyed.select("row_key", "doc_id").distinct(), "row_key"), "document_groups")
    first = F.min(F.struct("doc_id", "row_key", "copies")).alias("first")
    chosen = materialize(rows.groupBy("component_id").agg(first).select("first.row_key", "first.copies"), "chosen_documents")
    kept = without_ids(keyed, rows.join(chosen, "row_key", "left_anti").select("row_key"))
    identical = chosen.filter("copies > 1").select("row_key")
    if not identical.isEmpty():
        once = kept.join(identical, "row_key", "left_semi").distinct()
        kept = without_ids(kept, identical).unionByName(once)
    return kept.select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, at most twice as often as those of the largest."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus/{name}")
    return docs
