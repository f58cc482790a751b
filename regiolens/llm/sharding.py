"""Weighted rendezvous hashing of records over shards.

Each shard draws a number from a record's key, and the highest draw wins.  A new
shard only takes records that it wins; all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.session import materialize

# Rows of one shard that are numbered together.
SLOT_ROWS = 8192


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; shards get rows in proportion to ``weights``.

    Depends on nothing but the key and the weights.  All null keys go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must hold a positive number for each shard")

    def draw(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a fraction strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[draw(s, w) for s, w in enumerate(weights)]))["shard"]


def assign_shards(docs: DataFrame, key_col: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard: 0, 1, 2, ... without a gap.

    Slots follow a hash of the key, so they are the same in every run for unique keys.  Rows that share a
    key are in one shard, but apart from each other.  Existing columns of these names are replaced.
    """
    docs = docs.drop("shard", "slot")
    parts = max(1, docs.count() // (len(weights) * SLOT_ROWS))
    sharded = docs.withColumn("shard", shard_of(F.col(key_col), weights)).withColumn(
        # Rows without a key are told apart by their other columns, as they may be many.
        "__part", F.pmod(F.when(F.col(key_col).isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(F.col(key_col), F.lit("slot"))), F.lit(parts))
    )
    counts = sharded.groupBy("shard", "__part").count()
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    copy = F.row_number().over(Window.partitionBy("shard", "__part", key_col).orderBy(key_col))
    within = Window.partitionBy("shard", "__part").orderBy(F.xxhash64(F.col(key_col), "__copy"), key_col)
    # Dealt once for both windows, which would each shuffle the rows otherwise.
    return (
        sharded.repartition("shard", "__part").withColumn("__copy", copy).withColumn("slot", F.row_number().over(within))
        .join(offsets, ["shard", "__part"])
        .withColumn("slot", (F.col("__before") + F.col("slot") - 1).cast("bigint"))
        .select(*docs.columns, "shard", "slot")
    )


def shard_manifest(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document goes among equal shards, with its size and checksum to verify a shard by.

    One row per document: ``id_col``, ``size`` (UTF-8 bytes of the text, and 16 for its entry),
    ``text_crc32``, ``law`` (``key``: the id and the number of shards decide), ``shard``,
    ``slot`` and ``grown_shard``, its shard if there were one more.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(
        docs.select(id_col, (F.octet_length(text) + 16).cast("bigint").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32")),
        "document_sizes",
    )
    grown = shard_of(F.col(id_col), [1.0] * (shards + 1))
    return assign_shards(sized, id_col, [1.0] * shards).select(
        id_col, "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )
