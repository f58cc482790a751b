"""Sessions of events that arrive in any order and however late.

A watermark would drop rows that are later than it allows, and state for every user would never end.  So
each micro-batch only leaves a small table: for each user and slot of time as long as the pause that ends a session, the events in it
and their first and last time.  Events of one slot are always in one session.  Such tables add up: reading takes
the smallest and the largest time over all batches and joins slots that lie close enough.  So a late event extends its session, or
closes the gap between two.

Each batch replaces its own folder, and the stream's checkpoint knows which files have been read: stopping at any
point and starting again neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolens.streaming.ingest import folder_exists

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint"
PARTS = "user_id bigint, slot bigint, event_id bigint, first timestamp_ntz, last timestamp_ntz"
PAUSE_HOURS = 6


def slot_events(events: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """The table of one batch; rows without a user or a time are in no session."""
    since = F.col("ts") - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    hours = F.extract(F.lit("DAY"), since) * 24 + F.extract(F.lit("HOUR"), since)
    slot = F.floor(hours / pause_hours).alias("slot")
    known = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy("user_id", slot, "event_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def ingest_events(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 64, available_now: bool = True):
    """Start the stream from Parquet files at ``source`` into ``target``; returns the started query.

    With ``available_now`` it stops after every file present has been processed.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        slot_events(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def sessions(parts: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """``user_id, session_start, session_end, events`` from the tables of all batches.

    An event that comes ``pause_hours`` after the one before is still in its session.  ``events`` counts distinct ids.
    """
    slots = parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    close = F.col("first") <= F.lag("last").over(in_order) + F.expr(f"INTERVAL {pause_hours} HOURS")
    opened = slots.withColumn("opens", F.when(close, F.lit(None)).otherwise(F.col("first")))
    placed = opened.withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = placed.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"))
    # Distinct ids are counted per session, as one may be in two of its slots.
    ids = parts.select("user_id", "slot", "event_id").join(placed.select("user_id", "slot", "session_start"), ["user_id", "slot"])
    counts = ids.groupBy("user_id", "session_start").agg(F.count_distinct("event_id").alias("events"))
    return ends.join(counts, ["user_id", "session_start"])


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The sessions of all events that the stream has written to ``target`` so far."""
    if not folder_exists(spark, target):
        return sessions(spark.createDataFrame([], PARTS))
    return sessions(spark.read.schema(PARTS).parquet(target))
