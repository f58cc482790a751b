"""Figures from the property text of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Types that a JSON number can have as a variant.
NUMBERS = "^(BIGINT|DOUBLE|DECIMAL)"


def property_figures(events: DataFrame) -> DataFrame:
    """Per event type and property: events that have it, how many of its values are numbers, and their minimum, maximum and mean.

    ``props`` should be a JSON object; its top-level names are the properties.  One more row per event type, with a null property,
    counts text that is none (an object that repeats a name included).  Null ``props`` add to no row; equal rows count once.
    """
    # In brackets, text behind the object makes the whole unreadable, or a second item.
    parsed = events.distinct().select("event_type", "props", F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]"))).alias("list"))
    alone = F.try_variant_get("list", "$[1]", "variant").isNull()
    read = parsed.select("event_type", "props", F.when(alone, F.try_variant_get("list", "$[0]", "map<string,variant>")).alias("object"))
    # The first entry of each row counts it if it can't be read.
    bad = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))
    entries = read.select(
        "event_type", (F.col("props").isNotNull() & F.col("object").isNull()).alias("bad"),
        F.explode(F.concat(F.array(bad), F.coalesce(F.map_entries("object"), F.array().cast("array<struct<key:string,value:variant>>")))).alias("entry"),
    )
    number = F.when(F.schema_of_variant("entry.value").rlike(NUMBERS), F.try_variant_get("entry.value", "$", "double"))
    counted = F.col("entry.key").isNotNull() | F.col("bad")
    return entries.select("event_type", F.col("entry.key").alias("property"), counted.alias("counted"), number.alias("number")).groupBy(
        "event_type", "property"
    ).agg(
        F.count_if("counted").alias("events"), F.count("number").alias("numbers"),
        F.min("number").alias("minimum"), F.max("number").alias("maximum"), F.avg("number").alias("mean"),
    )
