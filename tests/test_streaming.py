"""Incremental ingestion: restarts neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from regiolens.plans.registers import CENSUS_COLUMNS, SCHOOL_COLUMNS, census_counts, clean_schools, merge_city
from regiolens.sources.tables import read_table
from regiolens.streaming.ingest import (
    ingest_census_files,
    ingest_school_files,
    read_census_target,
    read_school_target,
    raw_schema,
)


def _land(spark, rows, landing, sources, columns):
    for s in sources:
        part = rows.filter(F.col("source") == s).select("source", "row_no", *columns)
        pdf = part.toPandas()
        os.makedirs(landing, exist_ok=True)
        spark.createDataFrame(pdf, raw_schema(columns)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(landing, "_tmp_" + s)
        )
        tmp = os.path.join(landing, "_tmp_" + s)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.replace(os.path.join(tmp, name), os.path.join(landing, f"{s}.parquet"))


def test_school_stream_restart(spark, sf001, scratch):
    rows = read_table(spark, sf001, "school_rows").limit(3000).cache()
    # Two sources built from the table by position, so that files arrive in two rounds.
    rows = rows.withColumn("source", F.when(F.col("row_no") % 2 == 0, "even.xlsx").otherwise("odd.xlsx"))
    aliases = read_table(spark, sf001, "place_aliases")
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    _land(spark, rows, landing, ["even.xlsx"], SCHOOL_COLUMNS)
    ingest_school_files(spark, landing, target, ckpt, aliases, files_per_trigger=1).awaitTermination()
    _land(spark, rows, landing, ["odd.xlsx"], SCHOOL_COLUMNS)
    ingest_school_files(spark, landing, target, ckpt, aliases, files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    ingest_school_files(spark, landing, target, ckpt, aliases, files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in read_school_target(spark, target).collect())
    want = sorted(set(tuple(r) for r in clean_schools(rows, aliases).collect()))
    assert got == want
    assert len(got) == len({(r[0], r[1]) for r in got})


def test_census_stream_matches_batch(spark, sf001, scratch):
    rows = read_table(spark, sf001, "census_rows").cache()
    sources = sorted(r[0] for r in rows.select("source").distinct().collect())
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    half = len(sources) // 2
    _land(spark, rows, landing, sources[:half], CENSUS_COLUMNS)
    ingest_census_files(spark, landing, target, ckpt, files_per_trigger=2).awaitTermination()
    _land(spark, rows, landing, sources[half:], CENSUS_COLUMNS)
    ingest_census_files(spark, landing, target, ckpt, files_per_trigger=2).awaitTermination()
    got = sorted(tuple(r) for r in read_census_target(spark, target).collect())
    want = sorted(tuple(r) for r in merge_city(census_counts(rows)).collect())
    assert got == want


def test_replayed_and_redelivered_batches_add_nothing(spark, sf001, scratch):
    from regiolens.streaming.ingest import process_census_batch, process_school_batch

    aliases = read_table(spark, sf001, "place_aliases")
    schools = read_table(spark, sf001, "school_rows")
    target = os.path.join(scratch, "schools")
    process_school_batch(spark, schools, 0, target, aliases)
    process_school_batch(spark, schools, 0, target, aliases)  # the same batch after a crash
    process_school_batch(spark, schools, 1, target, aliases)  # the same files delivered again
    got = sorted((tuple(r) for r in read_school_target(spark, target).collect()), key=repr)
    want = sorted(set(tuple(r) for r in clean_schools(schools, aliases).collect()), key=repr)
    assert got == want

    census = read_table(spark, sf001, "census_rows")
    ctarget = os.path.join(scratch, "census")
    for batch_id in (0, 0, 1):
        process_census_batch(spark, census, batch_id, ctarget)
    got = sorted(tuple(r) for r in read_census_target(spark, ctarget).collect())
    assert got == sorted(tuple(r) for r in merge_city(census_counts(census)).collect())
