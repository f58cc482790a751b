"""Incremental ingestion of arriving register and census files (Structured Streaming).

Both jobs read a landing folder as a file stream and process each micro-batch
with ``foreachBatch``; progress lives in the stream's checkpoint folder, so a
restarted job resumes with the first unprocessed file.

Exactly-once output without unbounded streaming state:

* each batch writes only partitions ``source=<file>/batch_id=<n>`` with dynamic
  partition overwrite, so replaying batch ``n`` after a crash rewrites the same
  partitions instead of appending twice;
* rows (or files) already written by earlier batches are removed by an
  anti-join against the target's folders of the sources in the batch, so a file
  delivered again is not ingested twice and a batch never lists the whole target.

School register: :func:`ingest_school_files` appends cleaned ordinary-modality
rows, one row per (source, row_no).  Census: :func:`ingest_census_files`
flattens each arriving file on its own; rows of ordinary areas are appended and
the city's districts are kept as per-file partial sums per age (at most one row
per file and age), which add up to the merged city rows whenever they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from regiolens.plans import registers as R

SCHOOL_OUTPUT = (
    "source", "row_no", "school_id", "name", "province", "department",
    "level_1", "level_2", "level_3", "level_4", "level_5", "level_6", "level_7",
)


def raw_schema(columns: Sequence[str]) -> StructType:
    """Declared schema of a raw register file: source, row_no, then string cells."""
    return StructType(
        [StructField("source", StringType()), StructField("row_no", LongType())]
        + [StructField(c, StringType()) for c in columns]
    )


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _batch_sources(batch: DataFrame) -> list[str]:
    # Bounded by the files of one trigger (maxFilesPerTrigger), never by rows.
    return [r[0] for r in batch.select("source").distinct().collect()]


# Characters that Spark writes as %XX in the name of a partition's folder.
_ESCAPED = "\"#%'*/:=?\\{[]^\x7f"


def _partition_folder(source: str) -> str:
    return "source=" + "".join(f"%{ord(c):02X}" if c in _ESCAPED or c < " " else c for c in source)


def _earlier(
    spark: SparkSession, path: str, schema: StructType, batch_id: int, sources: list[str], above: Sequence[str] = ("",)
) -> DataFrame | None:
    """Rows written by earlier batches for ``sources``, or None if there are none.

    ``above`` lists the folders that stand between the target and those of its sources.
    """
    folders = [f"{path}/{kind}{_partition_folder(source)}" for kind in above for source in sources]
    written = [folder for folder in folders if folder_exists(spark, folder)]
    if not written:
        return None
    df = spark.read.schema(schema).option("basePath", path).parquet(*written)
    return df.filter(F.col("batch_id") < batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: Sequence[str] = ("source",)) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---- school register -----------------------------------------------------------------


def school_target_schema() -> StructType:
    """Schema of the cleaned register written by the school stream."""

    def kind(c: str):
        if c in ("row_no", "school_id"):
            return LongType()
        return IntegerType() if c.startswith("level_") else StringType()

    return StructType([StructField(c, kind(c)) for c in SCHOOL_OUTPUT] + [StructField("batch_id", LongType())])


def ingest_school_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    place_aliases: DataFrame,
    files_per_trigger: int = 16,
    available_now: bool = True,
):
    """Start the school-register stream from Parquet files in ``landing`` into ``target``.

    Returns the started :class:`StreamingQuery`; with ``available_now`` it stops
    after every file present has been processed.
    """
    schema = raw_schema(R.SCHOOL_COLUMNS)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    def process(batch: DataFrame, batch_id: int) -> None:
        process_school_batch(spark, batch, batch_id, target, place_aliases)

    return _start(stream, process, checkpoint, available_now)


def process_school_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, target: str, place_aliases: DataFrame
) -> None:
    """Clean one micro-batch of raw school rows into ``target``; replaying a batch id is harmless."""
    cleaned = R.clean_schools(batch, place_aliases).dropDuplicates(["source", "row_no"])
    earlier = _earlier(spark, target, school_target_schema(), batch_id, _batch_sources(batch))
    if earlier is not None:
        cleaned = cleaned.join(earlier.select("source", "row_no"), ["source", "row_no"], "left_anti")
    _write_batch(cleaned, target, batch_id)


def read_school_target(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned register the school stream has written so far."""
    if not folder_exists(spark, target):
        return spark.createDataFrame([], school_target_schema()).select(*SCHOOL_OUTPUT)
    return spark.read.schema(school_target_schema()).parquet(target).select(*SCHOOL_OUTPUT)


# ---- census --------------------------------------------------------------------------

_PARTS_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("area", StringType()),
        StructField("department", StringType()),
        StructField("age", IntegerType()),
        StructField("population", LongType()),
        StructField("source", StringType()),
        StructField("batch_id", LongType()),
    ]
)


def _census_parts(batch: DataFrame) -> DataFrame:
    """Flatten the files of a batch.

    ``kind = 'area'`` rows are ordinary areas, passed through; ``kind = 'city'``
    rows are the city's districts summed per file and age.
    """
    counts = R.census_counts(batch)
    is_city = F.col("area").eqNullSafe(F.lit(R.CITY_AREA))
    areas = counts.filter(~is_city).withColumn("kind", F.lit("area"))
    per_file = counts.filter(is_city).groupBy("area", "department", "age", "source")
    city = per_file.agg(F.sum("population").alias("population"))
    return areas.unionByName(city.withColumn("kind", F.lit("city")))


def ingest_census_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 16,
    available_now: bool = True,
):
    """Start the census stream: each arriving Parquet file (one whole source) is flattened on its own.

    ``target`` holds ordinary area rows and the city's per-file sums; :func:`read_census_target`
    merges the latter.
    """
    schema = raw_schema(R.CENSUS_COLUMNS)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_census_batch(spark, batch, batch_id, target)

    return _start(stream, process, checkpoint, available_now)


def process_census_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Flatten one micro-batch of whole census files into ``target``; replaying a batch id is harmless."""
    sources = _batch_sources(batch)
    earlier = _earlier(spark, target, _PARTS_SCHEMA, batch_id, sources, above=("kind=area/", "kind=city/"))
    if earlier is not None:
        batch = batch.join(earlier.select("source").distinct(), "source", "left_anti")
    # Partitioned by kind first: merging the city reads only the city's partitions.
    _write_batch(_census_parts(batch), target, batch_id, partitions=("kind", "source"))


def read_census_target(spark: SparkSession, target: str) -> DataFrame:
    """Flattened census so far: ordinary areas plus the merged city rows."""
    if not folder_exists(spark, target):
        return spark.createDataFrame([], "area string, department string, age int, population bigint")
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(target)
    columns = ["area", "department", "age", "population"]
    areas = parts.filter(F.col("kind") == F.lit("area")).select(columns)
    return areas.unionByName(R.merge_city(parts.filter(F.col("kind") == F.lit("city")).select(columns)))
