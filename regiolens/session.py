"""Session settings the jobs are designed for.

The jobs never hint a broadcast of a table whose size grows with the data.
Instead they rely on adaptive query execution: a join side is broadcast only
when its measured shuffle output is below the adaptive threshold, otherwise the
join stays a sort-merge join, and a skewed join key (one department can hold a
large share of all school rows) is split by the skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Set the runtime SQL options above on an existing session."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """The library's folder under the session's checkpoint folder.

    On a local master without a checkpoint folder, one is created in the system
    temporary folder and set on the session; on a cluster the shared folder must
    be configured (``spark.checkpoint.dir``).
    """
    import tempfile

    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="regiolens-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_dir(spark) or root
    return f"{root.rstrip('/')}/regiolens"


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    import uuid

    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, folder: str, name: str) -> str:
    """The lasting folder of an output table: the same for every run over the input tables in ``folder``.

    ``<checkpoint folder>/regiolens/output/<last part of folder>-<its checksum>/<name>``.
    """
    import posixpath
    import zlib

    source = folder.rstrip("/")
    return f"{work_dir(spark)}/output/{posixpath.basename(source)}-{zlib.crc32(source.encode()):08x}/{name}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove ``path``, which this run writes, when the Spark application ends."""
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path``, replacing what an earlier run left there, and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used for tables several outputs share (cleaned registers, the keyed
    geography): they are computed once, ids agree everywhere, later plans start
    from files (column pruning, filter pushdown, exact sizes for join planning)
    and a lost executor never replays the lineage that built them.  The table is
    removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = job_output_dir(spark, f"tables/{name}")
    saved = save_table(df, path, partition_by)
    remove_at_exit(spark, path)
    return saved
