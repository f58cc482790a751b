"""Line deduplication: every line that an earlier document has is dropped.

Documents arrive in batches.  Hashes of all lines seen so far are kept in runs: tables bucketed and sorted
by hash, on levels.  A batch is merged against run after run, which leaves the hashes that none of
them holds; these become a new run on the first level.  ``FAN_OUT`` runs of one level are merged into one on
the next, so there are few runs however many batches have come, and a hash is rewritten once per level.

A run is read in its buckets, so only the batch is shuffled.  Texts aren't: the places of repeated lines are
found from hashes, and go back to the documents as lists.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.session import job_output_dir, materialize, remove_at_exit

FAN_OUT = 4
MIN_LENGTH = 10
BATCHES = 6

SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Two hashes of 64 bits, as one would confuse some lines of a very large corpus.
KEY = ["key", "key2"]


class LineRuns:
    """The lines seen so far, as ``key, key2, doc``: their hashes and the first document that has them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        path = job_output_dir(self.spark, f"tables/{name}")
        remove_at_exit(self.spark, path)
        writer = keys.write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", path)
        writer.saveAsTable(name)
        return name

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``key, key2, doc``, none of whose documents comes before those of earlier batches."""
        new = lines.groupBy(*KEY).agg(F.min("doc").alias("doc"))
        for name in self.names():
            new = new.join(self.spark.table(name).hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._write(new))
        for level, names in enumerate(self.levels):
            if len(names) == FAN_OUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._union(names).repartition(self.buckets, *KEY)))
                self.levels[level] = []

    def names(self) -> list[str]:
        """Tables of all runs, the largest first."""
        return [name for names in reversed(self.levels) for name in names]

    def _union(self, names: list[str]) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, [self.spark.table(name) for name in names])

    def table(self) -> DataFrame:
        """All lines seen, each once."""
        return self._union(self.names())


def _bounds(docs: DataFrame, batches: int) -> list[int]:
    """The first documents of all batches but the first, which share the documents about equally."""
    shares = [n / batches for n in range(1, batches)] or [1.0]
    return sorted(set(docs.agg(F.percentile_approx("doc", shares, 1000)).first()[0] or []))


def _kept(lines: Column, cut: Column) -> Column:
    """``lines`` without those at the places in ``cut`` (ascending, from 0), in time that grows with their number."""
    edges = F.concat(F.array(F.lit(-1)), cut, F.array(F.size(lines)))
    between = F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1).alias("after"), F.slice(edges, 2, F.size(edges) - 1).alias("before"))
    return F.flatten(F.transform(between, lambda gap: F.slice(lines, gap["after"] + 2, gap["before"] - gap["after"] - 1)))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id has too.

    Lines are compared without white space at their ends and with A to Z in lower case; those of fewer than
    ``min_length`` code points then always stay.  ``text_col`` keeps the other lines as they are.  Adds
    ``n_lines``, their number before, and ``n_dropped``.  ``id_col`` is an integer.  Rows with equal ids are one
    document, so they keep lines that they share; a null id counts as the largest.  A null text is one empty line.
    """
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1))
    text = F.coalesce(text_col, F.lit(""))
    named = docs.select(doc.alias("doc"), text.alias("text"))
    bounds = _bounds(named, batches)
    batch = functools.reduce(lambda before, bound: before + (F.col("doc") >= bound).cast("int"), bounds, F.lit(0))
    line = F.btrim("line", F.lit(SPACE))
    lines = materialize(
        named.select("doc", F.xxhash64("text").alias("version"), F.posexplode(F.split(F.translate("text", UPPER, UPPER.lower()), "\n")).alias("at", "line"))
        .select("doc", "version", "at", line.alias("line")).filter(F.length("line") >= min_length)
        .select("doc", "version", "at", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"), batch.alias("batch")),
        "lines",
        partition_by=["batch"],
    )
    runs = LineRuns(docs.sparkSession)
    for number in range(len(bounds) + 1):
        runs.add(lines.filter(F.col("batch") == number))
    # A frequent line is spread over many tasks, as the document is part of the key.
    repeated = lines.join(runs.table(), [*KEY, "doc"], "left_anti")
    cuts = repeated.groupBy("doc", "version").agg(F.sort_array(F.collect_set("at")).alias("cut"))
    split = docs.select(F.struct(*docs.columns).alias("row"), doc.alias("doc"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"))
    joined = split.join(cuts, ["doc", "version"], "left")
    kept = F.when(F.col("cut").isNull(), F.col("lines")).otherwise(_kept(F.col("lines"), F.col("cut")))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return joined.select(
        *others, F.array_join(kept, "\n").alias(text_col), F.size("lines").alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).alias("n_dropped"),
    )
