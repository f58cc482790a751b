"""Loading the raw register tables and small literal tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw register tables, and the fixed lookup tables that go with them.
RAW_TABLES = ("centre_rows", "school_rows", "census_rows")
REGISTER_TABLES = (
    *RAW_TABLES,
    "place_aliases",
    "centre_patches",
    "extra_departments",
)


def _cells(columns: Sequence[str]) -> str:
    return ", ".join(f"{c} string" for c in columns)


def register_schemas() -> dict[str, str]:
    """Declared schemas (DDL) of the raw tables: string cells, ``row_no`` and ids as bigint."""
    from regiolens.plans.registers import CENSUS_COLUMNS, CENTRE_COLUMNS, SCHOOL_COLUMNS

    ddl = {
        "centre_rows": f"source string, row_no bigint, {_cells(CENTRE_COLUMNS)}",
        "school_rows": f"source string, row_no bigint, {_cells(SCHOOL_COLUMNS)}",
        "census_rows": f"source string, row_no bigint, {_cells(CENSUS_COLUMNS)}",
        "place_aliases": "kind string, alias string, canonical string",
        "centre_patches": "nombre string, column_name string, value string",
        "extra_departments": "province_id bigint, department string",
    }
    return ddl


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Raw register tables are read with their declared schema (no footer sampling job);
    other tables with the schema stored in the files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = register_schemas().get(name.removeprefix(RemoteRegisters.prefix))
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


class Registers:
    """The raw inputs of the regional model, read lazily from one folder of Parquet tables.

    ``tables`` gives some of them as DataFrames instead.
    """

    prefix = ""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name not in REGISTER_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, f"{self.prefix}{name}")
        return self._cache[name]

    def joined_with(self, other: Registers) -> Registers:
        """These registers followed by the rows of ``other``'s; the lookup tables stay."""
        return Registers(self.spark, self.folder, {t: getattr(self, t).unionByName(getattr(other, t)) for t in RAW_TABLES})


class RemoteRegisters(Registers):
    """Registers of thinly settled areas, delivered as ``remote_`` tables beside the others."""

    prefix = "remote_"


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table from literal rows, e.g. extra dimension members."""
    return spark.createDataFrame(list(rows), schema)


def range_dimension(spark: SparkSession, labels: Sequence[str], id_name: str = "id", label_name: str = "name") -> DataFrame:
    """Ids 1..n, each labelled by ``labels[id - 1]``."""
    arr = F.array(*[F.lit(x) for x in labels])
    return spark.range(1, len(labels) + 1).select(
        F.col("id").cast("int").alias(id_name), F.element_at(arr, F.col("id").cast("int")).alias(label_name)
    )
