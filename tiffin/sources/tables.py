"""Typed scans of the declared tables.

A table is read with its declared column names and types. Columns missing from the file
get their declared default (or null); a present column must be readable as its declared
type without loss, otherwise the load fails. Values are never altered.
"""

from __future__ import annotations

import os

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.schema import TABLES, Table

# Widenings that never lose information; anything else is an unreadable type.
_SAFE_WIDENING = {
    (T.ByteType, T.IntegerType), (T.ShortType, T.IntegerType),
    (T.ByteType, T.LongType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
}


# Ascending ids shrink to a tenth and less when stored or shuffled. By those sizes alone Spark would
# broadcast tables of many million keys and gather tens of millions of rows in one task.
STORED_TO_MEMORY = 10.0
SHUFFLED_PER_TASK = 2 << 20


class SchemaMismatch(TypeError):
    """A stored column cannot be read as its declared type."""


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    if isinstance(found, T.TimestampType) and isinstance(declared, T.TimestampNTZType):
        return True
    return (type(found), type(declared)) in _SAFE_WIDENING


def conform(df: DataFrame, spec: Table) -> DataFrame:
    """Project `df` onto the declared columns of `spec`: cast, fill defaults, reorder."""
    found = {f.name: f.dataType for f in df.schema.fields}
    cols: list[SparkColumn] = []
    for col in spec.columns:
        if col.name in found:
            if not _readable(found[col.name], col.dtype):
                raise SchemaMismatch(
                    f"{spec.name}.{col.name}: stored as {found[col.name].simpleString()}, "
                    f"declared {col.dtype.simpleString()}")
            cols.append(F.col(col.name).cast(col.dtype).alias(col.name))
        else:
            cols.append(F.lit(col.default).cast(col.dtype).alias(col.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def size_by_rows(spark: SparkSession) -> None:
    """Set the session to size broadcasts and tasks for rows that take far more memory than disk."""
    spark.conf.set("spark.sql.sources.fileCompressionFactor", str(STORED_TO_MEMORY))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLED_PER_TASK))


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one declared table from `<tables_dir>/<name>.parquet`."""
    size_by_rows(spark)
    return conform(spark.read.parquet(table_path(tables_dir, name)), TABLES[name])


class Tables:
    """Lazy access to the declared tables of one folder; each is scanned once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this set with some tables swapped for new snapshots."""
        other = Tables(self.spark, self.tables_dir)
        other._cache = {**self._cache, **frames}
        return other


def typed_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of every declared table after the typed scan."""
    parts = []
    for name, spec in TABLES.items():
        df = load_table(spark, tables_dir, name)
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.count(F.lit(1)).alias("rows"),
                               F.lit(len(spec.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
