"""Writing table snapshots.

A run writes its tables under one new folder and only then writes a small manifest. A
reader trusts a run folder only when the manifest is complete, so the tables of one run
become visible together or not at all. Nothing is updated in place.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.schema import TABLES
from tiffin.sources.tables import conform

MANIFEST = "_manifest"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite `path` with `df` as Parquet, optionally laid out by `partition_by` columns.

    Rows are gathered by those columns first, so that not every task writes a file for each
    value. Spark splits values with very many rows.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def publish(spark: SparkSession, run_dir: str, frames: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None, extends: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write every frame to `<run_dir>/<name>`, then the manifest that makes the run visible.

    `extends` names the stored files that a table already has. The frame then holds only the
    rows to append; those files stay where they are and belong to the published table.
    """
    paths = {}
    for name, df in frames.items():
        paths[name] = write_table(df, os.path.join(run_dir, name), (partition_by or {}).get(name))
    parts = [*paths.items(), *((name, path) for name, stored in (extends or {}).items() for path in stored)]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType())])
    spark.createDataFrame(sorted(parts), schema).coalesce(1) \
        .write.mode("overwrite").json(os.path.join(run_dir, MANIFEST))
    return paths


def is_published(spark: SparkSession, run_dir: str) -> bool:
    return _fs_exists(spark, os.path.join(run_dir, MANIFEST, "_SUCCESS"))


def published_paths(spark: SparkSession, run_dir: str, name: str) -> list[str]:
    """Where the rows of table `name` of a complete run are stored; an incomplete run is an error."""
    if not is_published(spark, run_dir):
        raise FileNotFoundError(f"{run_dir} has no complete manifest")
    manifest = spark.read.schema("table_name string, path string").json(os.path.join(run_dir, MANIFEST))
    return sorted(row.path for row in manifest.where(F.col("table_name") == name).collect())


def read_published(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """Read table `name` of a complete run, with the files that it extends."""
    paths = published_paths(spark, run_dir, name)
    if len(paths) == 1:
        return spark.read.parquet(paths[0])
    return reduce(DataFrame.unionByName, (conform(spark.read.parquet(path), TABLES[name]) for path in paths))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`; none if it does not exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.removeprefix("version-")) for n in list_dirs(spark, root) if n.startswith("version-"))


def replace_table(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table stored under `root` by `df`, and return it as stored.

    The rows become a new version, to which readers switch once it is complete. Nothing of
    an earlier version is read from then on. Its files stay, since a reader may still be at
    work on them; `earlier_versions` lists what the owner of the storage can remove.
    """
    number = max(_versions(spark, root), default=0) + 1
    publish(spark, f"{root}/version-{number:06d}", {"rows": df}, {"rows": partition_by or []})
    return read_current(spark, root)


def earlier_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the versions before the latest complete one of the table stored under `root`."""
    versions = [f"{root}/version-{number:06d}" for number in _versions(spark, root)]
    complete = [i for i, path in enumerate(versions) if is_published(spark, path)]
    return versions[:complete[-1]] if complete else []


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of the table stored under `root`."""
    for number in reversed(_versions(spark, root)):
        if is_published(spark, f"{root}/version-{number:06d}"):
            return read_published(spark, f"{root}/version-{number:06d}", "rows")
    raise FileNotFoundError(f"{root} has no complete version")
