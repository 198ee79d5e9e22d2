"""Reading the corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import scratch_dir

# Rows that Spark hands to Python at once. Texts can be long, and each batch is held whole on both sides.
BATCH_ROWS = 500

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_small_batches(texts: DataFrame) -> DataFrame:
    """`texts` itself, after the session is set to hand long texts to Python in small batches."""
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return texts


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks it ran, and later scans
    read just the columns they need.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

