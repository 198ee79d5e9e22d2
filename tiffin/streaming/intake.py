"""Structured Streaming jobs over the request feeds.

Order intake keeps the tables themselves as state: every micro-batch is served against the
latest complete snapshot and writes the next one under a folder named by its batch id,
together with its outcomes. New orders, schedules and deliveries are appended: a batch
writes only its own rows, however large the tables are. A snapshot counts only once its
manifest is written, so a batch replayed after a stop finds its own snapshot and is skipped,
and a stop in the middle of a batch leaves nothing half-visible. Progress through the source
is tracked by the stream checkpoint.

Delivery confirmations keep what is due and delivered in Spark's keyed stream state
(`schedule_state`). Request validation keeps the ids it has already emitted in Spark's streaming state store
(`dropDuplicates` on request_id), partitioned by id across the cluster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import admission, confirmations, ingest
from tiffin.schema import TABLES
from tiffin.sources import sinks
from tiffin.sources.tables import Tables, table_path
from tiffin.streaming import schedule_state

# Tables to which order intake appends. It also keeps the ingredient stock, which changes as a whole.
ORDER_STATE = ["meal_orders", "schedules", "deliveries"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of `path` (a folder, or one file) with the declared schema."""
    if not _is_dir(spark, path):
        path = path[:-1] + f"[{path[-1]}]"  # a one-file glob: file sources expect folders or patterns
    reader = spark.readStream.schema(TABLES[table].struct)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class SnapshotStore:
    """Versioned table snapshots, one complete folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def published(self) -> list[int]:
        ids = []
        for name in sinks.list_dirs(self.spark, self.root):
            m = re.fullmatch(r"batch=(\d+)", name)
            if m and sinks.is_published(self.spark, f"{self.root}/{name}"):
                ids.append(int(m.group(1)))
        return sorted(ids)

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self.published() if b < batch_id]
        return earlier[-1] if earlier else None

    def read(self, batch_id: int, name: str) -> DataFrame:
        return sinks.read_published(self.spark, self.batch_dir(batch_id), name)

    def union_of(self, name: str, before: int | None = None) -> DataFrame | None:
        """What all batches, or those before batch `before`, wrote under `name`."""
        batches = [b for b in self.published() if before is None or b < before]
        if not batches:
            return None
        return self.spark.read.parquet(*[os.path.join(self.batch_dir(b), name) for b in batches])


def _not_served(store: SnapshotStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """The requests of a micro-batch whose ids no earlier batch has served."""
    served = store.union_of("outcomes", before=batch_id)
    return batch if served is None else batch.join(served.select("request_id"), "request_id", "left_anti")


def order_intake_batch(store: SnapshotStore, tables_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Serve one micro-batch of order requests against the latest snapshot.

    The batch writes its own rows and the stock. Its snapshot refers to the files of earlier
    batches and of the stored tables for the rest.
    """
    if batch_id in store.published():
        return
    db, before = Tables(store.spark, tables_dir), store.latest_before(batch_id)
    files = {name: [table_path(tables_dir, name)] for name in ORDER_STATE}
    if before is not None:
        db = db.replace(**{name: store.read(before, name) for name in [*ORDER_STATE, "ingredient_stock"]})
        files = {name: sinks.published_paths(store.spark, store.batch_dir(before), name) for name in ORDER_STATE}
    res = admission.place_orders(store.spark, db, _not_served(store, batch, batch_id))
    sinks.publish(store.spark, store.batch_dir(batch_id),
                  {"outcomes": res.outcomes, **res.new_rows, "ingredient_stock": res.stock}, extends=files)


def confirmed_deliveries(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """The whole deliveries table after all confirmations that the stream in `work_dir` has served."""
    outcomes = SnapshotStore(spark, f"{work_dir}/snapshots").union_of("outcomes")
    deliveries = Tables(spark, tables_dir).deliveries
    return deliveries if outcomes is None else confirmations.mark_delivered(deliveries, outcomes.where("reason is null"))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use the state store that keyed state needs; the session's own setting returns."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_order_intake(spark: SparkSession, tables_dir: str, work_dir: str, source: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Order admission on the order feed read as a stream; returns every outcome so far.

    `work_dir` holds the stream checkpoint and the snapshots; running again with the same
    `work_dir` resumes where the last run stopped.
    """
    store = SnapshotStore(spark, f"{work_dir}/snapshots")
    src = read_stream(spark, source or table_path(tables_dir, "order_requests"), "order_requests", max_files)
    _run(src, lambda df, bid: order_intake_batch(store, tables_dir, df, bid), f"{work_dir}/checkpoint")
    out = store.union_of("outcomes")
    return out if out is not None else spark.createDataFrame([], admission_outcome_schema())


def stream_confirmations(spark: SparkSession, tables_dir: str, work_dir: str, source: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Delivery confirmations read as a stream and applied to the delivery rows; returns every outcome.

    Each batch writes its outcomes and the delivery rows that it changes.
    """
    store, db = SnapshotStore(spark, f"{work_dir}/snapshots"), Tables(spark, tables_dir)
    src = read_stream(spark, source or table_path(tables_dir, "confirm_requests"), "confirm_requests", max_files)

    def handle(df: DataFrame, batch_id: int) -> None:
        # As in the validation of requests, a repeated batch is served again from the same state.
        df = df.persist()
        accepted = df.where("reason is null")
        changed = confirmations.mark_delivered(db.deliveries.join(accepted, "schedule_id", "left_semi"), accepted)
        sinks.publish(spark, store.batch_dir(batch_id), {"outcomes": df, "deliveries": changed})
        df.unpersist()

    with _keyed_state(spark):
        _run(schedule_state.confirm(src, db.schedules, db.deliveries), handle, f"{work_dir}/checkpoint")
    out = store.union_of("outcomes")
    return out if out is not None else spark.createDataFrame([], "request_id long, schedule_id long, reason string")


def latest_snapshot(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    store = SnapshotStore(spark, f"{work_dir}/snapshots")
    return store.read(store.published()[-1], name)


def stream_request_validation(spark: SparkSession, tables_dir: str, work_dir: str, source: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Validate the raw order feed as a stream, dropping replays across micro-batches.

    Clean rows and quarantined rows are written per batch; the result is every clean row.
    """
    src = read_stream(spark, source or table_path(tables_dir, "order_requests"), "order_requests", max_files)
    deduped = src.dropDuplicates(["request_id"])
    store = SnapshotStore(spark, f"{work_dir}/snapshots")

    def handle(df: DataFrame, batch_id: int) -> None:
        # A batch repeated after a stop is evaluated again, since its de-duplication state must be
        # committed too, and writes the same rows to its own folder.
        df = df.persist()
        clean, quarantine = ingest.validate_order_requests(df)
        sinks.publish(spark, store.batch_dir(batch_id), {"order_requests": clean, "quarantine": quarantine})
        df.unpersist()

    _run(deduped, handle, f"{work_dir}/checkpoint")
    out = store.union_of("order_requests")
    return out if out is not None else spark.createDataFrame([], TABLES["order_requests"].struct)


def admission_outcome_schema() -> str:
    return ("request_id long, reason string, delivery_date date, courier_id long, total_price long, "
            "order_id long, schedule_id long, delivery_id long")
