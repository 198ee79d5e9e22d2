"""Streaming jobs equal their batch versions, whatever the batch boundaries, and survive a restart."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tiffin.plans import jobs
from tiffin.sources import sinks
from tiffin.streaming import intake, schedule_state


def _split_source(spark, folder: str, table: str, time_col: str, parts: int) -> list[str]:
    """Write the table as `parts` files by time range, each in its own staging folder."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    edges = df.selectExpr(f"percentile_approx(unix_micros(cast({time_col} as timestamp)), "
                          f"array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    bounds = [None, *edges, None]
    out = []
    base = tempfile.mkdtemp(prefix="tiffin-src-")
    key = F.expr(f"unix_micros(cast({time_col} as timestamp))")
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (key > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (key <= bounds[i + 1])
        path = os.path.join(base, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _stage(spark, parts: list[str], upto: int, src: str) -> None:
    """Make the first `upto` part files visible in the stream source folder."""
    os.makedirs(src, exist_ok=True)
    for i in range(upto):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                target = os.path.join(src, f"p{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(parts[i], name), target)


def test_order_intake_single_batch_equals_place_orders(spark):
    d = tables_dir("sf0.001")
    streamed = intake.stream_order_intake(spark, d, tempfile.mkdtemp(prefix="tiffin-stream-"))
    batch = jobs.place_orders(spark, d)
    assert_same_rows(streamed.collect(), batch.collect(), "stream_order_intake")


def test_order_intake_restart_equals_uninterrupted(spark):
    d = tables_dir("sf0.001")
    parts = _split_source(spark, d, "order_requests", "requested_at", 3)
    full_src = tempfile.mkdtemp(prefix="tiffin-src-all-")
    _stage(spark, parts, 3, full_src)
    uninterrupted = intake.stream_order_intake(spark, d, tempfile.mkdtemp(prefix="w-"), source=full_src, max_files=1)
    src = tempfile.mkdtemp(prefix="tiffin-src-inc-")
    work = tempfile.mkdtemp(prefix="w-")
    _stage(spark, parts, 1, src)
    intake.stream_order_intake(spark, d, work, source=src, max_files=1)
    _stage(spark, parts, 3, src)
    resumed = intake.stream_order_intake(spark, d, work, source=src, max_files=1)
    assert_same_rows(resumed.collect(), uninterrupted.collect(), "restart")
    ids = [r.request_id for r in resumed.collect()]
    assert len(ids) == len(set(ids))
    stock_a = intake.latest_snapshot(spark, work, "ingredient_stock").collect()
    full_work = tempfile.mkdtemp(prefix="w-")
    intake.stream_order_intake(spark, d, full_work, source=full_src, max_files=1)
    assert_same_rows(stock_a, intake.latest_snapshot(spark, full_work, "ingredient_stock").collect(), "stock")


@pytest.mark.parametrize("max_files", [None, 1])
def test_confirmations_stream(spark, max_files):
    d = tables_dir("sf0.001")
    if max_files is None:
        streamed = intake.stream_confirmations(spark, d, tempfile.mkdtemp(prefix="w-"))
        assert_same_rows(streamed.collect(), jobs.confirm_deliveries(spark, d).collect(), "confirmations")
        return
    parts = _split_source(spark, d, "confirm_requests", "confirmed_at", 3)
    src = tempfile.mkdtemp(prefix="tiffin-src-")
    work = tempfile.mkdtemp(prefix="w-")
    _stage(spark, parts, 2, src)
    intake.stream_confirmations(spark, d, work, source=src, max_files=1)
    _stage(spark, parts, 3, src)
    streamed = intake.stream_confirmations(spark, d, work, source=src, max_files=1)
    # Time-ordered files make every batch boundary a point in serving order, so the
    # result equals the batch job.
    assert_same_rows(streamed.collect(), jobs.confirm_deliveries(spark, d).collect(), "confirmations-split")


def test_confirmations_survive_a_stop_at_any_point(spark, monkeypatch):
    """The stream stops between the files of a batch, and once more after a batch is published but not recorded."""
    d = tables_dir("sf0.001")
    parts = _split_source(spark, d, "confirm_requests", "confirmed_at", 2)
    src, work = tempfile.mkdtemp(prefix="tiffin-src-"), tempfile.mkdtemp(prefix="w-")
    _stage(spark, parts, 1, src)

    def stopped(spark, run_dir, frames):
        sinks.write_table(frames["outcomes"], os.path.join(run_dir, "outcomes"))
        raise RuntimeError("stopped before the manifest")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "publish", stopped)
        with pytest.raises(Exception, match="stopped before the manifest"):
            intake.stream_confirmations(spark, d, work, source=src, max_files=1)
    intake.stream_confirmations(spark, d, work, source=src, max_files=1)
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(work, "checkpoint", "commits", name))
    _stage(spark, parts, 2, src)
    streamed = intake.stream_confirmations(spark, d, work, source=src, max_files=1)
    assert_same_rows(streamed.collect(), jobs.confirm_deliveries(spark, d).collect(), "outcomes")
    after = intake.confirmed_deliveries(spark, d, work)
    assert_same_rows(after.collect(), jobs.deliveries_after_confirmation(spark, d).collect(), "deliveries")
    written = spark.read.parquet(os.path.join(work, "snapshots", "batch=*", "deliveries"))
    assert 0 < written.count() <= 2 * streamed.where("reason is null").count() < after.count()


class _State:
    """A list held in memory in place of Spark's state store."""

    def __init__(self):
        self.rows = []

    def getListState(self, name, schema):
        return _State()

    def get(self):
        return iter(self.rows)

    def appendList(self, rows):
        self.rows += rows


def test_a_page_of_schedules_is_served_in_order_of_time():
    """Requests come in any order and in parts; batches and repeated schedules equal a plain loop."""
    rnd = random.Random(5)
    for _ in range(30):
        stored = pd.DataFrame({"schedule_id": range(6), "due": [rnd.randrange(4) for _ in range(6)], "delivered": [i == 0 for i in range(6)]})
        page = schedule_state.ConfirmPage()
        page.init(_State())
        page.handleInitialState((0,), stored, None)
        due, done, request = dict(zip(stored.schedule_id, stored.due)), {0}, 0
        for _ in range(3):
            batch = pd.DataFrame([(rnd.randrange(5), request + i, rnd.randrange(8)) for i in range(12)], columns=["at", "request_id", "schedule_id"])
            batch["day"], request = batch["at"], request + 12
            expected = {}
            for at, rid, schedule, day in sorted(batch.itertuples(index=False, name=None)):
                if schedule not in due:
                    expected[rid] = "SCHEDULE_NOT_FOUND"
                elif due[schedule] > day:
                    expected[rid] = "FUTURE_DELIVERY"
                else:
                    expected[rid] = "ALREADY_DELIVERED" if schedule in done else None
                    done.add(schedule)
            served = pd.concat(page.handleInputRows((0,), iter([batch[:5], batch[5:]]), None))
            assert len(served) == 12 and dict(zip(served.request_id, served.reason.where(served.reason.notna(), None))) == expected


def test_request_validation_stream(spark):
    d = tables_dir("odd")
    parts = _split_source(spark, d, "order_requests", "requested_at", 3)
    src = tempfile.mkdtemp(prefix="tiffin-src-")
    work = tempfile.mkdtemp(prefix="w-")
    _stage(spark, parts, 1, src)
    intake.stream_request_validation(spark, d, work, source=src, max_files=1)
    _stage(spark, parts, 3, src)
    streamed = intake.stream_request_validation(spark, d, work, source=src, max_files=1)
    assert_same_rows(streamed.collect(), jobs.validate_order_requests(spark, d).collect(), "validation")


def test_request_validation_restarts_after_a_stop_before_the_commit(spark):
    """The last batch is published, but the stream stopped before it recorded the batch as done."""
    d = tables_dir("odd")
    parts = _split_source(spark, d, "order_requests", "requested_at", 3)
    src, work = tempfile.mkdtemp(prefix="tiffin-src-"), tempfile.mkdtemp(prefix="w-")
    _stage(spark, parts, 2, src)
    intake.stream_request_validation(spark, d, work, source=src, max_files=1)
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    _stage(spark, parts, 3, src)
    streamed = intake.stream_request_validation(spark, d, work, source=src, max_files=1)
    assert_same_rows(streamed.collect(), jobs.validate_order_requests(spark, d).collect(), "validation")
