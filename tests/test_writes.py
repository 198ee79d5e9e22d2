"""Jobs that write tables publish complete, consistent runs."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tiffin.plans import jobs
from tiffin.session import checkpoint_root, scratch_dir
from tiffin.sources import sinks
from tiffin.sources.tables import Tables


def test_dispatch_writes_one_schedule_and_delivery_per_dispatched_request(spark):
    d = tables_dir("sf0.001")
    folders = checkpoint_root(spark).replace("file:", "") + "/dispatch_orders-*"
    earlier = set(glob.glob(folders))
    out = jobs.dispatch_orders(spark, d)
    run = max(set(glob.glob(folders)) - earlier, key=lambda p: len(glob.glob(p + "/*")))
    assert sinks.is_published(spark, run)
    sched = spark.read.parquet(run + "/new_schedules")
    deliv = spark.read.parquet(run + "/new_deliveries")
    n = out.where(F.col("reason").isNull()).count()
    assert sched.count() == deliv.count() == n
    assert sched.select("schedule_id").distinct().count() == n
    assert deliv.join(sched, "schedule_id").count() == n
    db = Tables(spark, d)
    assert sched.agg(F.min("schedule_id")).first()[0] > db.schedules.agg(F.max("schedule_id")).first()[0]
    assert deliv.agg(F.min("delivery_id")).first()[0] > db.deliveries.agg(F.max("delivery_id")).first()[0]
    assert deliv.where(F.col("delivery_status") != "in_transit").count() == 0


def test_place_orders_publishes_four_tables_together(spark):
    d = tables_dir("sf0.001")
    run = scratch_dir(spark, "shared-run")
    outcomes = jobs.place_orders(spark, d, run)
    assert sinks.is_published(spark, run)
    accepted = outcomes.where(F.col("reason").isNull()).count()
    db = Tables(spark, d)
    orders = sinks.read_published(spark, run, "meal_orders")
    assert orders.count() == db.meal_orders.count() + accepted
    assert sinks.read_published(spark, run, "schedules").count() == db.schedules.count() + accepted
    assert sinks.read_published(spark, run, "deliveries").count() == db.deliveries.count() + accepted
    assert sinks.read_published(spark, run, "ingredient_stock").count() == db.ingredient_stock.count()
    assert jobs.stock_after_admission(spark, d, run).count() == db.ingredient_stock.count()
    assert outcomes.inputFiles() == jobs.place_orders(spark, d, run).inputFiles() != jobs.place_orders(spark, d).inputFiles()


def test_append_orders_keeps_prices_beyond_32_bits(spark, tmp_path):
    db = Tables(spark, tables_dir("sf0.001"))
    menus = db.menus.withColumn("price", F.lit(2_000_000_000).cast("int"))
    for name, table in (("menus", menus), ("meal_orders", db.meal_orders), ("order_requests", db.order_requests)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    most = jobs.append_orders(spark, str(tmp_path)).agg(F.max("total_price")).first()[0]
    assert most >= 4_000_000_000
