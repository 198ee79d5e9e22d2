"""Typed scans fill absent columns and refuse wrong types; changed keys reach every table that names them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tiffin.operators import mutations
from tiffin.schema import RELATIONS, TABLES
from tiffin.sources import sinks
from tiffin.sources.tables import SchemaMismatch, Tables, load_table


def test_absent_columns_get_their_defaults_and_nulls_stay(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, 7)], "stock_id long, quantity int")
    rows.write.parquet(f"{tmp_path}/ingredient_stock.parquet")
    found = load_table(spark, str(tmp_path), "ingredient_stock").orderBy("stock_id")
    assert found.dtypes == [(c.name, c.dtype.simpleString()) for c in TABLES["ingredient_stock"].columns]
    assert [(r.quantity, r.loose_grams, r.unit) for r in found.collect()] == [(None, 0, None), (7, 0, None)]


@pytest.mark.parametrize("kind", ["string", "double", "decimal(10,0)"])
def test_a_column_of_another_type_fails_the_load(spark, tmp_path, kind):
    spark.range(3).select("id", F.lit("5").cast(kind).alias("kcal")).withColumnRenamed("id", "menu_id").write.parquet(f"{tmp_path}/menus.parquet")
    with pytest.raises(SchemaMismatch, match="menus.kcal"):
        load_table(spark, str(tmp_path), "menus")


def test_changed_menu_ids_reach_all_children(spark):
    db = Tables(spark, tables_dir("sf0.001"))
    mapping = db.menus.where("menu_id % 2 = 0").select(F.col("menu_id").alias("old_id"), (F.col("menu_id") + 100_000).alias("new_id"))
    changed = mutations.rekey(db, "menus", mapping)
    assert set(changed) == {"menus", *(r.child for r in RELATIONS if r.parent == "menus")}
    known = {r.menu_id for r in db.menus.select("menu_id").collect()}
    for name, table in changed.items():
        key = TABLES[name].key
        before = {r[0]: r[1] for r in db[name].where("menu_id is not null").select(key, F.col("menu_id").alias("_m")).collect()}
        after = {r[0]: r[1] for r in table.where("menu_id is not null").select(key, F.col("menu_id").alias("_m")).collect()}
        if name == "menus":
            assert set(after) == {m + 100_000 if m % 2 == 0 else m for m in known}
        else:
            assert after == {k: m + 100_000 if m % 2 == 0 and m in known else m for k, m in before.items()}


def test_appended_rows_leave_the_stored_files_alone(spark, tmp_path):
    orders = Tables(spark, tables_dir("sf0.001")).meal_orders
    orders.write.parquet(f"{tmp_path}/stored")
    new = orders.limit(3).withColumn("order_id", F.col("order_id") + 1_000_000)
    sinks.publish(spark, f"{tmp_path}/run", {"meal_orders": new}, extends={"meal_orders": [f"{tmp_path}/stored"]})
    assert spark.read.parquet(f"{tmp_path}/run/meal_orders").count() == 3
    assert sinks.read_published(spark, f"{tmp_path}/run", "meal_orders").count() == orders.count() + 3
    for _ in range(2):
        sinks.replace_table(spark, new, f"{tmp_path}/table")
    assert [path.rsplit("/", 1)[1] for path in sinks.earlier_versions(spark, f"{tmp_path}/table")] == ["version-000001"]
