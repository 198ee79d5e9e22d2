"""Deletes, constrained loads and replaced tables, against plain loops over the rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tiffin.operators import integrity, mutations
from tiffin.plans import jobs
from tiffin.schema import PARENTS_FIRST, RELATIONS, TABLES
from tiffin.sources import sinks
from tiffin.sources.tables import Tables


def _rows(db) -> dict[str, list[dict]]:
    return {name: [r.asDict() for r in db[name].collect()] for name in PARENTS_FIRST}


def _as_tuples(rows: list[dict], name: str) -> list[tuple]:
    return [tuple(r[c] for c in TABLES[name].names) for r in rows]


def _delete_one_by_one(state: dict[str, list[dict]], keys: set[tuple[str, int]]) -> list[tuple]:
    """Serve each listed row alone, changing `state` in place."""
    out = []
    for name in reversed(PARENTS_FIRST):
        key = TABLES[name].key
        for value in sorted({r[key] for r in state[name] if (name, r[key]) in keys}):
            naming = [(rel, [r for r in state[rel.child] if r[rel.column] == value]) for rel in RELATIONS if rel.parent == name]
            if any(rows for rel, rows in naming if rel.on_delete == "restrict"):
                out.append((name, value, "BLOCKED", 0, 0))
                continue
            counts = {"cascade": 0, "set_null": 0}
            for rel, rows in naming:
                if rel.on_delete == "cascade":
                    state[rel.child] = [r for r in state[rel.child] if r[rel.column] != value]
                elif rel.on_delete == "set_null":
                    for r in rows:
                        r[rel.column] = None
                if rows:
                    counts[rel.on_delete] += len(rows)
            state[name] = [r for r in state[name] if r[key] != value]
            out.append((name, value, "DELETED", counts["cascade"], counts["set_null"]))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_deletes_follow_the_declared_actions(spark, folder):
    db = Tables(spark, tables_dir(folder))
    state = _rows(db)
    keys = {(name, r[TABLES[name].key]) for name in PARENTS_FIRST for r in state[name]
            if r[TABLES[name].key] % 40 == 0 or r.get("customer_id") is not None and r["customer_id"] % 40 == 0}
    outcome, nxt = mutations.delete_rows(db, spark.createDataFrame(sorted(keys) + [("menus", -1)], "table_name string, row_key long"))
    expected = _delete_one_by_one(state, keys)
    assert {"BLOCKED", "DELETED"} <= {row[2] for row in expected}
    assert_same_rows(outcome.collect(), expected)
    for name in PARENTS_FIRST:
        assert_same_rows(nxt[name].collect(), _as_tuples(state[name], name), name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_constrained_load_refuses_only_bad_rows_and_their_dependants(spark, folder):
    db = Tables(spark, tables_dir(folder))
    refused, accepted = integrity.constrained_load(db)
    stored = db.replace(**accepted)
    assert integrity.check_foreign_keys(stored).count() == 0
    assert integrity.check_columns(stored).count() == 0
    broken = {(r.table_name, r.row_key) for r in integrity.check_columns(db).collect()}
    reasons = {(r.table_name, r.row_key): r.reason for r in refused.collect()}
    assert {k for k, reason in reasons.items() if reason != "MISSING_PARENT"} == broken
    state = _rows(db)
    held = {name: {r[TABLES[name].key] for r in accepted[name].collect()} for name in PARENTS_FIRST}
    for name in PARENTS_FIRST:
        for r in state[name]:
            value = r[TABLES[name].key]
            orphan = any(r[rel.column] is not None and r[rel.column] not in held[rel.parent] for rel in RELATIONS if rel.child == name)
            assert (value in held[name]) == (not orphan and (name, value) not in broken)


def test_replaced_schedules_hold_nothing_of_the_earlier_copy(spark, tmp_path):
    root = str(tmp_path / "schedules")
    schedules = Tables(spark, tables_dir("sf0.001")).schedules
    old = schedules.limit(5).withColumn("delivery_date", F.lit(dt.date(1999, 1, 1)))
    assert sinks.replace_table(spark, old, root, ["delivery_date"]).count() == 5
    per_date = jobs.replace_schedules(spark, tables_dir("sf0.001"), root)
    assert per_date.where(F.col("delivery_date") < dt.date(2000, 1, 1)).count() == 0
    assert sinks.read_current(spark, root).count() == schedules.count()


def test_tagged_dishes_conflict_and_a_second_run_changes_nothing(spark):
    menus = Tables(spark, tables_dir("odd")).menus
    first = menus.agg(F.min("menu_id")).first()[0]
    tags = spark.createDataFrame([(first, "seafood"), (-1, "nut")], "menu_id long, category string")
    tagged = mutations.tag_allergens(menus, tags)
    expected = [(*r[:4], "seafood" if r.menu_id == first else r.allergen_category, r.ingredients) for r in menus.collect()]
    assert_same_rows(tagged.collect(), expected)
    assert_same_rows(mutations.tag_allergens(tagged, tags).collect(), expected)


def test_many_deleted_keys_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(mutations, "BROADCAST_KEYS", 0)
    db = Tables(spark, tables_dir("sf0.001"))
    keys = db.meal_orders.select(F.lit("meal_orders").alias("table_name"), F.col("order_id").alias("row_key")).where("row_key % 10 = 0")
    mutations.delete_rows(db, keys)[1]["meal_orders"].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "_gone" in plan
