"""Meal plans, recalls, forecasts and refreshed calories against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tests.serial_model import load
from tiffin.operators import calories, forecast, meal_plans, recall
from tiffin.plans import jobs
from tiffin.sources.tables import Tables


def test_closest_three_equals_all_threes():
    rng = random.Random(4)
    for _ in range(300):
        kcal = np.array(sorted(rng.choices(range(0, 40), k=rng.randint(0, 9))), np.int64)
        target = rng.randint(-5, 110)
        sums = [sum(c) for c in itertools.combinations(kcal.tolist(), 3) if sum(c) <= target]
        found = meal_plans.closest_three(kcal, target)
        assert (found is None) == (not sums)
        if found:
            assert len(set(found)) == 3 and kcal[list(found)].sum() == max(sums)


def test_meal_plans_are_safe_and_closest(spark):
    db = Tables(spark, tables_dir("odd"))
    few = db.menus.where("menu_id <= 12")
    known = load(tables_dir("odd"))
    kcal = {m: int(row.kcal) for m, row in known["menus"].items() if m <= 12}
    rows = meal_plans.day_meal_plans(db.customers, db.targets, db.allergies, few).collect()
    assert sorted(r.customer_id for r in rows) == sorted(c for c in known["targets"] if c in known["customers"])
    for r in rows:
        safe = [m for m in kcal if (r.customer_id, m) not in known["conflicts"]]
        best = max((t for t in (sum(kcal[m] for m in c) for c in itertools.combinations(safe, 3)) if t <= r.target_kcal), default=None)
        plan = [r.breakfast_menu_id, r.lunch_menu_id, r.dinner_menu_id]
        assert r.total_kcal == best and r.reason == (None if best is not None else "NO_PLAN")
        assert plan == [None] * 3 if best is None else len(set(plan)) == 3 and set(plan) <= set(safe) and sum(kcal[m] for m in plan) == best


def test_recall_offers_the_best_safe_dish(spark):
    folder = tables_dir("sf0.001")
    db, known = Tables(spark, folder), load(folder)
    first, last = dt.date(2025, 11, 24), dt.date(2025, 12, 7)
    recalled = db.ingredient_stock.where("stock_id % 20 = 0").select("stock_id")
    rows = recall.ingredient_recall(recalled, first, last, db.recipes, db.schedules, db.deliveries, db.menus, db.allergies).collect()
    recipes = {(r.menu_id, r.stock_id) for r in db.recipes.collect()}
    affected = {m for m, s in recipes if s % 20 == 0}
    status: dict = {}
    for d in db.deliveries.collect():
        status.setdefault(d.schedule_id, []).append((d.delivery_status or "").lower())
    expected = {}
    for s in db.schedules.where(F.col("delivery_date").between(first, last)).collect():
        if s.menu_id in affected:
            replace, best = all(x == "in_transit" for x in status.get(s.schedule_id, [])), None
            if replace and s.menu_id in known["menus"]:
                fits = [int(known["menus"][m].kcal) for m in {m for m, _ in recipes} - affected if m in known["menus"]
                        and (s.customer_id, m) not in known["conflicts"] and known["menus"][m].kcal <= known["menus"][s.menu_id].kcal]
                best = max(fits, default=None)
            expected[s.schedule_id] = ("REPLACE" if replace else "NOTIFY", best)
    assert {r.schedule_id: (r.action, r.replacement_kcal) for r in rows} == expected and {a for a, _ in expected.values()} == {"REPLACE", "NOTIFY"}
    for r in rows:
        if r.replacement_menu_id is not None:
            assert int(known["menus"][r.replacement_menu_id].kcal) == r.replacement_kcal
            assert r.replacement_menu_id not in affected and (r.customer_id, r.replacement_menu_id) not in known["conflicts"]


def test_forecast_keeps_a_weekly_pattern_and_ignores_later_orders(spark):
    as_of = dt.date(2025, 11, 24)
    orders, schedules = [], []
    for back in range(1, 85):  # dish 1 sells by the day of the week, dish 2 the same every day
        date = as_of - dt.timedelta(days=back)
        for menu_id, portions in ((1, date.weekday()), (2, 3)):
            if portions:
                orders.append((len(orders), menu_id, portions, dt.datetime.combine(date, dt.time(5))))
                schedules.append((len(orders) - 1, date))
    orders.append((9999, 2, 500, dt.datetime.combine(as_of, dt.time(0))))
    schedules.append((9999, as_of))
    found = forecast.menu_demand_forecast(
        spark.createDataFrame(orders, "order_id long, menu_id long, portions int, ordered_at timestamp_ntz"),
        spark.createDataFrame(schedules, "order_id long, delivery_date date"), spark.createDataFrame([(1,), (2,), (3,)], "menu_id long"), as_of).collect()
    assert len(found) == 21
    for r in found:
        assert abs(r.portions - {1: r.delivery_date.weekday(), 2: 3, 3: 0}[r.menu_id]) < 1e-6


def test_forecast_is_no_worse_than_the_recent_mean(spark):
    db, as_of = Tables(spark, tables_dir("sf0.01")), dt.date(2025, 11, 24)
    demand: dict = {}
    for r in (db.meal_orders.join(db.schedules.select("order_id", "delivery_date"), "order_id")
              .groupBy("menu_id", "delivery_date").agg(F.sum("portions").alias("n")).collect()):
        demand[r.menu_id, r.delivery_date] = r.n
    ours = plain = 0.0
    for r in jobs.menu_demand_forecast(spark, tables_dir("sf0.01"), as_of).collect():
        real = demand.get((r.menu_id, r.delivery_date), 0)
        mean = sum(demand.get((r.menu_id, as_of - dt.timedelta(days=d)), 0) for d in range(1, 29)) / 28
        ours, plain = ours + (r.portions - real) ** 2, plain + (mean - real) ** 2
    assert ours <= 1.15 * plain, (ours, plain)


def test_refreshed_calories_equal_a_full_recount(spark):
    db = Tables(spark, tables_dir("odd"))
    deleted = db.meal_orders.where("order_id % 7 = 0").select("order_id")
    moved = db.schedules.where("schedule_id % 5 = 0").select("schedule_id", F.lit(dt.date(2025, 12, 8)).alias("delivery_date")).distinct()
    corrected = db.menus.where("menu_id % 9 = 0").select("menu_id", (F.col("kcal") + 10).alias("kcal"))
    stored = calories.stored_daily_calories(db.meal_orders, db.schedules, db.menus)
    changes = calories.daily_calorie_changes(stored, db.meal_orders, db.schedules, db.menus, deleted, moved, corrected)
    orders = db.meal_orders.where("order_id % 7 <> 0")
    schedules = db.schedules.withColumn("delivery_date", F.when(F.col("schedule_id") % 5 == 0, F.lit(dt.date(2025, 12, 8))).otherwise(F.col("delivery_date")))
    menus = db.menus.withColumn("kcal", F.when(F.col("menu_id") % 9 == 0, F.col("kcal") + 10).otherwise(F.col("kcal")))
    assert_same_rows(calories.apply_calorie_changes(stored, changes).collect(),
                     calories.stored_daily_calories(orders, schedules, menus).collect(), "refreshed")
