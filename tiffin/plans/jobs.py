"""Runnable jobs: each reads the declared tables of one folder and returns its result.

Every job has the signature `(spark, tables_dir, ...)` with keyword parameters for its
report day or other settings. Jobs that must leave files behind write them under a new
folder of the session's checkpoint root and return the main result read back from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import (
    admission,
    allergens,
    calories,
    confirmations,
    dispatch,
    forecast,
    ingest,
    integrity,
    inventory,
    meal_plans,
    mutations,
    nutrition,
    recall,
    replay,
    reports,
    requests,
)
from tiffin.functions.sizing import bucket_count, materialize
from tiffin.schema import MENU_MACROS
from tiffin.session import checkpoint_root, scratch_dir
from tiffin.sources import sinks
from tiffin.sources.tables import Tables, conform, table_path, typed_load_summary

# The report day of the bundled snapshot: the history ends the evening before.
REPORT_DATE = dt.date(2025, 12, 1)


def _db(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _daily(db: Tables) -> DataFrame:
    return calories.daily_calories(db.meal_orders, db.schedules, db.menus)


def _daily_requested(db: Tables) -> DataFrame:
    return requests.daily_calories_on_requested_dates(db.order_requests, db.meal_orders, db.schedules, db.menus)


# --- load -----------------------------------------------------------------------------

def typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_load_summary(spark, tables_dir)


# --- nutrition ------------------------------------------------------------------------

def nutrition_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nutrition.nutrition_targets(_db(spark, tables_dir).customers)


def stale_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return nutrition.stale_targets(db.customers, db.targets)


def daily_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(_db(spark, tables_dir))


def daily_nutrition_report(spark: SparkSession, tables_dir: str,
                           report_date: dt.date = REPORT_DATE) -> DataFrame:
    db = _db(spark, tables_dir)
    return calories.daily_nutrition_report(db.customers, db.targets, _daily(db), report_date)


def nutrition_messages(spark: SparkSession, tables_dir: str, report_date: dt.date = REPORT_DATE, days: int = 2) -> DataFrame:
    """Readable nutrition message of every customer for `days` days from `report_date`."""
    db = _db(spark, tables_dir)
    dates = [report_date + dt.timedelta(days=n) for n in range(days)]
    reports_ = [calories.daily_nutrition_report(db.customers, db.targets, _daily(db), d) for d in dates]
    return calories.nutrition_messages(reduce(DataFrame.unionByName, reports_))


def macro_intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    macros = conform(spark.read.parquet(table_path(tables_dir, MENU_MACROS.name)), MENU_MACROS)
    return calories.macro_intake(db.meal_orders, db.schedules, db.menus, macros, db.targets)


def nutrition_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return calories.nutrition_status_history(db.customers, db.targets, _daily(db))


def weekly_target_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return calories.weekly_target_adherence(
        calories.nutrition_status_history(db.customers, db.targets, _daily(db)))


def calorie_cap_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return calories.calorie_cap_breaches(_daily(db), db.targets)


def approx_daily_kcal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calories.approx_daily_kcal_quantiles(_daily(_db(spark, tables_dir)))


def _publish(spark: SparkSession, job: str, frames: dict[str, DataFrame], main: str,
             partition_by: dict[str, list[str]] | None = None, extends: dict[str, list[str]] | None = None) -> DataFrame:
    """Write `frames` as one run of `job` and return table `main` read back from it."""
    run = scratch_dir(spark, job)
    sinks.publish(spark, run, frames, partition_by, extends)
    return sinks.read_published(spark, run, main)


def _buckets(db: Tables) -> int:
    """Ordered buckets for running counts over the order feed, sized by its row count."""
    return bucket_count(db.spark, db.order_requests.count())


def _requests(db: Tables) -> DataFrame:
    return requests.distinct_requests(db.order_requests)


def _valid_requests(db: Tables) -> DataFrame:
    """Distinct requests with a known slot and a known menu, with slot_norm and delivery_date."""
    r = requests.with_delivery_date(_requests(db)).where(F.col("slot_norm").isNotNull())
    return r.join(db.menus.select("menu_id", "price").distinct(), "menu_id", "left_semi")


def refresh_targets(spark: SparkSession, tables_dir: str, nutritionist_id: int = 1) -> DataFrame:
    db = _db(spark, tables_dir)
    nxt = nutrition.refresh_targets(db.customers, db.targets, nutritionist_id)
    rejects = nutrition.body_data_rejects(db.customers)
    return _publish(spark, "refresh_targets", {"targets": nxt, "body_data_missing": rejects}, "targets")


# --- allergens ------------------------------------------------------------------------

def allergen_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return allergens.allergen_conflicts(db.allergies, db.menus)


def allergen_exposure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return allergens.allergen_exposure_audit(db.meal_orders, db.allergies, db.menus)


def menu_conflict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return allergens.menu_conflict_counts(db.allergies, db.menus)


def safe_menu_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return allergens.safe_menu_counts(db.customers, db.allergies, db.menus)


def duplicate_allergies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allergens.duplicate_allergies(_db(spark, tables_dir).allergies)


def ingredient_text_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return allergens.ingredient_text_gaps(db.recipes, db.menus, db.ingredient_stock)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.customer_profile(db.customers, db.targets, db.allergies)


# --- single-request checks ------------------------------------------------------------

def delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.delivery_dates(_requests(_db(spark, tables_dir)))


def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return requests.price_orders(_requests(db), db.menus)


def check_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return requests.check_eligibility(_requests(db), db.customers, db.targets)


def check_allergens(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return requests.check_allergens(_requests(db), db.allergies, db.menus)


def check_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return requests.check_stock(_requests(db), db.recipes, db.ingredient_stock)


def check_calorie_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return requests.check_calorie_cap(_requests(db), db.menus, db.targets, _daily_requested(db))


def precheck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return requests.precheck_orders(_requests(db), db.customers, db.targets, db.allergies, db.menus,
                                    db.recipes, db.ingredient_stock, _daily_requested(db))


# --- couriers -------------------------------------------------------------------------

def _free(db: Tables) -> DataFrame:
    dates = requests.with_delivery_date(_requests(db)).where(F.col("slot_norm").isNotNull()) \
        .select("delivery_date").distinct()
    busy = dispatch.busy_couriers(db.schedules, db.deliveries)
    return dispatch.free_couriers(dates, db.couriers, busy)


def free_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _free(_db(spark, tables_dir))


def dispatch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    valid = _valid_requests(db)
    out = dispatch.dispatch_orders(valid, _free(db), _buckets(db))
    run = scratch_dir(spark, "dispatch_orders")
    sinks.write_table(out, f"{run}/outcomes")
    out = spark.read.parquet(f"{run}/outcomes")
    sent = out.where(F.col("reason").isNull()).join(valid.select("request_id", "requested_at", "customer_id",
                                                                 "menu_id"), "request_id")
    n = _buckets(db)
    sent = mutations.append_rows(sent, db.schedules, "schedule_id", ["requested_at", "request_id"], n)
    # Both new rows of a request share its position: delivery ids follow the same order.
    base_sched = db.schedules.agg(F.coalesce(F.max("schedule_id"), F.lit(0)).cast("long")).scalar()
    base_deliv = db.deliveries.agg(F.coalesce(F.max("delivery_id"), F.lit(0)).cast("long")).scalar()
    sent = sent.withColumn("delivery_id", base_deliv + (F.col("schedule_id") - base_sched))
    new_sched = sent.select("schedule_id", F.lit(None).cast("long").alias("order_id"), "customer_id", "menu_id",
                            F.lit(None).cast("long").alias("courier_id"), "delivery_date",
                            F.lit(None).cast("string").alias("dispatch_status"))
    new_deliv = sent.select("delivery_id", "schedule_id", "courier_id", F.lit("in_transit").alias("delivery_status"),
                            F.lit(None).cast("string").alias("order_status"))
    # The new rows are appended as their own files: the stored tables stay as they are.
    sinks.publish(spark, run, {"new_schedules": new_sched, "new_deliveries": new_deliv})
    return out


def courier_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return dispatch.courier_daily_load(db.deliveries, db.schedules)


def double_booked_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return dispatch.double_booked_couriers(db.deliveries, db.schedules)


def courier_reassignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return dispatch.reassign_couriers(db.deliveries, db.schedules, db.couriers)


def open_delivery_backlog(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    db = _db(spark, tables_dir)
    return dispatch.open_delivery_backlog(db.deliveries, db.schedules, db.couriers, as_of)


def courier_route_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return dispatch.courier_route_sheet(db.deliveries, db.schedules, db.meal_orders, db.customers, db.menus,
                                        db.couriers)


def delivery_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return dispatch.delivery_fanout_audit(db.meal_orders, db.schedules, db.deliveries)


# --- stock ----------------------------------------------------------------------------

# Start of the order batch whose recipe usage the stock job deducts.
DEDUCT_SINCE = dt.datetime(2025, 11, 30, 0, 0, 0)


def deduct_stock(spark: SparkSession, tables_dir: str, since: dt.datetime = DEDUCT_SINCE) -> DataFrame:
    db = _db(spark, tables_dir)
    batch = db.meal_orders.where(F.col("ordered_at") >= F.lit(since).cast("timestamp_ntz"))
    nxt = inventory.deduct_stock(db.ingredient_stock, db.recipes, batch)
    return _publish(spark, "deduct_stock", {"ingredient_stock": nxt}, "ingredient_stock")


def normalize_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.normalize_stock(_db(spark, tables_dir).ingredient_stock)


def ingredient_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    pending = _valid_requests(db).where(F.col("portions").isNotNull())
    return inventory.ingredient_demand(pending, db.recipes, db.ingredient_stock)


def kitchen_prep_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return inventory.kitchen_prep_list(db.schedules, db.meal_orders, db.recipes, db.ingredient_stock)


# --- reports --------------------------------------------------------------------------

def receipt_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.receipt_status(db.customers, db.meal_orders, db.schedules, db.deliveries)


def customer_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    lines, refused = reports.customer_receipts(db.customers, db.menus, db.meal_orders, db.schedules, db.deliveries)
    return _publish(spark, "customer_receipts", {"receipt_lines": lines, "refused": refused}, "receipt_lines")


def premium_menu_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    rows, no_orders = reports.premium_menu_orders(db.menus, db.meal_orders)
    return _publish(spark, "premium_menu_orders", {"orders": rows, "rejects": no_orders}, "orders")


def menu_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.menu_popularity(db.menus, db.meal_orders)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(_db(spark, tables_dir).meal_orders)


def customer_order_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_order_activity(_db(spark, tables_dir).meal_orders)


def price_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.price_drift_audit(db.meal_orders, db.menus)


def top_menus_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_menus_per_customer(_db(spark, tables_dir).meal_orders)


def lapsed_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.lapsed_subscribers(db.customers, db.meal_orders)


def subscription_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.subscription_overview(db.customers, db.targets, db.allergies, db.meal_orders)


def recommend_menus(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    db = _db(spark, tables_dir)
    rows, no_target = reports.recommend_menus(db.customers, db.targets, db.allergies, db.menus, _daily(db), as_of)
    sinks.publish(spark, scratch_dir(spark, "recommend_menus"), {"no_target": no_target})
    return rows


def recommendation_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    db = _db(spark, tables_dir)
    return reports.recommendation_counts(db.customers, db.targets, db.allergies, db.menus, _daily(db), as_of)


def day_meal_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return meal_plans.day_meal_plans(db.customers, db.targets, db.allergies, db.menus)


def menu_demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 11, 24)) -> DataFrame:
    """Expected portions of every dish on the seven days from `as_of`."""
    db = _db(spark, tables_dir)
    return forecast.menu_demand_forecast(db.meal_orders, db.schedules, db.menus, as_of)


def ingredient_recall(spark: SparkSession, tables_dir: str, recalled: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Meals with a recalled ingredient (stock_id) scheduled from `first` to `last`, and what to do about each."""
    db = _db(spark, tables_dir)
    return recall.ingredient_recall(recalled, first, last, db.recipes, db.schedules, db.deliveries, db.menus, db.allergies)


def refresh_daily_calories(spark: SparkSession, tables_dir: str, deleted: DataFrame, moved: DataFrame, corrected: DataFrame) -> DataFrame:
    """Customer days whose stored calories change with deleted orders, moved schedules and corrected dishes.

    Publishes the stored table before the changes, and its next version.
    """
    db, run = _db(spark, tables_dir), scratch_dir(spark, "refresh_daily_calories")
    sinks.publish(spark, f"{run}/before", {"daily_calories": calories.stored_daily_calories(db.meal_orders, db.schedules, db.menus)})
    stored = sinks.read_published(spark, f"{run}/before", "daily_calories")
    changes = materialize(calories.daily_calorie_changes(stored, db.meal_orders, db.schedules, db.menus, deleted, moved, corrected))
    sinks.publish(spark, f"{run}/after", {"daily_calories": calories.apply_calorie_changes(stored, changes)})
    return changes.where(~F.col("old_kcal").eqNullSafe(F.col("new_kcal"))).select("customer_id", "delivery_date", "old_kcal", "new_kcal")


def approx_menu_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_menu_reach(_db(spark, tables_dir).meal_orders)


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_active_customers(_db(spark, tables_dir).order_requests)


def approx_top_menus_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_menus_per_month(_db(spark, tables_dir).meal_orders)


# --- admission ------------------------------------------------------------------------

def _stored(tables_dir: str, names: Iterable[str]) -> dict[str, list[str]]:
    """The stored files of tables that a job appends to."""
    return {name: [table_path(tables_dir, name)] for name in names}


def _admit(spark: SparkSession, tables_dir: str, run_dir: str | None) -> str:
    """The folder of a published admission run: `run_dir` if it holds one, else a new run.

    The outcomes, the next order, schedule and delivery tables and the next stock are
    published together.
    """
    run = run_dir or scratch_dir(spark, "place_orders")
    if not sinks.is_published(spark, run):
        db = _db(spark, tables_dir)
        res = admission.place_orders(spark, db, db.order_requests)
        sinks.publish(spark, run, {"outcomes": res.outcomes, **res.new_rows, "ingredient_stock": res.stock},
                      {"schedules": ["delivery_date"]}, _stored(tables_dir, res.new_rows))
    return run


def place_orders(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Serial admission of the order feed. Pass the same `run_dir` to jobs that should share one run."""
    return sinks.read_published(spark, _admit(spark, tables_dir, run_dir), "outcomes")


def stock_after_admission(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    stock = sinks.read_published(spark, _admit(spark, tables_dir, run_dir), "ingredient_stock")
    return stock.select("stock_id", "quantity", "loose_grams")


def order_outcome_summary(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    outcomes = place_orders(spark, tables_dir, run_dir)
    return admission.order_outcome_summary(outcomes, _db(spark, tables_dir).order_requests)


def import_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    res = admission.import_orders(spark, db, db.order_requests)
    out = res.outcomes.select("request_id", "reason", "total_price", "order_id")
    return _publish(spark, "import_orders", {"outcomes": out, **res.new_rows, "ingredient_stock": res.stock}, "outcomes",
                    extends=_stored(tables_dir, res.new_rows))


def replay_mixed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and delivery confirmations served on one timeline; also publishes the next tables."""
    db = _db(spark, tables_dir)
    res = replay.replay(spark, db, db.order_requests, db.confirm_requests)
    appended = ["meal_orders", "schedules"]
    return _publish(spark, "replay_mixed_history", {
        "events": res.events, **{name: res.new_rows[name] for name in appended}, "deliveries": res.deliveries,
        "ingredient_stock": res.stock}, "events", extends=_stored(tables_dir, appended))


# --- confirmations --------------------------------------------------------------------

def _confirm(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    db = _db(spark, tables_dir)
    outcomes, nxt = confirmations.confirm_deliveries(db.confirm_requests, db.schedules, db.deliveries)
    run = scratch_dir(spark, "confirm_deliveries")
    sinks.publish(spark, run, {"outcomes": outcomes, "deliveries": nxt})
    return run, sinks.read_published(spark, run, "outcomes")


def confirm_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _confirm(spark, tables_dir)[1]


def deliveries_after_confirmation(spark: SparkSession, tables_dir: str) -> DataFrame:
    run, _ = _confirm(spark, tables_dir)
    return sinks.read_published(spark, run, "deliveries")


# --- integrity ------------------------------------------------------------------------

def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_columns(_db(spark, tables_dir))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_keys(_db(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_db(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    run = scratch_dir(spark, "integrity_audit")
    sinks.publish(spark, run, {"columns": integrity.check_columns(db), "keys": integrity.check_primary_keys(db),
                               "references": integrity.check_foreign_keys(db)})
    summary = integrity.integrity_summary(*(sinks.read_published(spark, run, n)
                                            for n in ["columns", "keys", "references"]))
    return summary


# --- ingest and table changes ---------------------------------------------------------

def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, quarantine = ingest.validate_customers(_db(spark, tables_dir).customers)
    return _publish(spark, "validate_customers", {"customers": clean, "quarantine": quarantine}, "customers")


def validate_order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, quarantine = ingest.validate_order_requests(_db(spark, tables_dir).order_requests)
    return _publish(spark, "validate_order_requests", {"order_requests": clean, "quarantine": quarantine},
                    "order_requests")


def constrained_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the declared rules refuse, with their reason; also publishes the accepted rows of every table."""
    refused, accepted = integrity.constrained_load(_db(spark, tables_dir))
    return _publish(spark, "constrained_load", {"refused": refused, **accepted}, "refused")


def append_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    rows = (_valid_requests(db).where(F.col("portions").isNotNull())
            .join(db.menus.select("menu_id", "price"), "menu_id", "inner")
            .withColumn("total_price", F.col("price").cast("long") * F.col("portions").cast("long")))
    rows = mutations.append_rows(rows, db.meal_orders, "order_id", ["requested_at", "request_id"], _buckets(db))
    new_orders = rows.select("order_id", "customer_id", "menu_id", F.col("slot_norm").alias("slot"), "portions",
                             F.col("requested_at").alias("ordered_at"), "total_price")
    out = rows.select("request_id", "order_id", F.col("requested_at").alias("ordered_at"),
                      F.col("slot_norm").alias("slot"), "total_price")
    return _publish(spark, "append_orders", {"appended": out, "meal_orders": new_orders}, "appended",
                    extends=_stored(tables_dir, ["meal_orders"]))


def replace_schedules(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the schedules stored under `target`, by default a folder of the session; returns rows per date."""
    root = target or f"{checkpoint_root(spark)}/stored-schedules"
    stored = sinks.replace_table(spark, _db(spark, tables_dir).schedules, root, ["delivery_date"])
    return stored.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("rows"))


def delete_customers(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Delete the customers listed in `keys` (customer_id) with cascade and restrict actions."""
    db = _db(spark, tables_dir)
    outcome, nxt = mutations.delete_customers(db, keys)
    return _publish(spark, "delete_customers", {"outcome": outcome, **nxt}, "outcome")


def delete_orders(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Delete the orders listed in `keys` (order_id), detaching their schedules."""
    db = _db(spark, tables_dir)
    outcome, nxt = mutations.delete_orders(db, keys)
    return _publish(spark, "delete_orders", {"outcome": outcome, **nxt}, "outcome")


def delete_rows(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Delete the rows listed in `keys` (table_name, row_key) of any stored table with the declared actions."""
    outcome, nxt = mutations.delete_rows(_db(spark, tables_dir), keys)
    return _publish(spark, "delete_rows", {"outcome": outcome, **nxt}, "outcome")


def tag_menu_allergens(spark: SparkSession, tables_dir: str, tags: DataFrame) -> DataFrame:
    """Give dishes the allergen categories in `tags` (menu_id, category); returns the next menus table."""
    return _publish(spark, "tag_menu_allergens", {"menus": mutations.tag_allergens(_db(spark, tables_dir).menus, tags)}, "menus")


def set_subscription(spark: SparkSession, tables_dir: str, keys: DataFrame, status: str) -> DataFrame:
    """Give the customers listed in `keys` the subscription `status`; returns the next customers table."""
    nxt = mutations.set_subscription(_db(spark, tables_dir).customers, keys, status)
    return _publish(spark, "set_subscription", {"customers": nxt}, "customers")


def rekey_menus(spark: SparkSession, tables_dir: str, mapping: DataFrame) -> DataFrame:
    """Change menu ids by `mapping` (old_id, new_id) in menus and every table referring to them."""
    nxt = mutations.rekey(_db(spark, tables_dir), "menus", mapping)
    return _publish(spark, "rekey_menus", nxt, "menus")


def upsert_targets(spark: SparkSession, tables_dir: str, updates: DataFrame, order_col: str) -> DataFrame:
    """Merge target `updates` into targets; per customer the update latest in `order_col` wins."""
    nxt = nutrition.upsert_targets(_db(spark, tables_dir).targets, updates, order_col)
    return _publish(spark, "upsert_targets", {"targets": nxt}, "targets")


# --- streams --------------------------------------------------------------------------

def stream_order_intake(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Order admission over order_requests read as a stream; resumable from `work_dir`."""
    from tiffin.streaming import intake

    return intake.stream_order_intake(spark, tables_dir, work_dir or scratch_dir(spark, "stream_order_intake"))


def stream_confirmations(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delivery confirmations read as a stream; resumable from `work_dir`."""
    from tiffin.streaming import intake

    return intake.stream_confirmations(spark, tables_dir, work_dir or scratch_dir(spark, "stream_confirmations"))


def stream_request_validation(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validation of order_requests read as a stream, dropping replays across batches."""
    from tiffin.streaming import intake

    return intake.stream_request_validation(spark, tables_dir,
                                            work_dir or scratch_dir(spark, "stream_request_validation"))
