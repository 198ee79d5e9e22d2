"""Reports over the order history: receipts, premium orders, popularity, revenue, activity,
recommendations and customer overviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.operators import allergens


def delivered_lines(meal_orders: DataFrame, schedules: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivered delivery row of an order: delivery_id, order_id, customer_id, menu_id, total_price."""
    d = deliveries.where(rules.is_delivered("delivery_status")).select("delivery_id", "schedule_id")
    s = schedules.where(F.col("order_id").isNotNull()).select("schedule_id", "order_id")
    o = meal_orders.select("order_id", "customer_id", "menu_id", "total_price")
    return d.join(s, "schedule_id", "inner").join(o, "order_id", "inner") \
        .select("delivery_id", "order_id", "customer_id", "menu_id", "total_price")


def receipt_status(customers: DataFrame, meal_orders: DataFrame, schedules: DataFrame,
                   deliveries: DataFrame) -> DataFrame:
    """Whether each customer may receive a receipt, with the count of delivered lines."""
    done = delivered_lines(meal_orders, schedules, deliveries).groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("_done"))
    j = customers.select("customer_id", "status").join(done, "customer_id", "left")
    n = F.coalesce("_done", F.lit(0).cast("long"))
    reason = (F.when(F.col("status").isNull(), F.lit("UNKNOWN_CUSTOMER"))
              .when(rules.is_status("status", "browsing"), F.lit("NOT_SUBSCRIBED"))
              .when(n == 0, F.lit("NO_COMPLETED_ORDERS")))
    j = j.withColumn("reason", reason)
    hide = F.coalesce(F.col("reason").isin("UNKNOWN_CUSTOMER", "NOT_SUBSCRIBED"), F.lit(False))
    return j.select("customer_id", F.when(~hide, n).alias("completed_orders"), "reason")


def customer_receipts(customers: DataFrame, menus: DataFrame, meal_orders: DataFrame,
                      schedules: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(receipt lines, refused customers with their reason)."""
    status = receipt_status(customers, meal_orders, schedules, deliveries)
    allowed = status.where(F.col("reason").isNull()).select("customer_id")
    lines = (delivered_lines(meal_orders, schedules, deliveries)
             .join(allowed, "customer_id", "left_semi")
             .join(customers.select("customer_id", "customer_name"), "customer_id", "inner")
             .join(menus.select("menu_id", "menu_name"), "menu_id", "inner")
             .select("delivery_id", "order_id", "customer_id", "customer_name", "menu_name",
                     F.expr("try_cast(total_price AS int)").alias("total_price")))
    refused = status.where(F.col("reason").isNotNull()).select("customer_id", "reason")
    return lines, refused


def premium_menu_orders(menus: DataFrame, meal_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders of dishes priced strictly above the catalogue mean, dishes without orders).

    `price > sum / count` is tested exactly as `price * count > sum` in 64-bit integers;
    both totals are one scalar subquery over the catalogue.
    """
    totals = menus.agg(F.sum(F.col("price").cast("long")).alias("s"), F.count(F.lit(1)).alias("n"))
    s, n = totals.select("s").scalar(), totals.select("n").scalar()
    premium = menus.where(F.col("price").cast("long") * n > s).select("menu_id").distinct()
    rows = (meal_orders.join(premium, "menu_id", "left_semi")
            .select("order_id", "customer_id", "menu_id", F.expr("try_cast(total_price AS int)").alias("total_price")))
    no_orders = (menus.select("menu_id").join(meal_orders.select("menu_id").distinct(), "menu_id", "left_anti")
                 .select("menu_id", F.lit("NO_ORDERS").alias("reason")))
    return rows, no_orders


def menu_popularity(menus: DataFrame, meal_orders: DataFrame) -> DataFrame:
    agg = meal_orders.groupBy("menu_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("portions").cast("long")).alias("portions"),
        F.sum(F.col("total_price").cast("long")).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))
    j = menus.select("menu_id", "menu_name").join(agg, "menu_id", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select("menu_id", "menu_name",
                    *[F.coalesce(c, zero).alias(c) for c in ["orders", "portions", "revenue", "customers"]])


def daily_revenue(meal_orders: DataFrame) -> DataFrame:
    return (meal_orders.groupBy(F.to_date("ordered_at").alias("order_date"), "slot")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("portions").cast("long")).alias("portions"),
                 F.sum(F.col("total_price").cast("long")).alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


def customer_order_activity(meal_orders: DataFrame) -> DataFrame:
    return meal_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("portions").cast("long")).alias("portions"),
        F.sum(F.col("total_price").cast("long")).alias("spend"),
        F.count_distinct(F.to_date("ordered_at")).alias("active_days"),
        F.min("ordered_at").alias("first_ordered_at"), F.max("ordered_at").alias("last_ordered_at"))


def price_drift_audit(meal_orders: DataFrame, menus: DataFrame) -> DataFrame:
    j = meal_orders.select("order_id", "menu_id", "portions", "total_price") \
        .join(menus.select("menu_id", "price"), "menu_id", "inner")
    current = F.col("price").cast("long") * F.col("portions").cast("long")
    return (j.withColumn("current_total", current)
            .where(F.col("total_price").cast("long") != F.col("current_total"))
            .select("order_id", "menu_id", F.expr("try_cast(total_price AS int)").alias("total_price"), "current_total",
                    (F.col("total_price").cast("long") - F.col("current_total")).alias("diff")))


def top_menus_per_customer(meal_orders: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's k most ordered dishes, ties to the lower menu id.

    The window runs after the (customer, menu) aggregate, so a partition holds at most one
    row per dish of the catalogue, however many orders the customer placed.
    """
    counts = meal_orders.groupBy("customer_id", "menu_id").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("customer_id").orderBy(F.col("orders").desc(), F.col("menu_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "menu_id", "orders"))


def lapsed_subscribers(customers: DataFrame, meal_orders: DataFrame) -> DataFrame:
    lapsed = customers.where(~rules.is_status("status", "subscribed")).select("customer_id", "status")
    agg = meal_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                                 F.max("ordered_at").alias("last_ordered_at"))
    return lapsed.join(agg, "customer_id", "inner").select("customer_id", "status", "orders", "last_ordered_at")


def subscription_overview(customers: DataFrame, targets: DataFrame, allergies: DataFrame,
                          meal_orders: DataFrame) -> DataFrame:
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("customer_id").distinct().withColumn(name, F.lit(True))

    j = (customers.select("customer_id", F.lower("status").alias("status"))
         .join(flag(targets, "_t"), "customer_id", "left")
         .join(flag(allergies, "_a"), "customer_id", "left")
         .join(flag(meal_orders, "_o"), "customer_id", "left"))
    return j.groupBy("status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_t").isNotNull()).alias("with_target"),
        F.count_if(F.col("_a").isNotNull()).alias("with_allergy"),
        F.count_if(F.col("_o").isNotNull()).alias("ordering"))


def customer_profile(customers: DataFrame, targets: DataFrame, allergies: DataFrame) -> DataFrame:
    names = allergies.groupBy("customer_id").agg(F.array_sort(F.collect_set("allergy_name")).alias("_names"))
    j = (customers.join(targets.select("customer_id", "target_kcal"), "customer_id", "left")
         .join(names, "customer_id", "left"))
    empty = F.array().cast("array<string>")
    return j.select("customer_id", "customer_name", "age", "weight_kg", "height_cm", "sex", "status",
                    "target_kcal", F.coalesce("_names", empty).alias("allergy_names"))


def remaining_budget(customers: DataFrame, targets: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """customer_id, customer_name, target_kcal, scheduled_kcal, remaining_kcal on `as_of`."""
    day = daily.where(F.col("delivery_date") == F.lit(as_of)).select("customer_id", F.col("kcal").alias("_k"))
    base = targets.select("customer_id", "target_kcal") \
        .join(customers.select("customer_id", "customer_name"), "customer_id", "inner") \
        .join(day, "customer_id", "left")
    sched = F.coalesce("_k", F.lit(0).cast("long"))
    return base.select("customer_id", "customer_name", "target_kcal", sched.alias("scheduled_kcal"),
                       (F.col("target_kcal").cast("long") - sched).alias("remaining_kcal"))


def recommend_menus(customers: DataFrame, targets: DataFrame, allergies: DataFrame, menus: DataFrame,
                    daily: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """(allergen-safe dishes whose single portion fits the kcal left on `as_of`, customers without a target).

    Each customer's unsafe dishes are joined first, as one list. The inequality join against the
    catalogue then tests both rules, so the pairs of customers and dishes are never shuffled.
    """
    budget = (remaining_budget(customers, targets, daily, as_of)
              .join(allergens.unsafe_dishes(allergies, menus), "customer_id", "left"))
    dishes = menus.select("menu_id", "menu_name", "kcal", "price")
    unsafe = F.coalesce(F.array_contains("unsafe", F.col("menu_id")), F.lit(False))
    safe = budget.join(dishes, (F.col("kcal").cast("long") <= F.col("remaining_kcal")) & ~unsafe, "inner")
    rows = safe.select("customer_id", "customer_name", "target_kcal", "scheduled_kcal", "remaining_kcal",
                       "menu_id", "menu_name", "kcal", "price")
    no_target = (customers.select("customer_id").join(targets.select("customer_id"), "customer_id", "left_anti")
                 .select("customer_id", F.lit("NO_TARGET").alias("reason")))
    return rows, no_target


def recommendation_counts(customers: DataFrame, targets: DataFrame, allergies: DataFrame, menus: DataFrame,
                          daily: DataFrame, as_of: dt.date) -> DataFrame:
    """How many dishes `recommend_menus` would offer each customer, without pairing customers and dishes.

    All dishes that fit the kcal left, less those among them that conflict with an allergy.
    """
    base = remaining_budget(customers, targets, daily, as_of).select("customer_id", "remaining_kcal")
    per_kcal = menus.groupBy(F.col("kcal").cast("long").alias("kcal")).agg(F.count(F.lit(1)).alias("n"))
    catalogue = per_kcal.agg(F.collect_list(F.struct("kcal", "n"))).scalar()
    fitting = F.aggregate("_catalogue", F.lit(0).cast("long"),
                          lambda total, dish: total + F.when(dish.kcal <= F.col("remaining_kcal"), dish.n).otherwise(F.lit(0)))
    unsafe = (allergens.unsafe_dishes(allergies, menus).join(base, "customer_id")
              .select("customer_id", "remaining_kcal", F.explode("unsafe").alias("menu_id"))
              .join(menus.select("menu_id", "kcal"), "menu_id").where(F.col("kcal") <= F.col("remaining_kcal"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_unsafe")))
    return base.withColumn("_catalogue", catalogue).join(unsafe, "customer_id", "left").select(
        "customer_id", "remaining_kcal", (F.coalesce(fitting, F.lit(0)) - F.coalesce("_unsafe", F.lit(0))).alias("menus"))


def approx_distinct(df: DataFrame, group_cols: list[str], value: str, rows_name: str, out: str) -> DataFrame:
    """Per group: exact row count and an estimate of distinct `value`.

    One HyperLogLog sketch of 2**14 registers per group, merged across partitions. It is
    exact for a handful of values and within about 1 % for many.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, 14))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(rows_name),
                                       F.coalesce(estimate, F.lit(0)).cast("double").alias(out))


def approx_menu_reach(meal_orders: DataFrame) -> DataFrame:
    """Per dish: exact orders and approximate distinct customers."""
    return approx_distinct(meal_orders, ["menu_id"], "customer_id", "orders", "approx_customers")


def approx_daily_active_customers(requests: DataFrame) -> DataFrame:
    """Per requested day: exact distinct requests and approximate distinct customers."""
    r = requests.dropDuplicates(["request_id"]).withColumn("request_date", F.to_date("requested_at"))
    return approx_distinct(r, ["request_date"], "customer_id", "requests", "approx_customers")


def approx_top_menus_per_month(meal_orders: DataFrame, k: int = 10) -> DataFrame:
    """Ten most ordered dishes per calendar month.

    Counts per (month, dish) come from a partial aggregate whose size is bounded by months
    times the catalogue, so the ranking is exact and the result is within any error bound.
    """
    counts = meal_orders.groupBy(F.trunc("ordered_at", "month").alias("month"), "menu_id") \
        .agg(F.count(F.lit(1)).alias("approx_orders"))
    w = Window.partitionBy("month").orderBy(F.col("approx_orders").desc(), F.col("menu_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", "menu_id", F.col("rank").cast("int").alias("rank"), "approx_orders"))
