"""Scheduled calories per customer and delivery date, and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.rules import ON_TARGET_BAND


def daily_calories(meal_orders: DataFrame, schedules: DataFrame, menus: DataFrame) -> DataFrame:
    """customer_id, delivery_date, kcal: sum of current menu kcal x portions per delivery date.

    Every schedule of an order counts once; unscheduled orders and unknown menus do not
    count; delivery status plays no part. The order-schedule join is a shuffle join on
    order_id and the catalogue is joined by broadcast when Spark sees it is small.
    """
    orders = meal_orders.select("order_id", "customer_id", "menu_id", "portions")
    sched = schedules.where(F.col("order_id").isNotNull()).select("order_id", "delivery_date")
    kcal = menus.select("menu_id", "kcal")
    return (orders.join(sched, "order_id").join(kcal, "menu_id")
            .groupBy("customer_id", "delivery_date")
            .agg(F.sum(F.col("kcal").cast("long") * F.col("portions").cast("long")).alias("kcal")))


def stored_daily_calories(meal_orders: DataFrame, schedules: DataFrame, menus: DataFrame) -> DataFrame:
    """`daily_calories` with `meals`, the number of meals behind each sum, so that the table can be kept up to date."""
    return _summed(_meals(meal_orders, schedules, menus))


def _meals(meal_orders: DataFrame, schedules: DataFrame, menus: DataFrame) -> DataFrame:
    return (meal_orders.select("order_id", "customer_id", "menu_id", "portions")
            .join(schedules.where(F.col("order_id").isNotNull()).select("schedule_id", "order_id", "delivery_date"), "order_id")
            .join(menus.select("menu_id", "kcal"), "menu_id")
            .select("order_id", "schedule_id", "menu_id", "customer_id", "delivery_date", F.col("portions").cast("long").alias("portions"),
                    F.col("kcal").cast("long").alias("kcal"), F.lit(1).alias("sign")))


def _summed(meals: DataFrame) -> DataFrame:
    return meals.groupBy("customer_id", "delivery_date").agg(
        F.sum(F.col("sign") * F.col("kcal") * F.col("portions")).alias("kcal"), F.sum("sign").alias("meals"))


def daily_calorie_changes(stored: DataFrame, meal_orders: DataFrame, schedules: DataFrame, menus: DataFrame,
                          deleted: DataFrame, moved: DataFrame, corrected: DataFrame) -> DataFrame:
    """What a batch of changes does to the stored daily calories.

    `meal_orders`, `schedules` and `menus` are the tables before the changes. `deleted` lists
    order ids, `moved` schedule ids with their new `delivery_date`, `corrected` menu ids with their
    new `kcal`. Each meal that a change touches is taken out as it was and put back as it is now;
    all other meals stay out of the sums. One row per customer day with a touched meal:
    customer_id, delivery_date, old_kcal and new_kcal, null where there is no such row before or
    after, and meals, the number of meals after the changes.
    """
    gone = deleted.select("order_id").distinct().withColumn("_deleted", F.lit(True))
    moves = moved.select("schedule_id", F.col("delivery_date").alias("_date"))
    values = corrected.select("menu_id", F.col("kcal").cast("long").alias("_kcal"))
    late = schedules.join(moves, "schedule_id", "left_semi").select("order_id").where("order_id is not null").distinct()
    touched = (meal_orders.join(gone, "order_id", "left").join(late.withColumn("_moved", F.lit(True)), "order_id", "left")
               .join(values.select("menu_id").withColumn("_corrected", F.lit(True)), "menu_id", "left")
               .where(F.coalesce("_deleted", "_moved", "_corrected")).select(*meal_orders.columns))
    before = _meals(touched, schedules, menus)
    after = (before.join(gone, "order_id", "left_anti").join(moves, "schedule_id", "left").join(values, "menu_id", "left")
             .withColumns({"delivery_date": F.coalesce("_date", "delivery_date"), "kcal": F.coalesce("_kcal", "kcal")}).select(*before.columns))
    change = _summed(before.withColumn("sign", F.lit(-1)).unionByName(after)).select(
        "customer_id", "delivery_date", F.col("kcal").alias("_more"), F.col("meals").alias("_meals"))
    zero = F.lit(0).cast("long")
    meals = F.coalesce("meals", zero) + F.col("_meals")
    return change.join(stored, ["customer_id", "delivery_date"], "left").select(
        "customer_id", "delivery_date", F.col("kcal").alias("old_kcal"),
        F.when(meals > 0, F.coalesce("kcal", zero) + F.col("_more")).alias("new_kcal"), meals.alias("meals"))


def apply_calorie_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored daily calories after `daily_calorie_changes`."""
    new = changes.select("customer_id", "delivery_date", "new_kcal", F.col("meals").alias("_meals"), F.lit(True).alias("_changed"))
    joined = stored.join(new, ["customer_id", "delivery_date"], "full_outer")
    return (joined.withColumns({"kcal": F.when(F.col("_changed"), F.col("new_kcal")).otherwise(F.col("kcal")),
                                "meals": F.coalesce("_meals", "meals")})
            .where("meals > 0").select("customer_id", "delivery_date", "kcal", "meals"))


def calorie_status(scheduled: Column, gap: Column) -> Column:
    """NO_INTAKE, DEFICIT, ON_TARGET or SURPLUS from scheduled kcal and target - scheduled."""
    return (F.when(scheduled == 0, F.lit("NO_INTAKE"))
            .when(gap > ON_TARGET_BAND, F.lit("DEFICIT"))
            .when(gap >= -ON_TARGET_BAND, F.lit("ON_TARGET"))
            .otherwise(F.lit("SURPLUS")))


def daily_nutrition_report(customers: DataFrame, targets: DataFrame, daily: DataFrame,
                           report_date: dt.date) -> DataFrame:
    """One row per customer: target, scheduled kcal on `report_date`, gap and status.

    `daily` is pruned to the report day before the join, so only one day of the
    aggregate reaches the customer join.
    """
    day = daily.where(F.col("delivery_date") == F.lit(report_date)).select("customer_id", F.col("kcal").alias("_kcal"))
    t = targets.select("customer_id", "target_kcal", F.lit(True).alias("_has_target"))
    joined = customers.select("customer_id", "customer_name").join(t, "customer_id", "left") \
        .join(day, "customer_id", "left")
    has = F.col("_has_target").isNotNull()
    scheduled = F.coalesce(F.col("_kcal"), F.lit(0).cast("long"))
    gap = F.col("target_kcal").cast("long") - scheduled
    return joined.select(
        "customer_id", "customer_name",
        F.lit(report_date).alias("report_date"),
        F.when(has, F.col("target_kcal")).alias("target_kcal"),
        F.when(has, scheduled).alias("scheduled_kcal"),
        F.when(has, gap).alias("gap"),
        F.when(has, calorie_status(scheduled, gap)).alias("status"),
        F.when(~has, F.lit("NO_TARGET")).alias("reason"))


def nutrition_messages(report: DataFrame) -> DataFrame:
    """The daily report with a readable `message` in place of gap and status; null without a target."""
    gap = F.abs("gap").cast("string")
    message = (F.when(F.col("status") == "NO_INTAKE", F.concat(F.lit("No meals scheduled for "), F.col("report_date").cast("string")))
               .when(F.col("status") == "DEFICIT", F.concat(gap, F.lit(" kcal below target")))
               .when(F.col("status") == "ON_TARGET", F.lit("Calorie target met"))
               .when(F.col("status") == "SURPLUS", F.concat(gap, F.lit(" kcal above target"))))
    return report.select("customer_id", "report_date", "customer_name", "target_kcal", "scheduled_kcal",
                         message.alias("message"), "reason")


def macro_intake(meal_orders: DataFrame, schedules: DataFrame, menus: DataFrame, macros: DataFrame,
                 targets: DataFrame) -> DataFrame:
    """Grams of protein, fat and carbs scheduled per customer and delivery date, and the gap to the target.

    Meals count as in `daily_calories`. An unknown value adds nothing, and `unknown_meals`
    counts the meals with one. Customers without a target are left out.
    """
    names = ("protein", "fat", "carb")
    meals = (meal_orders.select("order_id", "customer_id", "menu_id", F.col("portions").cast("decimal(10,0)").alias("portions"))
             .join(schedules.select("order_id", "delivery_date"), "order_id", "inner")
             .join(menus.select("menu_id"), "menu_id", "inner")
             .join(macros, "menu_id", "left"))
    unknown = F.col("protein_g").isNull() | F.col("fat_g").isNull() | F.col("carb_g").isNull()
    eaten = meals.groupBy("customer_id", "delivery_date").agg(
        *(F.sum(F.coalesce(f"{n}_g", F.lit(0)) * F.col("portions")).cast("decimal(18,2)").alias(f"{n}_g") for n in names),
        F.count_if(unknown).alias("unknown_meals"))
    wanted = targets.select("customer_id", *(F.col(f"{n}_g").alias(f"_{n}") for n in names))
    return eaten.join(wanted, "customer_id", "inner").select(
        "customer_id", "delivery_date", *(f"{n}_g" for n in names),
        *((F.col(f"_{n}") - F.col(f"{n}_g")).cast("decimal(18,2)").alias(f"{n}_gap") for n in names), "unknown_meals")


def nutrition_status_history(customers: DataFrame, targets: DataFrame, daily: DataFrame) -> DataFrame:
    """Calorie status of every customer with a target on every day with scheduled meals."""
    t = targets.select("customer_id", "target_kcal")
    joined = daily.join(t, "customer_id", "inner") \
        .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
    gap = F.col("target_kcal").cast("long") - F.col("kcal")
    return joined.select(
        "customer_id", "delivery_date", "customer_name", "target_kcal",
        F.col("kcal").alias("scheduled_kcal"), gap.alias("gap"),
        calorie_status(F.col("kcal"), gap).alias("status"))


def weekly_target_adherence(history: DataFrame) -> DataFrame:
    """Per customer and Monday-based week: days under, on and over target, and kcal."""
    week_start = F.date_sub(F.col("delivery_date"), (F.dayofweek("delivery_date") + 5) % 7)
    s = F.col("status")
    return (history.withColumn("week_start", week_start)
            .groupBy("customer_id", "week_start")
            .agg(F.count_if(s == "DEFICIT").alias("days_deficit"),
                 F.count_if(s == "ON_TARGET").alias("days_on_target"),
                 F.count_if(s == "SURPLUS").alias("days_surplus"),
                 F.count_if(s == "NO_INTAKE").alias("days_no_intake"),
                 F.sum("scheduled_kcal").alias("scheduled_kcal")))


def calorie_cap_breaches(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Customer days whose scheduled kcal is strictly above the stored target."""
    j = daily.join(targets.select("customer_id", "target_kcal"), "customer_id", "inner")
    return (j.where(F.col("kcal") > F.col("target_kcal"))
            .select("customer_id", "delivery_date", F.col("kcal").alias("scheduled_kcal"),
                    "target_kcal", (F.col("kcal") - F.col("target_kcal")).alias("excess_kcal")))


def approx_daily_kcal_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per delivery date: customers, and approximate median and 90th percentile of daily kcal.

    `percentile_approx` keeps a bounded sketch per date and merges sketches across
    partitions, so a date with a huge number of customers never sits in one buffer.
    Rank error is at most count / accuracy.
    """
    return (daily.groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.percentile_approx("kcal", 0.5, accuracy).cast("long").alias("p50"),
                 F.percentile_approx("kcal", 0.9, accuracy).cast("long").alias("p90")))
