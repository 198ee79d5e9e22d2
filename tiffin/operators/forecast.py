"""Expected demand of every dish on the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks from which the pattern of a week is learned, and days that set the level.
WEEKS = 12
LEVEL_DAYS = 28


def menu_demand_forecast(meal_orders: DataFrame, schedules: DataFrame, menus: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """menu_id, delivery_date, portions: what the kitchen must expect to deliver from `as_of` on.

    The level is the dish's mean daily demand of the last LEVEL_DAYS days. To it comes the
    dish's usual deviation on that day of the week, as far as it stands out from the spread
    within equal weekdays: a dish that sells by the weekday keeps its whole pattern, and chance
    differences are mostly ignored. Only orders placed before `as_of` are used.
    """
    start = as_of - dt.timedelta(weeks=WEEKS)
    placed = meal_orders.where(F.col("ordered_at") < F.lit(as_of).cast("timestamp_ntz")).select("order_id", "menu_id", "portions")
    past = schedules.where((F.col("delivery_date") >= F.lit(start)) & (F.col("delivery_date") < F.lit(as_of))).select("order_id", "delivery_date")
    daily = placed.join(past, "order_id").groupBy("menu_id", "delivery_date").agg(F.sum(F.col("portions").cast("double")).alias("n"))
    recent = F.col("delivery_date") >= F.lit(as_of - dt.timedelta(days=LEVEL_DAYS))
    # Days without demand have no row, so every mean divides by the number of days, not of rows.
    weekday = daily.groupBy("menu_id", F.dayofweek("delivery_date").alias("weekday")).agg(
        (F.sum("n") / WEEKS).alias("mean"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.when(recent, F.col("n"))).alias("recent"))
    dish = weekday.groupBy("menu_id").agg(
        (F.sum("mean") / 7).alias("all_mean"), (F.coalesce(F.sum("recent"), F.lit(0.0)) / LEVEL_DAYS).alias("level"),
        F.sum(F.col("mean") * F.col("mean")).alias("mean_squares"), F.sum("squares").alias("squares"))
    between = WEEKS * (F.col("mean_squares") - 7 * F.col("all_mean") * F.col("all_mean")) / 6
    within = (F.col("squares") - WEEKS * F.col("mean_squares")) / (7 * (WEEKS - 1))
    trust = F.when(between > 0, F.greatest(F.lit(0.0), 1 - F.greatest(within, F.lit(0.0)) / between)).otherwise(F.lit(0.0))
    dish = dish.select("menu_id", "level", "all_mean", trust.alias("trust"))

    dates = F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days - 1))))
    coming = menus.select("menu_id", dates.alias("delivery_date")).withColumn("weekday", F.dayofweek("delivery_date"))
    found = coming.join(dish, "menu_id", "left").join(weekday.select("menu_id", "weekday", "mean"), ["menu_id", "weekday"], "left")
    expected = F.col("level") + F.col("trust") * (F.coalesce("mean", F.lit(0.0)) - F.col("all_mean"))
    return found.select("menu_id", "delivery_date", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("portions"))
