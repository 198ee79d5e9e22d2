"""Recalled ingredients: which scheduled meals contain them, and what to serve instead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.operators.meal_plans import unsafe_dishes


def ingredient_recall(recalled: DataFrame, first: dt.date, last: dt.date, recipes: DataFrame, schedules: DataFrame,
                      deliveries: DataFrame, menus: DataFrame, allergies: DataFrame) -> DataFrame:
    """One row per meal scheduled from `first` to `last` whose recipe has an ingredient of `recalled` (stock_id).

    Customers whose meal has left the courier's hands are to be warned (NOTIFY). A meal still
    open is to be replaced (REPLACE) by the safe dish with the most kcal, at most those of the
    affected dish. Only dishes with a recipe qualify, as others could contain anything.
    """
    affected = recipes.join(recalled.select("stock_id"), "stock_id", "left_semi").select("menu_id").distinct()
    meals = (schedules.where(F.col("delivery_date").between(F.lit(first), F.lit(last)))
             .select("schedule_id", "customer_id", "delivery_date", "menu_id").join(affected, "menu_id", "left_semi"))
    handed_over = (deliveries.join(meals.select("schedule_id"), "schedule_id", "left_semi").where(~rules.is_in_transit("delivery_status"))
                   .select("schedule_id").distinct().withColumn("_gone", F.lit(True)))
    dish = F.struct(F.col("kcal"), F.col("menu_id"))
    cooked = menus.join(recipes.select("menu_id").distinct(), "menu_id", "left_semi").join(affected, "menu_id", "left_anti")
    choice = cooked.agg(F.sort_array(F.collect_list(dish), asc=False)).scalar()
    own = menus.select("menu_id", F.col("kcal").alias("_kcal"))
    meals = (meals.join(handed_over, "schedule_id", "left").join(own, "menu_id", "left")
             .join(unsafe_dishes(allergies, menus), "customer_id", "left")
             .withColumn("action", F.when(F.col("_gone"), F.lit("NOTIFY")).otherwise(F.lit("REPLACE"))).withColumn("_choice", choice))
    fits = F.filter("_choice", lambda d: (d.kcal <= F.col("_kcal")) & ~F.coalesce(F.array_contains("unsafe", d.menu_id), F.lit(False)))
    instead = F.when(F.col("action") == "REPLACE", F.get(fits, F.lit(0)))
    return meals.withColumn("_instead", instead).select(
        "schedule_id", "customer_id", "delivery_date", "menu_id", "action",
        F.col("_instead.kcal").alias("replacement_kcal"), F.col("_instead.menu_id").alias("replacement_menu_id"))
