"""Ingredient stock: deduction by recipe usage, kilogram borrowing, demand and prep lists.

Stock is kept as whole kilograms plus loose grams for kg items and as a count for pcs
items. Recipes give grams (kg items) or pieces (pcs items) per portion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.operators.requests import recipe_needs

STOCK_COLUMNS = ["stock_id", "admin_id", "ingredient_name", "unit", "quantity", "loose_grams"]


def usage_by_stock(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """stock_id, usage, touched: amount x portions over the orders' recipe lines.

    Repeated recipe lines each count. Usage is summed per (menu, ingredient) inside the
    small recipe table first, then orders are reduced per menu, so the fact table is
    aggregated before anything meets the recipes.
    """
    per_menu = orders.groupBy("menu_id").agg(F.sum(F.col("portions").cast("long")).alias("_portions"),
                                             F.count(F.lit(1)).alias("_orders"))
    lines = recipes.groupBy("menu_id", "stock_id").agg(F.sum(F.col("amount").cast("long")).alias("_amount"))
    return (per_menu.join(lines, "menu_id", "inner")
            .groupBy("stock_id")
            .agg(F.sum(F.col("_amount") * F.col("_portions")).alias("usage"),
                 (F.sum("_orders") > 0).alias("touched")))


def apply_usage(stock: DataFrame, usage: DataFrame) -> DataFrame:
    """Next stock rows: subtract usage, then borrow whole kilograms where grams went negative.

    Only rows touched by at least one order borrow; untouched rows stay as stored.
    """
    j = stock.join(usage, "stock_id", "left")
    u = F.coalesce("usage", F.lit(0).cast("long"))
    pcs = F.col("unit") == "pcs"
    qty = F.when(pcs, F.col("quantity").cast("long") - u).otherwise(F.col("quantity").cast("long"))
    grams = F.when(pcs, F.col("loose_grams").cast("long")).otherwise(F.col("loose_grams").cast("long") - u)
    j = j.withColumn("_q", qty).withColumn("_g", grams)
    bq, bg = rules.borrow_kg("unit", "_q", "_g")
    touched = F.coalesce("touched", F.lit(False))
    return j.select("stock_id", "admin_id", "ingredient_name", "unit",
                    F.when(touched, bq).otherwise(F.col("_q")).alias("quantity"),
                    F.when(touched, bg).otherwise(F.col("_g")).alias("loose_grams"))


def deduct_stock(stock: DataFrame, recipes: DataFrame, orders: DataFrame) -> DataFrame:
    """Next ingredient_stock after the recipe usage of a batch of orders."""
    return apply_usage(stock, usage_by_stock(orders, recipes))


def normalize_stock(stock: DataFrame) -> DataFrame:
    """Borrow whole kilograms for kg rows with negative loose grams; nothing else changes."""
    q, g = rules.borrow_kg("unit", "quantity", "loose_grams")
    return stock.select("stock_id", "admin_id", "ingredient_name", "unit",
                        q.alias("quantity"), g.alias("loose_grams"))


def ingredient_demand(requests: DataFrame, recipes: DataFrame, stock: DataFrame) -> DataFrame:
    """Demand of the given requests per ingredient against stock on hand, with the shortfall."""
    per_menu = requests.groupBy("menu_id").agg(F.sum(F.col("portions").cast("long")).alias("_portions"))
    demand = (per_menu.join(recipe_needs(recipes, stock), "menu_id", "inner")
              .groupBy("stock_id").agg(F.sum(F.col("amount") * F.col("_portions")).alias("demand")))
    on_hand = stock.select("stock_id", "ingredient_name", "unit",
                           rules.available_units("unit", "quantity", "loose_grams").alias("available"))
    out = on_hand.join(demand, "stock_id", "left").withColumn("demand", F.coalesce("demand", F.lit(0).cast("long")))
    return out.select("stock_id", "ingredient_name", "unit", "available", "demand",
                      F.greatest(F.col("demand") - F.col("available"), F.lit(0).cast("long")).alias("shortfall"))


def kitchen_prep_list(schedules: DataFrame, meal_orders: DataFrame, recipes: DataFrame,
                      stock: DataFrame) -> DataFrame:
    """Per delivery date and ingredient: amount needed and portions of the schedules using it.

    Schedules are reduced to (date, menu) totals before meeting the recipe lines, so the
    join with the catalogue runs on an aggregate, not on the fact table.
    """
    sched = schedules.where(F.col("order_id").isNotNull()).select("order_id", "delivery_date")
    orders = meal_orders.select("order_id", "menu_id", "portions")
    per_date_menu = (sched.join(orders, "order_id", "inner")
                     .groupBy("delivery_date", "menu_id")
                     .agg(F.sum(F.col("portions").cast("long")).alias("_portions")))
    lines = recipes.groupBy("menu_id", "stock_id").agg(F.sum(F.col("amount").cast("long")).alias("_amount"))
    need = (per_date_menu.join(lines, "menu_id", "inner")
            .groupBy("delivery_date", "stock_id")
            .agg(F.sum(F.col("_amount") * F.col("_portions")).alias("needed"),
                 F.sum("_portions").alias("portions")))
    names = stock.select("stock_id", "ingredient_name", "unit")
    return (need.join(names, "stock_id", "left")
            .select("delivery_date", "stock_id", "ingredient_name", "unit", "needed", "portions"))
