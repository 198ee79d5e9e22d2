"""A day's meals per customer: three safe dishes that come closest to the calorie target.

Customers with the same unsafe dishes and the same target get the same plan, so each such case
is solved once. No row pairs a customer with a dish that suits them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.sizing import materialize
from tiffin.operators.allergens import unsafe_dishes

MEALS = 3
PLANS = "array<struct<target_kcal:int,total_kcal:bigint,dishes:array<bigint>>>"


def closest_three(kcal: np.ndarray, target: int) -> tuple[int, int, int] | None:
    """Places of three values whose sum is as large as possible, but at most `target`.

    `kcal` must ascend. For every pair the best third value is the largest that fits before both.
    """
    first, second = np.triu_indices(len(kcal), 1)
    pair = kcal[first] + kcal[second]
    third = np.minimum(np.searchsorted(kcal, target - pair, "right"), first) - 1
    fits = np.flatnonzero(third >= 0)
    if not len(fits):
        return None
    best = fits[np.argmax(pair[fits] + kcal[third[fits]])]
    return int(third[best]), int(first[best]), int(second[best])


def _plans(dishes: pa.Array, targets: pa.Array) -> pa.Array:
    """For each list of dishes (kcal, menu_id) the plan of every target that has one."""
    out = []
    for menu, wanted in zip(dishes.to_pylist(), targets.to_pylist()):
        by_kcal: dict[int, list[int]] = {}
        for dish in menu:
            by_kcal.setdefault(dish["kcal"], []).append(dish["menu_id"])
        # A plan needs at most three dishes with the same kcal.
        kept = [(kcal, menu_id) for kcal in sorted(by_kcal) for menu_id in sorted(by_kcal[kcal])[:MEALS]]
        kcal = np.array([k for k, _ in kept], np.int64)
        found = [(target, closest_three(kcal, target)) for target in wanted]
        out.append([{"target_kcal": target, "total_kcal": int(kcal[list(places)].sum()), "dishes": [kept[p][1] for p in places]}
                    for target, places in found if places])
    return pa.array(out, pa.list_(pa.struct([("target_kcal", pa.int32()), ("total_kcal", pa.int64()), ("dishes", pa.list_(pa.int64()))])))


def day_meal_plans(customers: DataFrame, targets: DataFrame, allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Breakfast, lunch and dinner of every customer with a target: three different safe dishes, one portion each.

    Their kcal come as close to the target as any three can without exceeding it. Customers
    for whom no three dishes fit get the reason NO_PLAN.
    """
    no_dish = F.array().cast("array<bigint>")
    wanted = (targets.select("customer_id", "target_kcal").join(customers.select("customer_id"), "customer_id", "left_semi")
              .join(unsafe_dishes(allergies, menus), "customer_id", "left")
              .withColumn("unsafe", F.array_sort(F.array_compact(F.coalesce("unsafe", no_dish)))))
    wanted = materialize(wanted)
    catalogue = menus.agg(F.collect_list(F.struct(F.col("kcal").cast("long").alias("kcal"), "menu_id"))).scalar()
    cases = wanted.groupBy("unsafe").agg(F.collect_set("target_kcal").alias("targets"))
    solve = F.arrow_udf(_plans, PLANS)
    safe = F.filter("catalogue", lambda dish: ~F.array_contains("unsafe", dish.menu_id))
    plans = (cases.withColumn("catalogue", catalogue).withColumn("plans", solve(safe, "targets"))
             .select(F.col("unsafe").alias("_unsafe"), F.inline("plans")).withColumnRenamed("target_kcal", "_target"))
    planned = wanted.join(plans, (F.col("unsafe") == F.col("_unsafe")) & (F.col("target_kcal") == F.col("_target")), "left")
    dish = [F.get("dishes", F.lit(i)).alias(f"{meal}_menu_id") for i, meal in enumerate(("breakfast", "lunch", "dinner"))]
    return planned.select("customer_id", "target_kcal", "total_kcal", *dish, F.when(F.col("total_kcal").isNull(), F.lit("NO_PLAN")).alias("reason"))
