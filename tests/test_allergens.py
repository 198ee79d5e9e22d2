"""Allergen conflicts against plain Python, and how their pairs are spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tiffin.operators import allergens

# Customer 1 has two names for the same dishes, and one of them twice.
ALLERGIES = [(1, 1, "Shrimp"), (2, 1, "shrimp"), (3, 1, "seafood"), (4, 2, "nut"), (5, 3, "dust"), (6, 4, None)]
MENUS = [(10, "Soup", "seafood", "shrimp, water"), (11, "Cake", None, "flour, walnut"), (12, "Rice", None, "rice, seafood, shrimp paste")]


def _tables(spark):
    return (spark.createDataFrame(ALLERGIES, "allergy_id long, customer_id long, allergy_name string"),
            spark.createDataFrame(MENUS, "menu_id long, menu_name string, allergen_category string, ingredients string"))


def test_conflicts_come_once_and_exposure_counts_every_allergy_row(spark):
    rows, menus = _tables(spark)
    assert_same_rows(allergens.allergen_conflicts(rows, menus).collect(), [(1, 10), (1, 12), (2, 11)])
    orders = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (3, 2, 11), (4, 3, 10), (5, 1, 12)], "order_id long, customer_id long, menu_id long")
    found = allergens.allergen_exposure_audit(orders.withColumn("ordered_at", F.lit("2025-01-01")), rows, menus)
    assert_same_rows(found.select("order_id", "matched_allergies").collect(), [(1, 3), (3, 1), (5, 3)])


def test_pairs_of_customers_and_dishes_are_never_grouped_or_shuffled(spark):
    rows, menus = _tables(spark)
    plan = allergens.allergen_conflicts(rows, menus)._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "customer_id" in line and "menu_id" in line and ("Aggregate(keys" in line or "hashpartitioning" in line)]
    assert not keyed
