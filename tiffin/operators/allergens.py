"""Allergen screening: which stated allergies make which dishes unsafe.

An allergy row and a dish conflict when, after lower-casing both, the allergy name
contains the dish's allergen category (skipped for a null category) or the dish's
ingredient text contains the allergy name. Matching is a literal substring test, one-way,
with no synonyms.

Names find their dishes through an inverted index: a text can only contain a name if it
contains the name's first three letters. So names and texts are joined on runs of three
letters, and the substring test runs on the few pairs that meet. Each name's dishes are then
joined back to the allergy rows as one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.sizing import bucket_count

GRAM = 3


def _runs(text: str) -> Column:
    """All runs of up to GRAM letters of a text, the empty one included."""
    def of(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substring(text, start, F.lit(length)))

    return F.array_distinct(F.concat(F.array(F.lit("")), *map(of, range(1, GRAM + 1))))


def _containing(texts: DataFrame, text: str, parts: DataFrame, part: str) -> DataFrame:
    """Pairs of rows whose `text` contains `part`."""
    index = texts.withColumn("_run", F.explode(_runs(text)))
    return (parts.withColumn("_run", F.substring(part, 1, GRAM)).join(index, "_run")
            .where(F.col(text).contains(F.col(part))).drop("_run"))


def name_menu_matches(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """name_l, menu_id for every distinct lower-cased allergy name and the dishes it hits."""
    names = allergies.select(F.lower("allergy_name").alias("name_l")).where(F.col("name_l").isNotNull()).distinct()
    categories = menus.select(F.lower("allergen_category").alias("cat_l")).where(F.col("cat_l").isNotNull()).distinct()
    by_text = _containing(menus.select("menu_id", F.lower("ingredients").alias("ing_l")), "ing_l", names, "name_l")
    by_category = (_containing(names, "name_l", categories, "cat_l")
                   .join(menus.select("menu_id", F.lower("allergen_category").alias("cat_l")), "cat_l"))
    return by_text.select("name_l", "menu_id").unionByName(by_category.select("name_l", "menu_id")).distinct()


def hits_by_customer(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """customer_id, hits: the customer's allergy names that hit a dish, each with its `rows` and `dishes`.

    Dishes stay in lists, and customers are dealt out by the number of allergy rows. A small
    table can make very many conflicting pairs, and no task holds more than its share of them.
    """
    parts = bucket_count(allergies.sparkSession, allergies.count())
    names = (allergies.select("customer_id", F.lower("allergy_name").alias("name_l")).repartition(parts, "customer_id")
             .groupBy("customer_id", "name_l").agg(F.count(F.lit(1)).alias("rows")))
    dishes = name_menu_matches(allergies, menus).groupBy("name_l").agg(F.collect_list(F.struct("menu_id")).getField("menu_id").alias("dishes"))
    return (names.join(dishes, "name_l").repartition(parts, "customer_id")
            .groupBy("customer_id").agg(F.collect_list(F.struct("rows", "dishes")).alias("hits")))


def unsafe_dishes(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """customer_id, unsafe: the ids of all dishes that conflict with an allergy of the customer."""
    return hits_by_customer(allergies, menus).select("customer_id", F.array_distinct(F.flatten("hits.dishes")).alias("unsafe"))


def allergen_conflicts(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """customer_id, menu_id: one row per distinct conflicting pair."""
    return unsafe_dishes(allergies, menus).select("customer_id", F.explode("unsafe").alias("menu_id"))


def allergen_exposure_audit(meal_orders: DataFrame, allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Past orders whose dish conflicts with an allergy the customer has on record."""
    matched = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + F.when(
        F.array_contains(hit.dishes, F.col("menu_id")), hit.rows).otherwise(F.lit(0)))
    return (meal_orders.select("order_id", "customer_id", "menu_id", "ordered_at")
            .join(hits_by_customer(allergies, menus), "customer_id", "inner")
            .select("order_id", "customer_id", "menu_id", "ordered_at", matched.alias("matched_allergies"))
            .where(F.col("matched_allergies") > 0))


def menu_conflict_counts(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Per dish: how many distinct customers it is unsafe for."""
    per_menu = allergen_conflicts(allergies, menus).groupBy("menu_id") \
        .agg(F.count(F.lit(1)).alias("unsafe_customers"))
    return (menus.select("menu_id", "menu_name", "allergen_category")
            .join(per_menu, "menu_id", "left")
            .select("menu_id", "menu_name", "allergen_category",
                    F.coalesce("unsafe_customers", F.lit(0).cast("long")).alias("unsafe_customers")))


def safe_menu_counts(customers: DataFrame, allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Per customer: dishes of the catalogue free of conflicts, and the unsafe ones."""
    catalogue = menus.agg(F.count(F.lit(1))).scalar()
    unsafe = unsafe_dishes(allergies, menus).select("customer_id", F.size("unsafe").cast("long").alias("_unsafe"))
    u = F.coalesce("_unsafe", F.lit(0).cast("long"))
    return (customers.select("customer_id")
            .join(unsafe, "customer_id", "left")
            .select("customer_id", (catalogue - u).alias("safe_menus"), u.alias("unsafe_menus")))


def duplicate_allergies(allergies: DataFrame) -> DataFrame:
    """Allergies held twice or more by a customer, ignoring case and surrounding white space."""
    key = F.lower(F.regexp_replace("allergy_name", r"(?U)^\s+|\s+$", ""))
    return (allergies.withColumn("allergy_key", key)
            .groupBy("customer_id", "allergy_key")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("allergy_id")).alias("allergy_ids"))
            .where(F.col("n") >= 2))


def ingredient_text_gaps(recipes: DataFrame, menus: DataFrame, stock: DataFrame) -> DataFrame:
    """Recipe lines whose ingredient name is missing from the dish's ingredient text."""
    j = (recipes.select("recipe_id", "menu_id", "stock_id")
         .join(menus.select("menu_id", "ingredients"), "menu_id", "inner")
         .join(stock.select("stock_id", "ingredient_name"), "stock_id", "inner"))
    return (j.where(~F.lower("ingredients").contains(F.lower("ingredient_name")))
            .select("recipe_id", "menu_id", "stock_id", "ingredient_name"))
