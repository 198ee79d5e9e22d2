"""Rules that judge each order request alone against the stored tables.

These checks need no ordering between requests, so each is a handful of joins and a
`when` chain over the whole request feed. The serial admission in `admission` reuses them
for every rule that does not depend on earlier requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.operators import allergens
from tiffin.operators.calories import daily_calories


def distinct_requests(order_requests: DataFrame) -> DataFrame:
    """One row per request_id; replayed rows are identical copies, so any copy will do."""
    return order_requests.dropDuplicates(["request_id"])


def with_delivery_date(requests: DataFrame) -> DataFrame:
    """Add slot_norm (null for an unknown slot) and delivery_date from the slot's cutoff."""
    return (requests.withColumn("slot_norm", rules.slot_norm("slot"))
            .withColumn("delivery_date", rules.delivery_date("requested_at", "slot_norm")))


def daily_calories_on_requested_dates(requests: DataFrame, meal_orders: DataFrame, schedules: DataFrame,
                                      menus: DataFrame) -> DataFrame:
    """Scheduled kcal per customer and date, of the dates that `requests` would be delivered on."""
    dates = with_delivery_date(requests).select("delivery_date").distinct()
    return daily_calories(meal_orders, schedules.join(dates, "delivery_date", "left_semi"), menus)


def delivery_dates(requests: DataFrame) -> DataFrame:
    r = with_delivery_date(requests)
    return r.select("request_id", "slot_norm", "delivery_date",
                    F.when(F.col("slot_norm").isNull(), F.lit("BAD_SLOT")).alias("reason"))


def with_menu(requests: DataFrame, menus: DataFrame) -> DataFrame:
    """Add price, kcal, menu_known, total_price and order_kcal (64-bit) from today's menu."""
    m = menus.select("menu_id", "price", "kcal", F.lit(True).alias("menu_known"))
    portions = F.col("portions").cast("long")
    return (requests.join(m, "menu_id", "left")
            .withColumn("menu_known", F.coalesce("menu_known", F.lit(False)))
            .withColumn("total_price", F.col("price").cast("long") * portions)
            .withColumn("order_kcal", F.col("kcal").cast("long") * portions))


def price_orders(requests: DataFrame, menus: DataFrame) -> DataFrame:
    r = with_menu(requests, menus)
    known = F.col("menu_known")
    return r.select("request_id",
                    F.when(known, F.col("total_price")).alias("total_price"),
                    F.when(known, F.col("order_kcal")).alias("order_kcal"),
                    F.when(~known, F.lit("MENU_NOT_FOUND")).alias("reason"))


def with_customer(requests: DataFrame, customers: DataFrame, targets: DataFrame) -> DataFrame:
    """Add customer_known, status, has_target and target_kcal."""
    c = customers.select("customer_id", "status", F.lit(True).alias("customer_known"))
    t = targets.select("customer_id", "target_kcal", F.lit(True).alias("has_target"))
    return (requests.join(c, "customer_id", "left").join(t, "customer_id", "left")
            .withColumn("customer_known", F.coalesce("customer_known", F.lit(False)))
            .withColumn("has_target", F.coalesce("has_target", F.lit(False))))


def check_eligibility(requests: DataFrame, customers: DataFrame, targets: DataFrame) -> DataFrame:
    r = with_customer(requests, customers, targets)
    reason = (F.when(rules.not_subscribed("status"), F.lit("NOT_SUBSCRIBED"))
              .when(~F.col("has_target"), F.lit("NO_TARGET")))
    return r.select("request_id", reason.alias("reason"))


def with_allergens(requests: DataFrame, allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Add conflicts: distinct allergy rows of the customer that hit the requested dish.

    Only the (customer, dish) pairs that requests name are checked: their allergy rows
    meet the precomputed (allergy name, dish) matches in an equi-join.
    """
    pairs = requests.select("customer_id", "menu_id").distinct()
    rows = allergies.distinct().select("customer_id", F.lower("allergy_name").alias("name_l"))
    counts = (pairs.join(rows, "customer_id", "inner")
              .join(allergens.name_menu_matches(allergies, menus), ["name_l", "menu_id"], "inner")
              .groupBy("customer_id", "menu_id").agg(F.count(F.lit(1)).alias("conflicts")))
    return (requests.join(counts, ["customer_id", "menu_id"], "left")
            .withColumn("conflicts", F.coalesce("conflicts", F.lit(0).cast("long"))))


def check_allergens(requests: DataFrame, allergies: DataFrame, menus: DataFrame) -> DataFrame:
    r = with_allergens(requests, allergies, menus)
    return r.select("request_id", "conflicts",
                    F.when(F.col("conflicts") > 0, F.lit("ALLERGEN")).alias("reason"))


def recipe_needs(recipes: DataFrame, stock: DataFrame) -> DataFrame:
    """menu_id, stock_id, amount per portion (repeated lines summed), for stock that exists."""
    s = stock.select("stock_id").distinct()
    return (recipes.groupBy("menu_id", "stock_id").agg(F.sum(F.col("amount").cast("long")).alias("amount"))
            .join(s, "stock_id", "inner"))


def stock_available(stock: DataFrame) -> DataFrame:
    """stock_id, unit, available: pieces, or grams for kg items."""
    return stock.select("stock_id", "unit",
                        rules.available_units("unit", "quantity", "loose_grams").alias("available"))


def request_need_rows(requests: DataFrame, recipes: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per request and ingredient of its dish: need = amount x portions.

    Requests with null portions need nothing and get no rows.
    """
    needs = recipe_needs(recipes, stock)
    return (requests.where(F.col("portions").isNotNull())
            .join(needs, "menu_id", "inner")
            .withColumn("need", F.col("amount") * F.col("portions").cast("long"))
            .drop("amount"))


def check_stock(requests: DataFrame, recipes: DataFrame, stock: DataFrame) -> DataFrame:
    r = requests.select("request_id", "menu_id", "portions")
    short = (request_need_rows(r, recipes, stock)
             .join(stock_available(stock), "stock_id", "inner")
             .groupBy("request_id")
             .agg(F.count_if(F.col("need") > F.col("available")).cast("int").alias("short_items")))
    out = r.select("request_id").join(short, "request_id", "left") \
        .withColumn("short_items", F.coalesce("short_items", F.lit(0)))
    return out.select("request_id", "short_items",
                      F.when(F.col("short_items") > 0, F.lit("OUT_OF_STOCK")).alias("reason"))


def with_scheduled_kcal(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Add scheduled_kcal: kcal already scheduled for the customer on the delivery date (0 if none)."""
    d = daily.select("customer_id", "delivery_date", F.col("kcal").alias("scheduled_kcal"))
    return (requests.join(d, ["customer_id", "delivery_date"], "left")
            .withColumn("scheduled_kcal", F.coalesce("scheduled_kcal", F.lit(0).cast("long"))))


def check_calorie_cap(requests: DataFrame, menus: DataFrame, targets: DataFrame, daily: DataFrame) -> DataFrame:
    r = with_delivery_date(requests)
    r = with_menu(r, menus)
    r = r.join(targets.select("customer_id", "target_kcal", F.lit(True).alias("has_target")), "customer_id", "left")
    r = with_scheduled_kcal(r, daily)
    ok = F.col("slot_norm").isNotNull() & F.col("menu_known")
    over = F.coalesce(F.col("scheduled_kcal") + F.col("order_kcal") > F.col("target_kcal"), F.lit(False))
    reason = (F.when(F.col("slot_norm").isNull(), F.lit("BAD_SLOT"))
              .when(~F.col("menu_known"), F.lit("MENU_NOT_FOUND"))
              .when(F.col("has_target").isNull(), F.lit("NO_TARGET"))
              .when(over, F.lit("CALORIE_CAP")))
    return r.select("request_id", "delivery_date",
                    F.when(ok, F.col("scheduled_kcal")).alias("scheduled_kcal"),
                    F.when(ok, F.col("order_kcal")).alias("order_kcal"),
                    "target_kcal", reason.alias("reason"))


def request_facts(requests: DataFrame, customers: DataFrame, targets: DataFrame, allergies: DataFrame,
                  menus: DataFrame, daily: DataFrame | None) -> DataFrame:
    """Every fact about a request that does not depend on other requests.

    Adds slot_norm, delivery_date, menu facts, customer facts, conflicts and, if `daily`
    is given, the kcal already scheduled from the history.
    """
    r = with_delivery_date(requests)
    r = with_menu(r, menus)
    r = with_customer(r, customers, targets)
    r = with_allergens(r, allergies, menus)
    return r if daily is None else with_scheduled_kcal(r, daily)


def rule_flags(r: DataFrame) -> DataFrame:
    """Add the static rule results, in the order they are applied."""
    return (r.withColumn("bad_slot", F.col("slot_norm").isNull())
            .withColumn("no_menu", ~F.col("menu_known"))
            .withColumn("no_target", ~F.col("has_target"))
            .withColumn("not_subscribed", rules.not_subscribed("status"))
            .withColumn("allergen", F.col("conflicts") > 0)
            .withColumn("bad_portions", F.col("portions").isNull())
            .withColumn("unknown_customer", ~F.col("customer_known")))


def cap_exceeded(scheduled: str, order_kcal: str = "order_kcal", target: str = "target_kcal"):
    """Scheduled plus requested kcal strictly above the target; unknown values pass."""
    return F.coalesce(F.col(scheduled) + F.col(order_kcal) > F.col(target), F.lit(False))


def precheck_orders(requests: DataFrame, customers: DataFrame, targets: DataFrame, allergies: DataFrame,
                    menus: DataFrame, recipes: DataFrame, stock: DataFrame, daily: DataFrame) -> DataFrame:
    """First failing rule of every request judged alone; couriers are not considered."""
    facts = rule_flags(request_facts(requests, customers, targets, allergies, menus, daily))
    short = check_stock(requests, recipes, stock).select("request_id", "short_items")
    r = facts.join(short, "request_id", "left")
    reason = (F.when(F.col("bad_slot"), F.lit("BAD_SLOT"))
              .when(F.col("no_menu"), F.lit("MENU_NOT_FOUND"))
              .when(F.col("no_target"), F.lit("NO_TARGET"))
              .when(cap_exceeded("scheduled_kcal"), F.lit("CALORIE_CAP"))
              .when(F.col("not_subscribed"), F.lit("NOT_SUBSCRIBED"))
              .when(F.col("allergen"), F.lit("ALLERGEN"))
              .when(F.col("short_items") > 0, F.lit("OUT_OF_STOCK"))
              .when(F.col("bad_portions"), F.lit("BAD_PORTIONS"))
              .when(F.col("unknown_customer"), F.lit("UNKNOWN_CUSTOMER")))
    return r.select("request_id", "delivery_date", reason.alias("reason"))
