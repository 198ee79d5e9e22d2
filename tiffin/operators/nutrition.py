"""Daily calorie and macro targets from body data, and merging them into stored targets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_COLUMNS = ["customer_id", "nutritionist_id", "target_kcal", "protein_g", "fat_g", "carb_g"]

# Mifflin-St Jeor: 10 kg + 6.25 cm - 5 age, then +5 for men and -161 otherwise.
# Macros take 15 % protein and 60 % carbs at 4 kcal/g, and 25 % fat at 9 kcal/g.
MACRO_LIMIT = Decimal("999.99")


def _round_half_away(x, scale: int):
    # Spark's round on a decimal rounds half away from zero.
    return F.round(x, scale)


def nutrition_targets(customers: DataFrame) -> DataFrame:
    """customer_id, target_kcal, protein_g, fat_g, carb_g, reason for every customer row.

    Arithmetic is exact decimal: 1698.75 kcal rounds to 1699 and 1228.5 to 1229.
    Missing weight, height or age gives BODY_DATA_MISSING; a macro beyond +-999.99 gives
    OUT_OF_RANGE with the macros left null.
    """
    missing = F.col("weight_kg").isNull() | F.col("height_cm").isNull() | F.col("age").isNull()
    sex_term = F.when(F.lower(F.col("sex")) == "m", F.lit(5)).otherwise(F.lit(-161))
    raw = (F.col("weight_kg") * F.lit(10) + F.col("height_cm") * F.lit(Decimal("6.25"))
           - F.col("age").cast("decimal(12,0)") * F.lit(5) + sex_term)
    kcal = _round_half_away(raw, 0).cast("int")
    kd = F.col("target_kcal").cast("decimal(12,0)")
    protein = _round_half_away(kd * F.lit(Decimal("0.0375")), 2)
    fat = _round_half_away(kd / F.lit(Decimal("36")), 2)
    carb = _round_half_away(kd * F.lit(Decimal("0.15")), 2)
    out_of_range = (F.abs(F.col("_p")) > MACRO_LIMIT) | (F.abs(F.col("_f")) > MACRO_LIMIT) \
        | (F.abs(F.col("_c")) > MACRO_LIMIT)
    base = customers.select(
        "customer_id",
        F.when(~missing, kcal).alias("target_kcal"),
        F.when(missing, F.lit("BODY_DATA_MISSING")).alias("_missing"))
    with_macros = base.select("customer_id", "target_kcal", "_missing",
                              protein.alias("_p"), fat.alias("_f"), carb.alias("_c"))
    reason = F.coalesce(F.col("_missing"), F.when(out_of_range, F.lit("OUT_OF_RANGE")))
    keep = reason.isNull()
    return with_macros.select(
        "customer_id",
        F.col("target_kcal"),
        F.when(keep, F.col("_p").cast("decimal(5,2)")).alias("protein_g"),
        F.when(keep, F.col("_f").cast("decimal(5,2)")).alias("fat_g"),
        F.when(keep, F.col("_c").cast("decimal(5,2)")).alias("carb_g"),
        reason.alias("reason"))


def upsert_targets(targets: DataFrame, updates: DataFrame, order_col: str) -> DataFrame:
    """Next targets table: per customer the latest update (by `order_col`) replaces the stored row.

    The latest update is picked with a partial `max_by` aggregate, so a customer with a
    huge number of updates is reduced on the map side rather than in one window.
    """
    value_cols = [c for c in TARGET_COLUMNS if c != "customer_id"]
    latest = (updates
              .groupBy("customer_id")
              .agg(F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_u"))
              .select("customer_id", *[F.col(f"_u.{c}").alias(c) for c in value_cols]))
    kept = targets.join(latest.select("customer_id"), "customer_id", "left_anti")
    return kept.select(*TARGET_COLUMNS).unionByName(latest.select(*TARGET_COLUMNS))


def refresh_targets(customers: DataFrame, targets: DataFrame, nutritionist_id: int) -> DataFrame:
    """Recompute every customer's target and upsert it on behalf of one nutritionist."""
    computed = nutrition_targets(customers).where(F.col("reason").isNull())
    updates = computed.select(
        "customer_id", F.lit(nutritionist_id).cast("long").alias("nutritionist_id"),
        "target_kcal", "protein_g", "fat_g", "carb_g", F.lit(0).alias("_seq"))
    return upsert_targets(targets, updates, "_seq")


def body_data_rejects(customers: DataFrame) -> DataFrame:
    """Customers whose target cannot be computed because body data is missing."""
    return nutrition_targets(customers).where(F.col("reason") == "BODY_DATA_MISSING").select("customer_id", "reason")


def stale_targets(customers: DataFrame, targets: DataFrame) -> DataFrame:
    """Stored targets that differ from the formula on current body data."""
    computed = nutrition_targets(customers).where(F.col("reason").isNull())
    c = computed.select("customer_id", F.col("target_kcal").alias("computed_kcal"),
                        F.col("protein_g").alias("c_p"), F.col("fat_g").alias("c_f"),
                        F.col("carb_g").alias("c_c"))
    joined = targets.join(c, "customer_id", "inner")
    macros_differ = (~F.col("protein_g").eqNullSafe(F.col("c_p"))
                     | ~F.col("fat_g").eqNullSafe(F.col("c_f"))
                     | ~F.col("carb_g").eqNullSafe(F.col("c_c")))
    kcal_differ = ~F.col("target_kcal").eqNullSafe(F.col("computed_kcal"))
    return (joined.where(kcal_differ | macros_differ)
            .select("customer_id",
                    F.col("target_kcal").alias("stored_kcal"),
                    "computed_kcal",
                    (F.col("target_kcal").cast("long") - F.col("computed_kcal").cast("long")).alias("kcal_diff"),
                    macros_differ.alias("macros_differ")))
