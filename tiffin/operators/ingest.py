"""Ingest validation: keep rows that satisfy the declared rules, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.schema import TABLES


def _broken(checks: list[tuple[str, object]]):
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def validate_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean customers with canonical sex and status, quarantined rows with their broken rules)."""
    c = F.col
    checks = [
        ("customer_name:NOT_NULL", c("customer_name").isNull()),
        ("customer_name:LENGTH", F.coalesce(F.char_length("customer_name") > 100, F.lit(False))),
        ("age:NOT_NULL", c("age").isNull()),
        ("address:NOT_NULL", c("address").isNull()),
        ("address:LENGTH", F.coalesce(F.char_length("address") > 255, F.lit(False))),
        ("weight_kg:NOT_NULL", c("weight_kg").isNull()),
        ("height_cm:NOT_NULL", c("height_cm").isNull()),
        ("sex:ENUM", ~F.coalesce(F.upper("sex").isin("M", "F"), F.lit(False))),
        ("status:ENUM", ~F.coalesce(F.lower("status").isin("subscribed", "browsing"), F.lit(False))),
    ]
    tagged = customers.withColumn("broken_rules", _broken(checks))
    ok = F.size("broken_rules") == 0
    clean = (tagged.where(ok).withColumn("sex", F.upper("sex")).withColumn("status", F.lower("status"))
             .select(*TABLES["customers"].names))
    quarantine = tagged.where(~ok)
    return clean, quarantine


def validate_order_requests(order_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one clean row per valid request_id with lower-case slot, quarantined rows with a reason)."""
    r = order_requests.dropDuplicates(["request_id"]).withColumn("_slot", rules.slot_norm("slot"))
    reason = (F.when(F.col("_slot").isNull(), F.lit("BAD_SLOT"))
              .when(F.col("portions").isNull(), F.lit("BAD_PORTIONS")))
    tagged = r.withColumn("reason", reason)
    clean = (tagged.where(F.col("reason").isNull()).withColumn("slot", F.col("_slot"))
             .select(*TABLES["order_requests"].names))
    quarantine = tagged.where(F.col("reason").isNotNull()).drop("_slot")
    return clean, quarantine
