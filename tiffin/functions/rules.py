"""Column expressions for the business rules shared by many jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schema import SLOTS

# Order cutoffs per slot, in seconds after midnight: breakfast 06:00:00, lunch 10:00:00,
# dinner 15:00:00. A request strictly after its cutoff is delivered the next day.
SLOT_CUTOFF_SECONDS = {"breakfast": 6 * 3600, "lunch": 10 * 3600, "dinner": 15 * 3600}

# Calorie band around the target that counts as on target, in kcal (inclusive).
ON_TARGET_BAND = 150


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_norm(slot: str | Column) -> Column:
    """Lower-cased slot when it is a known slot ignoring case (white space counts), else null."""
    lowered = F.lower(col(slot))
    return F.when(lowered.isin(*SLOTS), lowered)


def seconds_of_day(ts: str | Column) -> Column:
    """Time of day in whole seconds; a fraction of a second is dropped."""
    t = col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def delivery_date(ts: str | Column, norm_slot: str | Column) -> Column:
    """Calendar date of the request, or the next day when it is past the slot's cutoff."""
    s = col(norm_slot)
    cutoff = F.when(s == "breakfast", F.lit(SLOT_CUTOFF_SECONDS["breakfast"])) \
        .when(s == "lunch", F.lit(SLOT_CUTOFF_SECONDS["lunch"])) \
        .when(s == "dinner", F.lit(SLOT_CUTOFF_SECONDS["dinner"]))
    day = F.to_date(col(ts))
    return F.when(cutoff.isNotNull(),
                  F.when(seconds_of_day(ts) > cutoff, F.date_add(day, 1)).otherwise(day))


def not_subscribed(status: str | Column) -> Column:
    """True when a known status is anything but 'subscribed' ignoring case.

    A null status, including a missing customer row, does not fail the rule.
    """
    s = col(status)
    return F.coalesce(F.lower(s) != F.lit("subscribed"), F.lit(False))


def is_status(status: str | Column, value: str) -> Column:
    """Case-insensitive equality with white space kept; null is never equal."""
    return F.coalesce(F.lower(col(status)) == F.lit(value), F.lit(False))


def is_delivered(status: str | Column) -> Column:
    return is_status(status, "delivered")


def is_in_transit(status: str | Column) -> Column:
    return is_status(status, "in_transit")


def available_units(unit: str | Column, quantity: str | Column, loose_grams: str | Column) -> Column:
    """Stock on hand in recipe units: pieces for `pcs`, grams (kg * 1000 + loose grams) otherwise."""
    q = col(quantity).cast("long")
    return F.when(col(unit) == "pcs", q).otherwise(q * 1000 + col(loose_grams).cast("long"))


def borrow_kg(unit: str | Column, quantity: str | Column, loose_grams: str | Column) -> tuple[Column, Column]:
    """Borrow whole kilograms for negative loose grams; grams never carry upwards.

    b = ceil(-grams / 1000); quantity - b and grams + 1000 * b. Other rows unchanged.
    """
    q = col(quantity).cast("long")
    g = col(loose_grams).cast("long")
    needs = (col(unit) != "pcs") & (g < 0)
    b = F.floor((-g + 999) / 1000).cast("long")
    return (F.when(needs, q - b).otherwise(q), F.when(needs, g + b * 1000).otherwise(g))
