"""Declared schemas of the twelve tables, with defaults, column rules and relations.

The declarations are the single source of truth for the typed loader, the column and
key checks, the foreign-key check and the delete/rekey actions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DEC52 = T.DecimalType(5, 2)
DATE = T.DateType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    default: object = None
    allowed: tuple[str, ...] | None = None  # compared ignoring case, white space kept
    max_len: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    stored: bool = True  # False for raw request feeds

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


SLOTS = ("breakfast", "lunch", "dinner")

TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table("menus", (
            Column("menu_id", LONG),
            Column("menu_name", STR, max_len=100),
            Column("price", INT),
            Column("kcal", INT, default=0),
            Column("allergen_category", STR, nullable=True, max_len=100),
            Column("ingredients", STR),
        )),
        Table("ingredient_stock", (
            Column("stock_id", LONG),
            Column("admin_id", LONG),
            Column("ingredient_name", STR, max_len=100),
            Column("unit", STR, allowed=("kg", "pcs")),
            Column("quantity", INT, default=0),
            Column("loose_grams", INT, default=0),
        )),
        Table("recipes", (
            Column("recipe_id", LONG),
            Column("menu_id", LONG),
            Column("stock_id", LONG),
            Column("amount", INT),
        )),
        Table("customers", (
            Column("customer_id", LONG),
            Column("customer_name", STR, max_len=100),
            Column("age", INT),
            Column("address", STR, max_len=255),
            Column("weight_kg", DEC52),
            Column("height_cm", DEC52),
            Column("sex", STR, allowed=("M", "F")),
            Column("status", STR, default="browsing", allowed=("subscribed", "browsing")),
        )),
        Table("targets", (
            Column("customer_id", LONG),
            Column("nutritionist_id", LONG),
            Column("target_kcal", INT),
            Column("protein_g", DEC52),
            Column("fat_g", DEC52),
            Column("carb_g", DEC52),
        )),
        Table("allergies", (
            Column("allergy_id", LONG),
            Column("customer_id", LONG),
            Column("allergy_name", STR, max_len=100),
        )),
        Table("couriers", (
            Column("courier_id", LONG),
            Column("courier_name", STR, max_len=100),
        )),
        Table("meal_orders", (
            Column("order_id", LONG),
            Column("customer_id", LONG),
            Column("menu_id", LONG),
            Column("slot", STR, allowed=SLOTS),
            Column("portions", INT),
            Column("ordered_at", TS),
            Column("total_price", LONG),
        )),
        Table("schedules", (
            Column("schedule_id", LONG),
            Column("order_id", LONG, nullable=True),
            Column("customer_id", LONG),
            Column("menu_id", LONG),
            Column("courier_id", LONG, nullable=True),
            Column("delivery_date", DATE),
            Column("dispatch_status", STR, nullable=True, max_len=100),
        )),
        Table("deliveries", (
            Column("delivery_id", LONG),
            Column("schedule_id", LONG),
            Column("courier_id", LONG),
            Column("delivery_status", STR, default="in_transit", max_len=50),
            Column("order_status", STR, nullable=True, max_len=50),
        )),
        Table("order_requests", (
            Column("request_id", LONG),
            Column("requested_at", TS),
            Column("customer_id", LONG),
            Column("menu_id", LONG),
            Column("slot", STR, nullable=True),
            Column("portions", INT, nullable=True),
        ), stored=False),
        Table("confirm_requests", (
            Column("request_id", LONG),
            Column("confirmed_at", TS),
            Column("schedule_id", LONG),
        ), stored=False),
    ]
}

STORED_TABLES = [t for t in TABLES.values() if t.stored]

# Grams per portion of a dish, kept by the kitchen beside the declared tables; not every dish has a row.
MENU_MACROS = Table("menu_macros", (
    Column("menu_id", LONG),
    Column("protein_g", DEC52, nullable=True),
    Column("fat_g", DEC52, nullable=True),
    Column("carb_g", DEC52, nullable=True),
))


@dataclass(frozen=True)
class Relation:
    """A foreign key child.column > parent, with its delete action."""

    child: str
    column: str
    parent: str
    on_delete: str  # "cascade", "set_null" or "restrict"

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}>{self.parent}"


RELATIONS: tuple[Relation, ...] = (
    Relation("targets", "customer_id", "customers", "cascade"),
    Relation("allergies", "customer_id", "customers", "cascade"),
    Relation("recipes", "menu_id", "menus", "cascade"),
    Relation("recipes", "stock_id", "ingredient_stock", "cascade"),
    Relation("meal_orders", "customer_id", "customers", "restrict"),
    Relation("meal_orders", "menu_id", "menus", "restrict"),
    Relation("schedules", "order_id", "meal_orders", "set_null"),
    Relation("schedules", "customer_id", "customers", "restrict"),
    Relation("schedules", "menu_id", "menus", "restrict"),
    Relation("schedules", "courier_id", "couriers", "restrict"),
    Relation("deliveries", "schedule_id", "schedules", "cascade"),
    Relation("deliveries", "courier_id", "couriers", "restrict"),
)

# Every stored table after the tables it refers to. Loads follow this order, deletes its reverse.
PARENTS_FIRST = ("customers", "couriers", "menus", "ingredient_stock", "targets", "allergies", "recipes",
                 "meal_orders", "schedules", "deliveries")
