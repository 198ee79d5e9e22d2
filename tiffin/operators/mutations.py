"""Table changes with the declared key actions; every change returns the next snapshot.

Parquet tables are not updated in place: each operator returns new DataFrames that a job
then writes as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.sizing import exclusive_running_sum, materialize, ordered_buckets
from tiffin.schema import PARENTS_FIRST, RELATIONS, TABLES

# Stored ids take so little space that Spark would broadcast millions of deleted keys, each time through its driver.
BROADCAST_KEYS = 100_000


def update_rows(table: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional update: assigned columns take the new value where `predicate` holds."""
    return table.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def set_subscription(customers: DataFrame, keys: DataFrame, status: str) -> DataFrame:
    """Whole next customers table with `status` for the customers listed in `keys`."""
    k = keys.select("customer_id").distinct().withColumn("_hit", F.lit(True))
    j = customers.join(k, "customer_id", "left")
    return update_rows(j, F.coalesce("_hit", F.lit(False)), {"status": F.lit(status)}) \
        .select(*TABLES["customers"].names)


def tag_allergens(menus: DataFrame, tags: DataFrame) -> DataFrame:
    """Whole next menus table: dishes listed in `tags` (menu_id, category) get that allergen category.

    Of several categories for one dish the last in alphabetical order counts.
    """
    t = tags.groupBy("menu_id").agg(F.max("category").alias("_category"), F.lit(True).alias("_hit"))
    tagged = update_rows(menus.join(t, "menu_id", "left"), F.coalesce("_hit", F.lit(False)),
                         {"allergen_category": F.col("_category")})
    return tagged.select(*TABLES["menus"].names)


def delete_rows(db, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the rows listed in `keys` (table_name, row_key) with the declared key actions.

    Tables are served children first, each seeing what the earlier ones left. A row that a
    restricting table still names is BLOCKED and changes nothing; any other is DELETED.
    Returns one row per listed existing row (table_name, row_key, outcome, `cascaded` child
    rows removed with it, `detached` child rows that lost their reference), and the next
    version of every stored table. Tables that cascade have no children of their own, so
    one level of cascades is complete. Each table's outcome is stored before the next table
    is served, which keeps the plans short.
    """
    outcomes = None
    for name in reversed(PARENTS_FIRST):
        key = TABLES[name].key
        existing = db[name].select(F.col(key).alias("row_key"))
        listed = existing.join(keys.where(F.col("table_name") == name).select("row_key"), "row_key", "left_semi").distinct()
        result = listed.select("row_key", *(F.lit(0).cast("long").alias(n) for n in ("restrict", "cascade", "set_null")))
        relations = [r for r in RELATIONS if r.parent == name]
        for rel in relations:
            children = db[rel.child].select(F.col(rel.column).alias("row_key")).join(listed, "row_key", "left_semi")
            result = result.unionByName(children.groupBy("row_key").agg(F.count(F.lit(1)).alias(rel.on_delete)),
                                        allowMissingColumns=True)
        result = result.groupBy("row_key").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("restrict", "cascade", "set_null")))
        free = F.col("restrict") == 0
        result = materialize(result.select(
            F.lit(name).alias("table_name"), "row_key", F.when(free, F.lit("DELETED")).otherwise(F.lit("BLOCKED")).alias("outcome"),
            F.when(free, F.col("cascade")).otherwise(F.lit(0)).alias("cascaded"),
            F.when(free, F.col("set_null")).otherwise(F.lit(0)).alias("detached")))
        outcomes = result if outcomes is None else outcomes.unionByName(result)

        gone = result.where(F.col("outcome") == "DELETED").select(F.col("row_key").alias("_gone"))
        if result.count() > BROADCAST_KEYS:
            gone = gone.hint("merge")
        nxt = {name: db[name].join(gone, F.col(key) == F.col("_gone"), "left_anti")}
        for rel in relations:
            child, named = db[rel.child], F.col(rel.column) == F.col("_gone")
            if rel.on_delete == "cascade":
                nxt[rel.child] = child.join(gone, named, "left_anti")
            elif rel.on_delete == "set_null":
                nxt[rel.child] = (update_rows(child.join(gone, named, "left"), F.col("_gone").isNotNull(), {rel.column: F.lit(None)})
                                  .select(*TABLES[rel.child].names))
        db = db.replace(**nxt)
    return outcomes, {name: db[name] for name in PARENTS_FIRST}


def delete_customers(db, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(customer_id, outcome per listed existing customer; next customers, targets, allergies).

    A customer with any order or schedule is BLOCKED (restrict); otherwise DELETED, and
    its target and allergies go with it (cascade).
    """
    k = keys.select("customer_id").distinct().join(db.customers.select("customer_id").distinct(),
                                                   "customer_id", "left_semi")
    used = db.meal_orders.select("customer_id").unionByName(db.schedules.select("customer_id")).distinct() \
        .withColumn("_used", F.lit(True))
    outcome = k.join(used, "customer_id", "left").select(
        "customer_id", F.when(F.col("_used"), F.lit("BLOCKED")).otherwise(F.lit("DELETED")).alias("outcome"))
    gone = outcome.where(F.col("outcome") == "DELETED").select("customer_id")
    nxt = {name: db[name].join(gone, "customer_id", "left_anti").select(*TABLES[name].names)
           for name in ["customers", "targets", "allergies"]}
    return outcome, nxt


def delete_orders(db, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(order_id, detached per removed order; next meal_orders and schedules).

    Schedules of a removed order keep their rows with a null order_id (set null); stock
    is not restored.
    """
    k = keys.select("order_id").distinct()
    removed = db.meal_orders.select("order_id").join(k, "order_id", "left_semi")
    detached = db.schedules.where(F.col("order_id").isNotNull()).join(k, "order_id", "left_semi") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    outcome = removed.join(detached, "order_id", "left").select(
        "order_id", F.coalesce("_n", F.lit(0).cast("long")).alias("detached"))
    hit = k.withColumn("_hit", F.lit(True))
    sched = db.schedules.join(hit, "order_id", "left")
    nxt_sched = update_rows(sched, F.coalesce("_hit", F.lit(False)), {"order_id": F.lit(None).cast("long")}) \
        .select(*TABLES["schedules"].names)
    nxt = {"meal_orders": db.meal_orders.join(k, "order_id", "left_anti").select(*TABLES["meal_orders"].names),
           "schedules": nxt_sched}
    return outcome, nxt


def rekey(db, table: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Change the keys of `table` by `mapping` (old_id, new_id) and carry them into every child.

    Values without a mapping stay as they are. The mapping is joined, never broadcast
    blindly: its size follows the parent table.
    """
    key = TABLES[table].key
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    out = {}

    def apply(df: DataFrame, col: str, name: str) -> DataFrame:
        j = df.join(m, F.col(col) == F.col("_old"), "left")
        return j.withColumn(col, F.coalesce("_new", col)).select(*TABLES[name].names)

    out[table] = apply(db[table], key, table)
    for rel in RELATIONS:
        if rel.parent == table:
            base = out.get(rel.child, db[rel.child])
            out[rel.child] = apply(base, rel.column, rel.child)
    return out


def append_rows(new_rows: DataFrame, existing: DataFrame, key: str, order_cols: list[str],
                buckets: int) -> DataFrame:
    """Give `new_rows` increasing ids after the largest existing `key`, in `order_cols` order."""
    base = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    tagged = ordered_buckets(new_rows, order_cols, buckets, "_bucket")
    ranked = exclusive_running_sum(tagged, [], "_bucket", order_cols, F.lit(1), "_before")
    return ranked.withColumn(key, base + F.col("_before") + 1).drop("_bucket", "_before")
