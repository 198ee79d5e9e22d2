"""Column, key and reference checks over the stored tables, driven by the declarations.

Each check is one scan per table (column rules become an array of findings that is
exploded once), so checking every table is a union of independent scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.sizing import materialize
from tiffin.schema import PARENTS_FIRST, RELATIONS, STORED_TABLES, TABLES, Table


def column_rules(spec: Table) -> list[tuple[str, str, Column]]:
    """Column name, rule and breach condition of every declared column rule of a table."""
    out = []
    for c in spec.columns:
        v = F.col(c.name)
        if not c.nullable:
            out.append((c.name, "NOT_NULL", v.isNull()))
        if c.allowed:
            out.append((c.name, "ENUM", v.isNotNull() & ~F.lower(v).isin(*[a.lower() for a in c.allowed])))
        if c.max_len:
            out.append((c.name, "LENGTH", F.coalesce(F.char_length(v) > c.max_len, F.lit(False))))
    return out


def check_columns(db) -> DataFrame:
    """table_name, row_key, column_name, rule for every NOT_NULL, ENUM or LENGTH breach."""
    parts = []
    for spec in STORED_TABLES:
        findings = [F.when(breach, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")))
                    for name, rule, breach in column_rules(spec)]
        df = db[spec.name].select(F.col(spec.key).cast("long").alias("row_key"),
                                  F.explode(F.array_compact(F.array(*findings))).alias("f"))
        parts.append(df.select(F.lit(spec.name).alias("table_name"), "row_key",
                               F.col("f.column_name").alias("column_name"), F.col("f.rule").alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def constrained_load(db) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the stored tables, refusing rows that break a rule and all rows that depend on them.

    Returns the refused rows (table_name, row_key, reason) and the accepted rows of every
    table. The reason is the first that applies of NOT_NULL, ENUM, LENGTH and MISSING_PARENT.
    Parents are loaded first, so one pass over the tables passes refusals on to the end.
    """
    refused, accepted = [], {}
    for name in PARENTS_FIRST:
        spec = TABLES[name]
        broken = [F.when(breach, F.lit(rule)) for wanted in ("NOT_NULL", "ENUM", "LENGTH")
                  for _, rule, breach in column_rules(spec) if rule == wanted]
        rows = db[name].withColumn("_reason", F.coalesce(*broken))
        for rel in (r for r in RELATIONS if r.child == name):
            parents = accepted[rel.parent].select(F.col(TABLES[rel.parent].key).alias("_ref")).distinct()
            missing = F.when(F.col(rel.column).isNotNull() & F.col("_ref").isNull(), F.lit("MISSING_PARENT"))
            rows = (rows.join(parents, F.col(rel.column) == F.col("_ref"), "left")
                    .withColumn("_reason", F.coalesce("_reason", missing)).drop("_ref"))
        rows = materialize(rows)
        accepted[name] = rows.where(F.col("_reason").isNull()).select(*spec.names)
        refused.append(rows.where(F.col("_reason").isNotNull())
                       .select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"), F.col("_reason").alias("reason")))
    return reduce(DataFrame.unionByName, refused), accepted


def check_primary_keys(db, tables: list[str] | None = None) -> DataFrame:
    """table_name, key_value, n for repeated keys, plus one row for null keys when any."""
    parts = []
    for name in tables or list(TABLES):
        key = TABLES[name].key
        parts.append(db[name].groupBy(F.col(key).cast("long").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("key_value").isNull() | (F.col("n") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value", "n"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(db) -> DataFrame:
    """relation, child_key, missing for every non-null reference without a parent row.

    References to the same parent table are checked together, so each parent is read and
    joined once, however many relations name it.
    """
    parts = []
    for parent in dict.fromkeys(rel.parent for rel in RELATIONS):
        references = [db[rel.child].where(F.col(rel.column).isNotNull())
                      .select(F.lit(rel.label).alias("relation"), F.col(TABLES[rel.child].key).cast("long").alias("child_key"),
                              F.col(rel.column).cast("long").alias("missing"))
                      for rel in RELATIONS if rel.parent == parent]
        keys = db[parent].select(F.col(TABLES[parent].key).cast("long").alias("missing"))
        parts.append(reduce(DataFrame.unionByName, references).join(keys, "missing", "left_anti")
                     .select("relation", "child_key", "missing"))
    return reduce(DataFrame.unionByName, parts)


def integrity_summary(columns: DataFrame, keys: DataFrame, refs: DataFrame) -> DataFrame:
    """check, subject, rule, findings: one row per kind of finding with its count."""
    c = columns.groupBy(F.concat_ws(".", "table_name", "column_name").alias("subject"), "rule") \
        .agg(F.count(F.lit(1)).alias("findings")).withColumn("check", F.lit("columns"))
    k = keys.withColumn("rule", F.when(F.col("key_value").isNull(), F.lit("NULL")).otherwise(F.lit("REPEATED"))) \
        .groupBy(F.col("table_name").alias("subject"), "rule").agg(F.sum("n").alias("findings")) \
        .withColumn("check", F.lit("keys"))
    r = refs.groupBy(F.col("relation").alias("subject")).agg(F.count(F.lit(1)).alias("findings")) \
        .withColumn("rule", F.lit("ORPHAN")).withColumn("check", F.lit("references"))
    cols = ["check", "subject", "rule", "findings"]
    return c.select(*cols).unionByName(k.select(*cols)).unionByName(r.select(*cols))
