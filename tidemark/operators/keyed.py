"""Set-based changes to keyed tables and versioned wide-column cells.

A keyed table is a DataFrame plus its key columns. Every change operator
takes the table and a batch of changes and returns the whole new table;
:mod:`tidemark.sources.versions` stores it as a new version. Changes are matched on keys trimmed of
surrounding spaces; case matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["state", "city"]
OPS = ("upsert", "update", "delete", "insert")

PREDICATES = {
    "is_null": lambda c, v: c.isNull(),
    "is_not_null": lambda c, v: c.isNotNull(),
    "eq": lambda c, v: c == v,
    "ne": lambda c, v: c != v,
    "gt": lambda c, v: c > v,
    "ge": lambda c, v: c >= v,
    "lt": lambda c, v: c < v,
    "le": lambda c, v: c <= v,
    "like": lambda c, v: c.like(v),
    "not_like": lambda c, v: ~c.like(v),
    "in": lambda c, v: c.isin(list(v)),
    "not_in": lambda c, v: ~c.isin(list(v)),
    "between": lambda c, v: c.between(v[0], v[1]),
    "not_between": lambda c, v: ~c.between(v[0], v[1]),
}


def criteria(groups: Sequence[Sequence[tuple]]) -> Column:
    """An OR of AND-groups of ``(column, predicate, operand)`` tests.

    Empty groups are skipped and no groups at all selects everything. A
    missing operand for a predicate that needs one is an error. Comparisons
    follow SQL: a test on null is not true.
    """
    ors = []
    for g in groups:
        if not g:
            continue
        ands = None
        for col, pred, *rest in g:
            if pred not in PREDICATES:
                raise ValueError(f"unknown predicate {pred!r}")
            value = rest[0] if rest else None
            if value is None and pred not in ("is_null", "is_not_null"):
                raise ValueError(f"predicate {pred!r} on {col!r} needs an operand")
            e = PREDICATES[pred](F.col(col), value)
            ands = e if ands is None else ands & e
        ors.append(ands)
    if not ors:
        return F.lit(True)
    out = ors[0]
    for e in ors[1:]:
        out = out | e
    return F.coalesce(out, F.lit(False))


def trimmed_changes(changes: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    return changes.select(*[c if c not in key else F.trim(c).alias(c) for c in changes.columns])


def latest_per_key(changes: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The latest change per key by (changed_at, change_id); partial-aggregated."""
    cols = [c for c in changes.columns if c not in key]
    w = F.max_by(F.struct(*cols), F.struct("changed_at", "change_id"))
    return changes.groupBy(*key).agg(w.alias("_c")).select(*key, *[F.col("_c." + c).alias(c) for c in cols])


def insert_rows(table: DataFrame, rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Add rows whose key is absent; existing keys are not changed."""
    new = rows.select(*table.columns).join(table.select(*key), list(key), "left_anti")
    return table.unionByName(new)


def upsert_rows(table: DataFrame, rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Insert or replace whole rows by key."""
    rows = rows.select(*table.columns)
    return table.join(rows.select(*key), list(key), "left_anti").unionByName(rows)


def update_by_keys(table: DataFrame, rows: DataFrame, value: str, key: Sequence[str] = KEY) -> DataFrame:
    """Set ``value`` of existing keys from ``rows``; other keys are unchanged."""
    r = rows.select(*key, F.col(value).alias("_new"))
    j = table.join(r, list(key), "left")
    return j.withColumn(value, F.coalesce("_new", value)).drop("_new").select(*table.columns)


def update_where(table: DataFrame, predicate: Column, value: str, new_value: Column) -> DataFrame:
    return table.withColumn(value, F.when(F.coalesce(predicate, F.lit(False)), new_value)
                            .otherwise(F.col(value)))


def delete_by_keys(table: DataFrame, keys: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    return table.join(keys.select(*key), list(key), "left_anti")


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a null predicate keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def lookup_by_keys(table: DataFrame, keys: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    return table.join(keys.select(*key).distinct(), list(key), "left_semi")


def split_changes(changes: DataFrame, key: Sequence[str] = KEY) -> tuple[DataFrame, DataFrame]:
    """Valid changes (known op, non-empty trimmed key) and the rejected ones."""
    c = trimmed_changes(changes, key)
    ok = F.col("op").isin(*OPS)
    for k in key:
        ok = ok & F.col(k).isNotNull() & (F.col(k) != "")
    c = c.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return c.where("_ok").drop("_ok"), c.where(~F.col("_ok")).drop("_ok")


def apply_changes(table: DataFrame, changes: DataFrame, value: str = "population",
                  key: Sequence[str] = KEY) -> DataFrame:
    """Apply inserts, upserts, updates and deletes per key in change order.

    The outcome per key follows from three points of its history: the last
    upsert or delete (the existing row counts as an upsert before every
    change), the first insert after it when that left the key absent, and
    the last non-null update after the key became present. All three are
    window aggregates over one partitioning on the key.
    """
    key = list(key)
    existing = table.select(*key, F.lit(0).alias("_o"), F.lit(0).cast("bigint").alias("_id"),
                            F.lit("upsert").alias("op"), F.col(value).alias("_v"))
    ch = changes.select(*key, F.lit(1).alias("_o"), F.col("change_id").alias("_id"), "op",
                        F.col(value).alias("_v"), "changed_at")
    allc = existing.withColumn("changed_at", F.lit(None).cast("timestamp")).unionByName(ch)
    pos = F.struct("_o", "changed_at", "_id")
    allc = allc.withColumn("_pos", pos)
    wk = Window.partitionBy(*key)
    reset = F.max(F.when(F.col("op").isin("upsert", "delete"), F.struct("_pos", "op", "_v"))).over(wk)
    x = allc.withColumn("_reset", reset)
    after_reset = F.col("_reset").isNull() | (F.col("_pos") > F.col("_reset._pos"))
    first_ins = F.min(F.when((F.col("op") == "insert") & after_reset, F.struct("_pos", "_v"))).over(wk)
    x = x.withColumn("_ins", first_ins)
    present_at_reset = F.col("_reset.op") == "upsert"
    act = F.when(present_at_reset, F.col("_reset._pos")).otherwise(F.col("_ins._pos"))
    base = F.when(present_at_reset, F.col("_reset._v")).otherwise(F.col("_ins._v"))
    x = x.withColumn("_act", act).withColumn("_base", base)
    upd = F.when((F.col("op") == "update") & F.col("_v").isNotNull() & F.col("_act").isNotNull()
                 & (F.col("_pos") > F.col("_act")), F.struct("_pos", "_v"))
    out = x.groupBy(*key).agg(F.max("_act").alias("_act"), F.max(upd).alias("_upd"),
                              F.first("_base", ignorenulls=True).alias("_base"))
    return (out.where(F.col("_act").isNotNull())
            .select(*key, F.coalesce(F.col("_upd._v"), F.col("_base")).alias(value)))


def change_counts(before: DataFrame, after: DataFrame, value: str = "population",
                  key: Sequence[str] = KEY) -> DataFrame:
    """Keys inserted, updated (value changed) and deleted between two versions."""
    b = before.select(*key, F.col(value).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*key, F.col(value).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, list(key), "full")
    return j.agg(F.count(F.when(F.col("_in_b").isNull(), 1)).alias("inserted"),
                 F.count(F.when(F.col("_in_b") & F.col("_in_a") & ~F.col("_b").eqNullSafe(F.col("_a")), 1))
                 .alias("updated"),
                 F.count(F.when(F.col("_in_a").isNull(), 1)).alias("deleted"))


def put_cells(cells: DataFrame, puts: DataFrame, max_versions: int = 5) -> DataFrame:
    """Add cell versions and keep the newest ``max_versions`` per cell."""
    cell = ["row_key", "family", "qualifier"]
    allc = cells.unionByName(puts.select(*cells.columns))
    w = Window.partitionBy(*cell).orderBy(F.desc("version"))
    return allc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_versions).drop("_r")


def scan_cells(cells: DataFrame, row_key: str | None = None, family: str | None = None,
               qualifier: str | None = None) -> DataFrame:
    """Latest value of every column, one record (a map) per row key."""
    c = cells
    if row_key is not None:
        c = c.where(F.col("row_key") == row_key)
    if family is not None:
        c = c.where(F.col("family") == family)
    if qualifier is not None:
        c = c.where(F.col("qualifier") == qualifier)
    latest = c.groupBy("row_key", "family", "qualifier").agg(F.max_by("value", "version").alias("value"))
    return latest.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(":", "family", "qualifier"), F.col("value")))).alias("cells"))
