"""Ordered per-key scans that stay distributed when one key is hot.

A per-key window function (``row_number``, ``lag``, running sums) puts all
rows of a key in one task. When one user or sensor holds a large share of
the data that task becomes the job. The helpers here split every key by a
coarse *bucket* that is monotone in the order (for example the minute of
the event time):

1. the window function runs per ``(key, bucket)``, so a hot key spreads
   over many tasks;
2. a small per-``(key, bucket)`` summary (row count, total, maximum, last
   row) is scanned per key over its buckets - at most one row per bucket,
   so bounded by the time span, not by the number of rows;
3. the summary of earlier buckets is joined back on ``(key, bucket)``,
   which reuses the partitioning of step 1, so the large side is shuffled
   once.

The order columns must extend the bucket: rows of an earlier bucket come
first in the order.

An empty group stands for the whole table. Its rows are numbered or summed
range by range in the same way, and only the summary, one row per bucket, is
scanned in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _keyed(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the group's columns as one struct, which joins to itself also where a column is null."""
    return df.withColumn("_g", F.struct(*group) if group else F.lit(0))


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      bucket: Column, seq_col: str = "seq") -> DataFrame:
    """Add the 1-based position of each row within its group."""
    df = _keyed(df, group)
    group = ["_g"]
    b = df.withColumn("_b", F.struct(bucket))
    w_in = Window.partitionBy(*group, "_b").orderBy(*_cols(order))
    ranked = b.withColumn("_r", F.row_number().over(w_in))
    counts = b.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_b = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_b", F.coalesce(F.sum("_c").over(w_b), F.lit(0)).alias("_o"))
    return (ranked.join(offsets, [*group, "_b"])
            .withColumn(seq_col, F.col("_o") + F.col("_r"))
            .drop("_g", "_b", "_r", "_o"))


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      bucket: Column, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the values of ``cols`` from the previous row of the group.

    ``order`` must be ascending column names; the first row of a group gets
    nulls. Ties in the order are broken arbitrarily but consistently.
    """
    df = _keyed(df, group)
    group, order, cols = ["_g"], list(order), list(cols)
    b = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(*group, "_b").orderBy(*order)
    x = b.withColumn("_r", F.row_number().over(w_in))
    for c in cols:
        x = x.withColumn(prefix + c, F.lag(c).over(w_in))
    last = b.groupBy(*group, "_b").agg(
        F.max(F.struct(*order, *[F.col(c).alias("_v_" + c) for c in cols])).alias("_last"))
    w_b = Window.partitionBy(*group).orderBy("_b")
    carry = last.select(*group, "_b", F.lag("_last").over(w_b).alias("_pl"))
    joined = x.join(carry, [*group, "_b"])
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_r") == 1, F.col("_pl")["_v_" + c]).otherwise(F.col(prefix + c)))
    return joined.drop("_g", "_b", "_r", "_pl")


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
                value: str, out: str, group_min: str | None = None,
                group_min_out: str | None = None) -> DataFrame:
    """Add the running total of ``value`` within the group, in ``order``.

    With ``group_min``, also add the smallest value of that column over the
    whole group (taken from the per-bucket summary, so no extra shuffle).
    """
    df = _keyed(df, group)
    group, order = ["_g"], list(order)
    b = df.withColumn("_b", bucket)
    w_in = (Window.partitionBy(*group, "_b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    x = b.withColumn("_in", F.sum(value).over(w_in))
    aggs = [F.sum(value).alias("_t")]
    if group_min:
        aggs.append(F.min(group_min).alias("_m"))
    tot = b.groupBy(*group, "_b").agg(*aggs)
    w_b = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sel = [*group, "_b", F.sum("_t").over(w_b).alias("_o")]
    if group_min:
        sel.append(F.min("_m").over(Window.partitionBy(*group)).alias(group_min_out or "group_min"))
    offsets = tot.select(*sel)
    return (x.join(offsets, [*group, "_b"])
            .withColumn(out, F.when(F.col("_o").isNull(), F.col("_in"))
                        .otherwise(F.col("_o") + F.col("_in")))
            .drop("_g", "_b", "_in", "_o"))


def running_max(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
                value: Column, out: str, exclusive: bool = False) -> DataFrame:
    """Add the running maximum of ``value`` (any orderable, e.g. a struct); with ``exclusive``, of earlier rows only."""
    df = _keyed(df, group)
    group, order = ["_g"], list(order)
    b = df.withColumn("_b", bucket).withColumn("_v", value)
    w_in = (Window.partitionBy(*group, "_b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0))
    x = b.withColumn("_in", F.max("_v").over(w_in))
    tot = b.groupBy(*group, "_b").agg(F.max("_v").alias("_t"))
    w_b = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(*group, "_b", F.max("_t").over(w_b).alias("_o"))
    return (x.join(offsets, [*group, "_b"])
            .withColumn(out, F.greatest("_o", "_in"))
            .drop("_g", "_b", "_v", "_in", "_o"))


def carried_value(df: DataFrame, order: Sequence[str], bucket: Column, value: str, out: str,
                  group: Sequence[str] = ()) -> DataFrame:
    """Add the last non-null ``value`` at or before each row of its group, in ``order``."""
    b = _keyed(df, group).withColumn("_b", bucket)
    w_in = Window.partitionBy("_g", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    x = b.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    last = b.groupBy("_g", "_b").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_l"))
    w_b = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("_g", "_b", F.last("_l", ignorenulls=True).over(w_b).alias("_o"))
    return x.join(carry, ["_g", "_b"]).withColumn(out, F.coalesce("_in", "_o")).drop("_g", "_b", "_in", "_o")


def start_of_run(df: DataFrame, group: Sequence[str], time: str, gap: int, bucket: int, out: str) -> DataFrame:
    """Add the time at which each row's run began: a run ends where the next row is ``gap`` or more later.

    Runs are found per group and bucket of ``bucket`` time units; a bucket's first
    run continues the last one before it if they are close enough.
    """
    b = _keyed(df, group).withColumn("_b", F.floor(F.col(time) / bucket))
    w_in = Window.partitionBy("_g", "_b").orderBy(time)
    begins = F.when(F.col(time) - F.lag(time).over(w_in) >= gap, F.col(time))
    x = b.withColumn("_begin", begins)
    x = x.withColumn("_in", F.max("_begin").over(w_in))
    ends = x.groupBy("_g", "_b").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_begin").alias("_begin"))
    w_b = Window.partitionBy("_g").orderBy("_b")
    apart = F.coalesce(F.col("_first") - F.lag("_last").over(w_b) >= gap, F.lit(True))
    ends = ends.withColumn("_opens", F.when(apart, F.col("_first")))
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("_g", "_b", F.coalesce("_opens", F.max(F.coalesce("_begin", "_opens")).over(before)).alias("_o"))
    return x.join(carry, ["_g", "_b"]).withColumn(out, F.coalesce("_in", "_o")).drop("_g", "_b", "_begin", "_in", "_o")
