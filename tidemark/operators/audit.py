"""Audit report with event-time lateness, replayed in arrival order.

The audit feed carries its arrival order (``msg_offset``). The watermark
after a message is the largest event time seen so far minus a bounded
disorder; a window accepts rows until the watermark passes its end plus
the allowed lateness. These operators compute, in batch, exactly what a
streaming run with that watermark emits: final window values, how often
each window fired, and the rows that came too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import running_max

#: Messages per range of the arrival order.
RANGE = 100_000


def window_end(ts: str, seconds: int):
    return F.window(ts, f"{seconds} seconds")["end"]


def audit_report(records: DataFrame, size_s: int = 10) -> DataFrame:
    """Count and time span per tumbling window, type and area."""
    return (records.groupBy(window_end("ts", size_s).alias("window_end"), "type", "area")
            .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("max_ts"), F.min("ts").alias("min_ts")))


def with_watermark(records: DataFrame, delay_s: int = 1, newest: int | None = None) -> DataFrame:
    """Add ``prior_wm`` (watermark before the row) and ``watermark`` (after it).

    ``newest`` is the largest event time, in epoch microseconds, among messages that came before these.
    """
    x = running_max(records, [], ["msg_offset"], F.floor(F.col("msg_offset") / RANGE), F.col("ts"), "_prior_max",
                    exclusive=True)
    delay = F.make_interval(secs=F.lit(delay_s))
    x = x.withColumn("_prior_max", F.greatest("_prior_max", F.timestamp_micros(F.lit(newest).cast("bigint"))))
    return (x.withColumn("prior_wm", F.col("_prior_max") - delay)
            .withColumn("watermark", F.greatest("_prior_max", "ts") - delay)
            .drop("_prior_max"))


def watermark_progress(records: DataFrame, delay_s: int = 1) -> DataFrame:
    """Per valid message in arrival order: its time, the watermark, and lateness."""
    x = with_watermark(records, delay_s)
    return x.select("msg_offset", "ts", "watermark",
                    F.coalesce(F.col("ts") <= F.col("prior_wm"), F.lit(False)).alias("late"))


def judged(records: DataFrame, size_s: int = 10, delay_s: int = 1, lateness_s: int = 10,
           newest: int | None = None) -> DataFrame:
    """Add each row's ``window_end`` and whether it is ``on_time`` or ``too_late``; else it is a late update."""
    x = with_watermark(records, delay_s, newest).withColumn("window_end", window_end("ts", size_s))
    too_late = F.col("prior_wm") >= F.col("window_end") + F.make_interval(secs=F.lit(lateness_s))
    on_time = F.col("prior_wm").isNull() | (F.col("prior_wm") < F.col("window_end"))
    return (x.withColumn("too_late", F.coalesce(too_late, F.lit(False)))
            .withColumn("on_time", on_time))


def late_rows(records: DataFrame, size_s: int = 10, delay_s: int = 1, lateness_s: int = 10) -> DataFrame:
    """Rows whose window had expired when they arrived (the side output)."""
    return expired(judged(records, size_s, delay_s, lateness_s))


def expired(j: DataFrame) -> DataFrame:
    """The rows judged too late, with the window that they missed."""
    return j.where("too_late").select("msg_offset", "type", "area", "ts", "window_end",
                                      F.col("prior_wm").alias("watermark"))


def late_window_updates(records: DataFrame, size_s: int = 10, delay_s: int = 1,
                        lateness_s: int = 10) -> DataFrame:
    """Final window values over accepted rows and the number of firings.

    A window fires once when the watermark passes its end (if it holds an
    on-time row) and once more for every accepted late row.
    """
    j = judged(records, size_s, delay_s, lateness_s).where(~F.col("too_late"))
    return (j.groupBy("window_end", "type", "area")
            .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("max_ts"), F.min("ts").alias("min_ts"),
                 (F.max(F.col("on_time").cast("int")) + F.count(F.when(~F.col("on_time"), 1)))
                 .cast("bigint").alias("firings")))


GROUP = ["window_end", "type", "area"]


def fire_windows(rows: DataFrame, open_windows: DataFrame | None = None, watermark: int | None = None,
                 lateness_s: int = 10) -> tuple[DataFrame, DataFrame]:
    """Every firing that newly arrived rows cause, and the windows that stay open.

    ``rows`` are accepted rows of :func:`judged`. A window fires when the
    watermark passes its end, if it holds an on-time row, and again for every
    late update; each firing has the window's values at that moment and its
    number, from 1. ``open_windows`` is what the rows before left open, and
    ``watermark`` is the one after these rows in epoch microseconds; without it, no row follows.
    """
    first = rows.where("on_time").groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("max_ts"), F.min("ts").alias("min_ts"),
        F.lit(0).cast("bigint").alias("firings"), F.lit(True).alias("waiting"))
    if open_windows is not None:
        first = first.unionByName(open_windows)

    def passed(seconds: int):
        if watermark is None:
            return F.lit(True)
        return F.timestamp_micros(F.lit(watermark)) >= F.col("window_end") + F.make_interval(secs=F.lit(seconds))

    first = (first.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.max("max_ts").alias("max_ts"), F.min("min_ts").alias("min_ts"),
                                       F.sum("firings").alias("firings"), F.max("waiting").alias("waiting"))
             .withColumn("fires", F.col("waiting") & passed(0))
             .withColumn("firings", F.col("firings") + F.col("fires").cast("bigint"))
             .withColumn("waiting", F.col("waiting") & ~F.col("fires")).withColumn("at", F.lit(None).cast("bigint")))
    updates = rows.where(~F.col("on_time")).select(
        *GROUP, F.lit(1).cast("bigint").alias("n"), F.col("ts").alias("max_ts"), F.col("ts").alias("min_ts"),
        F.lit(1).cast("bigint").alias("firings"), F.lit(False).alias("waiting"), F.lit(True).alias("fires"),
        F.col("msg_offset").alias("at"))
    so_far = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("at")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("at"))
    steps = first.unionByName(updates).select(
        *GROUP, "fires", F.sum("n").over(so_far).alias("n"), F.max("max_ts").over(so_far).alias("max_ts"),
        F.min("min_ts").over(so_far).alias("min_ts"), F.sum("firings").over(so_far).alias("firings"),
        F.max("waiting").over(so_far).alias("waiting"), F.lead(F.lit(1)).over(later).isNull().alias("last"))
    fired = steps.where("fires").select(*GROUP, "n", "max_ts", "min_ts", F.col("firings").alias("firing"))
    return fired, steps.where(F.col("last") & ~passed(lateness_s)).drop("fires", "last")
