"""Thermometer analytics: windows, running values, alerts and fire detection.

Readings are ``sensor_id, ts_ms, temperature`` (Fahrenheit). Per-sensor
scans are ordered by ``(ts_ms, temperature)`` and split by minute, so the
marker sensor with its large share of rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import carried_value, previous_in_group, running_max, running_sum
from tidemark.operators.windows import to_timestamp, tumbling_end

DAY_MS = 86_400_000
ORDER = ["ts_ms", "temperature"]
FIRE_MESSAGE = "risk of fire!"


def minute(col: str = "ts_ms"):
    return F.col(col) - F.pmod(col, F.lit(60_000))


def celsius(t: str = "temperature"):
    """Fahrenheit to Celsius: (t - 32) * (5 / 9)."""
    return (F.col(t) - 32) * F.lit(5.0 / 9.0)


def exact_sum(col: str):
    """Sum of a double column as an exact decimal, returned as a double."""
    return F.sum(F.col(col).cast("decimal(38,9)")).cast("double")


def average_celsius(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Mean Celsius temperature per sensor and tumbling window."""
    return (readings.groupBy("sensor_id", tumbling_end("ts_ms", size_ms).alias("we"))
            .agg(F.avg(celsius()).alias("mean_celsius"))
            .select("sensor_id", to_timestamp("we", "ms").alias("window_end"), "mean_celsius"))


def window_min_reading(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """The coldest reading per sensor and window; the earlier reading wins a tie."""
    return (readings.groupBy("sensor_id", tumbling_end("ts_ms", size_ms).alias("we"))
            .agg(F.min(F.struct("temperature", "ts_ms")).alias("m"))
            .select("sensor_id", to_timestamp("we", "ms").alias("window_end"),
                    F.col("m.ts_ms").alias("ts_ms"), F.col("m.temperature").alias("temperature")))


def early_window_counts(readings: DataFrame, size_s: int = 30, every_s: int = 1) -> DataFrame:
    """Cumulative counts per sensor and window at every tick, and the final count.

    Readings are counted per (sensor, window, tick slot); a running sum
    over the slots of a window (at most ``size_s / every_s`` rows) gives the
    count for the stretch of ticks up to the next non-empty slot, which is
    then expanded into its ticks. Ticks with a zero count are absent.
    """
    size, step = size_s * 1000, every_s * 1000
    ticks = size // step
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(size))
    slots = (readings.select("sensor_id", start.alias("ws"),
                             F.floor((F.col("ts_ms") - start) / step).cast("int").alias("j"))
             .groupBy("sensor_id", "ws", "j").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("sensor_id", "ws").orderBy("j")
    runs = (slots.withColumn("n", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("nj", F.coalesce(F.lead("j").over(w), F.lit(ticks))))
    return (runs.select("sensor_id", "ws", "n",
                        F.explode(F.sequence(F.col("j") + 1, F.col("nj"))).alias("k"))
            .select("sensor_id", to_timestamp(F.col("ws") + size, "ms").alias("window_end"),
                    to_timestamp(F.col("ws") + F.col("k") * step, "ms").alias("eval_time"), "n"))


def fire_alerts(readings: DataFrame, smoke: DataFrame, above: float = 100.0,
                bucket_ms: int = 60_000, message: str = FIRE_MESSAGE) -> DataFrame:
    """Readings strictly above ``above`` while the latest smoke level is HIGH.

    Levels and hot readings are merged in time order, and each reading takes the
    last level before it: one pass over both, split by the minute. A level
    holds from its own millisecond on; HIGH wins a tied time.
    """
    hot = readings.where((F.col("temperature") > above) & F.col("ts_ms").isNotNull()).select(
        "ts_ms", F.lit(1).alias("_reading"), "sensor_id", "temperature")
    levels = smoke.where("ts_ms is not null").groupBy("ts_ms").agg(F.max(F.col("level") == "HIGH").alias("_high")).withColumn(
        "_reading", F.lit(0))
    merged = hot.unionByName(levels, allowMissingColumns=True)
    merged = carried_value(merged, ["ts_ms", "_reading"], F.floor(F.col("ts_ms") / bucket_ms), "_high", "_level")
    return merged.where((F.col("_reading") == 1) & F.col("_level")).select(
        F.lit(message).alias("message"), "sensor_id", "ts_ms", "temperature")


def running_temperature_sum(readings: DataFrame) -> DataFrame:
    """Per sensor, the running total after each reading and the first timestamp."""
    x = running_sum(readings.withColumn("_t", F.col("temperature").cast("decimal(38,9)")),
                    ["sensor_id"], ORDER, minute(), "_t", "_total",
                    group_min="ts_ms", group_min_out="first_ts_ms")
    return x.select("sensor_id", "first_ts_ms", "ts_ms", F.col("_total").cast("double").alias("total"))


def running_max_reading(readings: DataFrame) -> DataFrame:
    """After each reading, the hottest reading so far; the later one wins a tie."""
    x = running_max(readings, ["sensor_id"], ORDER, minute(), F.struct("temperature", "ts_ms"), "_m")
    return x.select("sensor_id", "ts_ms", F.col("_m.ts_ms").alias("max_ts_ms"),
                    F.col("_m.temperature").alias("max_temperature"))


def _with_previous(readings: DataFrame, initial: float) -> DataFrame:
    x = previous_in_group(readings, ["sensor_id"], ORDER, minute(), ["temperature"])
    return x.withColumn("previous", F.coalesce("prev_temperature", F.lit(initial))).drop("prev_temperature")


def jump_alerts(readings: DataFrame, threshold: float = 3.0, initial: float = 0.0) -> DataFrame:
    """Readings that differ from the sensor's previous one by more than ``threshold``."""
    x = _with_previous(readings, initial)
    return x.where(F.round(F.abs(F.col("temperature") - F.col("previous")), 6) > threshold).select(
        "sensor_id", "ts_ms", "temperature", "previous")


def rising_alerts(readings: DataFrame, hold_ms: int = 1000, initial: float = 0.0) -> DataFrame:
    """A rise to a positive value not followed by a fall within ``hold_ms``.

    Runs are the stretches between falls (a fall opens the next run). In
    each run the first rise to a value above zero starts a timer; the run
    alerts unless the fall that opens the next run comes before the timer.
    """
    x = _with_previous(readings, initial)
    fall = (F.col("temperature") < F.col("previous")).cast("long")
    rise = (F.col("temperature") > F.col("previous")) & (F.col("temperature") > 0)
    x = running_sum(x.withColumn("_fall", fall), ["sensor_id"], ORDER, minute(), "_fall", "run")
    runs = x.groupBy("sensor_id", "run").agg(
        F.min(F.when(rise, F.struct("ts_ms", "temperature"))).alias("_start"),
        F.min("ts_ms").alias("first_ms"))
    nxt = runs.select("sensor_id", (F.col("run") - 1).alias("run"), F.col("first_ms").alias("next_fall_ms"))
    j = runs.where(F.col("_start").isNotNull()).join(nxt, ["sensor_id", "run"], "left")
    start = F.col("_start.ts_ms")
    return (j.where(F.col("next_fall_ms").isNull() | (F.col("next_fall_ms") >= start + hold_ms))
            .select("sensor_id", start.alias("start_ts_ms"), (start + hold_ms).alias("alert_ts_ms")))


def freezing_alerts(readings: DataFrame, below: float = 32.0) -> DataFrame:
    """Route readings strictly below ``below`` to 'alert' with a message."""
    alert = F.col("temperature") < below
    return readings.select("sensor_id", "ts_ms", "temperature",
                           F.when(alert, "alert").otherwise("main").alias("route"),
                           F.when(alert, F.concat(F.lit("freezing output"),
                                                  F.format_string("%.1f", "temperature")))
                           .alias("message"))


def reading_math_columns(readings: DataFrame) -> DataFrame:
    t = F.col("temperature")
    return readings.select("sensor_id", celsius().alias("celsius"), F.abs(t - 50).alias("dist50"),
                           (F.col("ts_ms") % 1000).alias("ms_part"),
                           F.shiftleft("ts_ms", 2).alias("shifted"), t.cast("int").alias("whole"))


def day_bucket(col: str = "ts_ms"):
    return F.floor(F.col(col) / DAY_MS).cast("bigint")


def scale_even_day_readings(readings: DataFrame) -> DataFrame:
    b = day_bucket()
    return readings.select(b.alias("bucket"), "sensor_id",
                           F.when(b % 2 == 0, F.col("temperature") * 10)
                           .otherwise(F.col("temperature")).alias("value"))


def sum_of_daily_max(readings: DataFrame, zero: float = 0.0) -> DataFrame:
    """Per sensor, the sum over UTC days of the day's maximum, floored at ``zero``."""
    daily = (readings.groupBy("sensor_id", day_bucket().alias("d"))
             .agg(F.greatest(F.max("temperature"), F.lit(zero)).alias("m")))
    return daily.groupBy("sensor_id").agg(exact_sum("m").alias("total"))


def marker_late_flags(readings: DataFrame, arrival: str, marker: str = "sensor_1",
                      bound_ms: int = 60_000) -> DataFrame:
    """Flag readings late against a watermark only marker readings advance.

    In arrival order, the watermark before a row is the largest marker
    time seen so far minus ``bound_ms``; a row is late when its time is at or
    below it.
    """
    m = F.when(F.col("sensor_id") == marker, F.col("ts_ms") - bound_ms)
    x = running_max(readings.withColumn("_m", m), [], [arrival], F.shiftright(arrival, 16), F.col("_m"), "watermark_ms",
                    exclusive=True)
    return x.drop("_m").withColumn("is_late", F.coalesce(F.col("ts_ms") <= F.col("watermark_ms"),
                                                         F.lit(False)))
