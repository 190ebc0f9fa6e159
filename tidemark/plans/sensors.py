"""Jobs over thermometer readings (``sensor_readings``) and ``smoke_levels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sensors as ops
from tidemark.operators.orders import first_rows
from tidemark.operators.sequences import position_in_group
from tidemark.operators.windows import to_timestamp, top_n_per, tumbling_end
from tidemark.sources.tables import read_table

READING_COLS = ["sensor_id", "ts_ms", "temperature"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def average_celsius(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Celsius temperature per sensor in 5 s tumbling windows."""
    return ops.average_celsius(_readings(spark, folder))


AVERAGE_CELSIUS_SQL = """
SELECT sensor_id, make_timestamp((ts_ms - ts_ms % 5000 + 5000) * 1000) AS window_end,
       avg((temperature - 32) * (5.0 / 9.0)) AS mean_celsius
FROM sensor_readings GROUP BY ALL
"""


def window_min_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest reading per sensor in 10 s tumbling windows."""
    return ops.window_min_reading(_readings(spark, folder))


WINDOW_MIN_READING_SQL = """
SELECT sensor_id, make_timestamp((ts_ms - ts_ms % 10000 + 10000) * 1000) AS window_end,
       arg_min(ts_ms, (temperature, ts_ms)) AS ts_ms, min(temperature) AS temperature
FROM sensor_readings GROUP BY ALL
"""


def early_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 30 s window, a cumulative count every second and a final count."""
    return ops.early_window_counts(_readings(spark, folder))


EARLY_WINDOW_COUNTS_SQL = """
WITH w AS (SELECT DISTINCT sensor_id, ts_ms - ts_ms % 30000 AS ws FROM sensor_readings),
t AS (SELECT sensor_id, ws, ws + 1000 * k AS ev FROM w, range(1, 31) r(k))
SELECT t.sensor_id, make_timestamp((t.ws + 30000) * 1000) AS window_end,
       make_timestamp(t.ev * 1000) AS eval_time, count(*) AS n
FROM t JOIN sensor_readings s ON s.sensor_id = t.sensor_id AND s.ts_ms >= t.ws AND s.ts_ms < t.ev
GROUP BY ALL
"""


def smoke_fire_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Fire alerts for readings above 100 while the latest smoke level is HIGH."""
    return ops.fire_alerts(_readings(spark, folder), read_table(spark, folder, "smoke_levels"))


SMOKE_FIRE_ALERTS_SQL = """
WITH l AS (SELECT ts_ms, bool_or(level = 'HIGH') AS high FROM smoke_levels GROUP BY 1),
r AS (SELECT s.*, (SELECT high FROM l WHERE l.ts_ms <= s.ts_ms ORDER BY l.ts_ms DESC LIMIT 1) AS high
      FROM sensor_readings s WHERE temperature > 100.0)
SELECT 'risk of fire!' AS message, sensor_id, ts_ms, temperature FROM r WHERE high
"""


def running_temperature_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, running temperature totals tagged with the first timestamp."""
    return ops.running_temperature_sum(_readings(spark, folder))


RUNNING_TEMPERATURE_SUM_SQL = """
SELECT sensor_id, min(ts_ms) OVER (PARTITION BY sensor_id) AS first_ts_ms, ts_ms,
       sum(temperature::DECIMAL(38, 9)) OVER (PARTITION BY sensor_id ORDER BY ts_ms, temperature
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS total
FROM sensor_readings
"""


def running_max_reading(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the sensor's hottest reading so far."""
    return ops.running_max_reading(_readings(spark, folder))


RUNNING_MAX_READING_SQL = """
WITH m AS (SELECT sensor_id, ts_ms, max((temperature, ts_ms)) OVER (PARTITION BY sensor_id
             ORDER BY ts_ms, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
           FROM sensor_readings)
SELECT sensor_id, ts_ms, m[2] AS max_ts_ms, m[1] AS max_temperature FROM m
"""


def temperature_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 3 degrees away from the sensor's previous reading."""
    return ops.jump_alerts(_readings(spark, folder))


TEMPERATURE_JUMP_ALERTS_SQL = """
WITH p AS (SELECT *, coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, temperature), 0.0)
                     AS previous FROM sensor_readings)
SELECT sensor_id, ts_ms, temperature, previous FROM p WHERE round(abs(temperature - previous), 6) > 3.0
"""


def rising_temperature_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for a rise to a positive value that is not followed by a fall within 1 s."""
    return ops.rising_alerts(_readings(spark, folder))


RISING_TEMPERATURE_ALERTS_SQL = """
WITH p AS (SELECT *, coalesce(lag(temperature) OVER w, 0.0) AS prev FROM sensor_readings
           WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, temperature)),
r AS (SELECT *, sum((temperature < prev)::INT) OVER (PARTITION BY sensor_id ORDER BY ts_ms, temperature
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM p),
g AS (SELECT sensor_id, run, min(ts_ms) FILTER (WHERE temperature > prev AND temperature > 0) AS s,
             min(ts_ms) AS first_ms FROM r GROUP BY 1, 2)
SELECT a.sensor_id, a.s AS start_ts_ms, a.s + 1000 AS alert_ts_ms
FROM g a LEFT JOIN g b ON a.sensor_id = b.sensor_id AND b.run = a.run + 1
WHERE a.s IS NOT NULL AND (b.first_ms IS NULL OR b.first_ms >= a.s + 1000)
"""


def freezing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings below 32 routed to an alert output, the rest to the main output."""
    return ops.freezing_alerts(_readings(spark, folder))


def freezing_alerts_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    r = freezing_alerts(spark, folder)
    return {"main": r.where(F.col("route") == "main"), "alert": r.where(F.col("route") == "alert")}


FREEZING_ALERTS_SQL = """
SELECT sensor_id, ts_ms, temperature, CASE WHEN temperature < 32.0 THEN 'alert' ELSE 'main' END AS route,
       CASE WHEN temperature < 32.0 THEN 'freezing output' || printf('%.1f', temperature) END AS message
FROM sensor_readings
"""


def hot_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings at or above 50 degrees."""
    return _readings(spark, folder).where(F.col("temperature") >= 50.0)


HOT_READINGS_SQL = "SELECT * FROM sensor_readings WHERE temperature >= 50.0"


def celsius_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Readings keyed by sensor with only the value changed to Celsius."""
    return _readings(spark, folder).select("sensor_id", ops.celsius().alias("celsius"))


CELSIUS_BY_SENSOR_SQL = "SELECT sensor_id, (temperature - 32) * (5.0 / 9.0) AS celsius FROM sensor_readings"


def reading_math_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Celsius, absolute difference, remainder, bit shift and integer cast per reading."""
    return ops.reading_math_columns(_readings(spark, folder))


READING_MATH_COLUMNS_SQL = """
SELECT sensor_id, (temperature - 32) * (5.0 / 9.0) AS celsius, abs(temperature - 50) AS dist50,
       ts_ms % 1000 AS ms_part, ts_ms << 2 AS shifted, trunc(temperature)::INTEGER AS whole
FROM sensor_readings
"""


def scale_even_day_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled with their day bucket, times ten in even buckets."""
    return ops.scale_even_day_readings(_readings(spark, folder))


SCALE_EVEN_DAY_READINGS_SQL = """
SELECT ts_ms // 86400000 AS bucket, sensor_id,
       CASE WHEN (ts_ms // 86400000) % 2 = 0 THEN temperature * 10 ELSE temperature END AS value
FROM sensor_readings
"""


def sensor_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the sum and count of temperatures."""
    return (_readings(spark, folder).groupBy("sensor_id")
            .agg(ops.exact_sum("temperature").alias("total"), F.count(F.lit(1)).alias("n")))


SENSOR_SUM_COUNT_SQL = """
SELECT sensor_id, sum(temperature::DECIMAL(38, 9))::DOUBLE AS total, count(*) AS n
FROM sensor_readings GROUP BY 1
"""


def sum_of_daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the sum over days of the daily maximum floored at zero."""
    return ops.sum_of_daily_max(_readings(spark, folder))


SUM_OF_DAILY_MAX_SQL = """
WITH d AS (SELECT sensor_id, greatest(max(temperature), 0.0) AS m FROM sensor_readings
           GROUP BY sensor_id, ts_ms // 86400000)
SELECT sensor_id, sum(m::DECIMAL(38, 9))::DOUBLE AS total FROM d GROUP BY 1
"""


def sensor_global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table temperature sum and row count."""
    return _readings(spark, folder).agg(ops.exact_sum("temperature").alias("total"),
                                        F.count(F.lit(1)).alias("n"))


SENSOR_GLOBAL_TOTALS_SQL = """
SELECT sum(temperature::DECIMAL(38, 9))::DOUBLE AS total, count(*) AS n FROM sensor_readings
"""


def global_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed temperature sum per 2 s tumbling window."""
    return (_readings(spark, folder).groupBy(tumbling_end("ts_ms", 2000).alias("we"))
            .agg(ops.exact_sum("temperature").alias("total"))
            .select(to_timestamp("we", "ms").alias("window_end"), "total"))


GLOBAL_WINDOW_SUM_SQL = """
SELECT make_timestamp((ts_ms - ts_ms % 2000 + 2000) * 1000) AS window_end,
       sum(temperature::DECIMAL(38, 9))::DOUBLE AS total
FROM sensor_readings GROUP BY 1
"""


def coldest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The three lowest readings of all sensors."""
    order = [F.asc("temperature"), F.asc("ts_ms"), F.asc("sensor_id")]
    return first_rows(_readings(spark, folder), order, 3, READING_COLS)


COLDEST_READINGS_SQL = """
SELECT row_number() OVER (ORDER BY temperature, ts_ms, sensor_id) AS pos, sensor_id, ts_ms, temperature
FROM sensor_readings ORDER BY pos LIMIT 3
"""


def first_readings_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The first two readings of every sensor."""
    r = top_n_per(_readings(spark, folder), ["sensor_id"], [F.asc("ts_ms"), F.asc("temperature")], 2,
                  "n_in_group")
    return r.select("sensor_id", F.col("n_in_group").cast("int").alias("n_in_group"), "ts_ms", "temperature")


FIRST_READINGS_PER_SENSOR_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, temperature) AS n
           FROM sensor_readings)
SELECT sensor_id, n::INTEGER AS n_in_group, ts_ms, temperature FROM r WHERE n <= 2
"""


def sensor_secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Readings by sensor ascending then temperature descending, with a global position."""
    order = [F.asc("sensor_id"), F.desc("temperature"), F.asc("ts_ms")]
    ranges = F.struct("sensor_id", -F.floor(F.col("temperature") / 10))
    return position_in_group(_readings(spark, folder), [], order, ranges, "pos").select("pos", *READING_COLS)


SENSOR_SECONDARY_SORT_SQL = """
SELECT row_number() OVER (ORDER BY sensor_id, temperature DESC, ts_ms) AS pos, sensor_id, ts_ms, temperature
FROM sensor_readings
"""


def marker_late_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Readings flagged late against a watermark advanced only by the marker sensor.

    The readings table carries no arrival column, so arrival order is
    taken as file order, captured at the scan.
    """
    r = _readings(spark, folder).withColumn("arrival", F.monotonically_increasing_id())
    return ops.marker_late_flags(r, "arrival").select(
        "arrival", *READING_COLS, "watermark_ms", "is_late")


def smoke_day_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted array of smoke level times per UTC day bucket."""
    s = read_table(spark, folder, "smoke_levels")
    return s.groupBy(ops.day_bucket().alias("bucket")).agg(
        F.sort_array(F.collect_list("ts_ms")).alias("times"))


SMOKE_DAY_ARRAYS_SQL = """
SELECT ts_ms // 86400000 AS bucket, list(ts_ms ORDER BY ts_ms) AS times FROM smoke_levels GROUP BY 1
"""


def replicate_smoke_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every smoke level row once for each of four parallel consumers."""
    s = read_table(spark, folder, "smoke_levels")
    return s.select(F.explode(F.sequence(F.lit(0), F.lit(3))).alias("copy"), "ts_ms", "level")


REPLICATE_SMOKE_LEVELS_SQL = """
SELECT k::INTEGER AS copy, ts_ms, level FROM smoke_levels, range(0, 4) t(k)
"""


def zip_smoke_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of two orderings of the smoke levels paired by position."""
    s = read_table(spark, folder, "smoke_levels")
    hour = F.floor(F.col("ts_ms") / 3_600_000)
    left = position_in_group(s, [], ["ts_ms", "level"], hour, "pos").select(
        "pos", F.col("ts_ms").alias("left_ts_ms"), F.col("level").alias("left_level"))
    right = position_in_group(s, [], ["level", "ts_ms"], F.struct("level", hour), "pos").select(
        "pos", F.col("ts_ms").alias("right_ts_ms"), F.col("level").alias("right_level"))
    unequal = F.raise_error(F.lit("zip of unequal lengths"))
    return left.join(right, "pos", "full").select(
        "pos", "left_ts_ms", F.coalesce("left_level", unequal).alias("left_level"),
        "right_ts_ms", F.coalesce("right_level", unequal).alias("right_level"))


ZIP_SMOKE_ORDERS_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY ts_ms, level) AS pos, ts_ms, level FROM smoke_levels),
r AS (SELECT row_number() OVER (ORDER BY level, ts_ms) AS pos, ts_ms, level FROM smoke_levels)
SELECT l.pos, l.ts_ms AS left_ts_ms, l.level AS left_level, r.ts_ms AS right_ts_ms, r.level AS right_level
FROM l JOIN r USING (pos)
"""

