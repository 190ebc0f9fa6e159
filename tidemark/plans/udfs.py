"""Jobs that run user-supplied Python over the event tables.

They show each extension point on real tables: a vectorised scalar, a
table function, a batch function with per-worker setup, a mergeable
aggregate, a per-window function and a per-batch side effect.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tidemark.operators import udfs
from tidemark.operators.windows import to_timestamp, tumbling_end
from tidemark.session import scratch_dir
from tidemark.streaming.files import batch_folder_sink, read_batches, table_stream
from tidemark.sources.tables import read_table


def _to_celsius(t: pd.Series) -> pd.Series:
    return (t - 32) * (5.0 / 9.0)


def apply_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Celsius readings computed by a vectorised user function."""
    r = read_table(spark, folder, "sensor_readings")
    return r.select("sensor_id", "ts_ms", udfs.apply_scalar(r, _to_celsius, "double", "temperature")
                    .alias("celsius"))


APPLY_SCALAR_SQL = "SELECT sensor_id, ts_ms, (temperature - 32) * (5.0 / 9.0) AS celsius FROM sensor_readings"


@udtf(returnType="pos int, field string")
class LineFields:
    """Yields every space-separated field of a line with its position."""

    def eval(self, line: str):
        if line is None:
            return
        for i, f in enumerate(line.split(" ")):
            yield i, f


def apply_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines expanded into their fields by a user table function."""
    lines = read_table(spark, folder, "access_log")
    return udfs.apply_table_function(lines, LineFields, F.col("line").outer())


APPLY_TABLE_FUNCTION_SQL = """
WITH s AS (SELECT line, string_split(line, ' ') AS f FROM access_log WHERE line IS NOT NULL)
SELECT line, (k - 1)::INTEGER AS pos, f[k] AS field FROM s, range(1, 10000) r(k) WHERE k <= len(f)
"""


def _conversion_table():
    return {"scale": 5.0 / 9.0, "offset": 32.0}


def _convert_batch(pdf: pd.DataFrame, ctx) -> pd.DataFrame:
    return pd.DataFrame({"sensor_id": pdf["sensor_id"], "ts_ms": pdf["ts_ms"],
                         "celsius": (pdf["temperature"] - ctx["offset"]) * ctx["scale"]})


def apply_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings converted batch by batch after a one-time setup per worker."""
    r = read_table(spark, folder, "sensor_readings")
    return udfs.apply_partitions(r, _convert_batch, "sensor_id string, ts_ms bigint, celsius double",
                                 setup=_conversion_table, setup_key="celsius")


APPLY_PARTITIONS_SQL = APPLY_SCALAR_SQL


def _mean_create():
    return (0.0, 0)


def _mean_add(s, v):
    return (s[0] + v, s[1] + 1)


def _mean_merge(a, b):
    return (a[0] + b[0], a[1] + b[1])


def _mean_result(s):
    return s[0] / s[1] if s[1] else None


def apply_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor by a user aggregate (create, add, merge, result)."""
    r = read_table(spark, folder, "sensor_readings")
    out = udfs.apply_aggregate(r, "sensor_id", "temperature", _mean_create, _mean_add, _mean_merge,
                               _mean_result, "double")
    return out.withColumnRenamed("result", "mean_temperature")


APPLY_AGGREGATE_SQL = "SELECT sensor_id, avg(temperature) AS mean_temperature FROM sensor_readings GROUP BY 1"


def _spread(pdf: pd.DataFrame) -> pd.DataFrame:
    g = pdf.groupby(["sensor_id", "window_end"], sort=False, dropna=False)["temperature"]
    out = g.agg(n="size", hi="max", lo="min").reset_index()
    return pd.DataFrame({"sensor_id": out["sensor_id"], "window_end": out["window_end"],
                         "n": out["n"].astype("int64"), "spread": (out["hi"] - out["lo"]).astype("float64")})


def apply_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s window, a user function over all the window's readings."""
    r = read_table(spark, folder, "sensor_readings").select("sensor_id", "ts_ms", "temperature")
    out = udfs.apply_window(r, "sensor_id", tumbling_end("ts_ms", 10_000), _spread,
                            "sensor_id string, window_end bigint, n bigint, spread double")
    return out.select("sensor_id", to_timestamp("window_end", "ms").alias("window_end"), "n", "spread")


APPLY_WINDOW_SQL = """
SELECT sensor_id, make_timestamp((ts_ms - ts_ms % 10000 + 10000) * 1000) AS window_end, count(*) AS n,
       max(temperature) - min(temperature) AS spread
FROM sensor_readings GROUP BY ALL
"""


def _province_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("province").agg(F.count(F.lit(1)).alias("n"))


def for_each_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks streamed from their files; every micro-batch writes its province counts."""
    out, ckpt = scratch_dir(spark, "click-batches"), scratch_dir(spark, "click-batches-ckpt")
    udfs.for_each_batch(table_stream(spark, folder, "ad_clicks"),
                        batch_folder_sink(out, _province_counts), ckpt)
    return read_batches(spark, out).groupBy("province").agg(F.sum("n").alias("n"))


FOR_EACH_BATCH_SQL = "SELECT province, count(*) AS n FROM ad_clicks GROUP BY 1"
