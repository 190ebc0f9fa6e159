"""Declared schemas of the event tables and a reader for a folder of them.

A job names the tables it needs; each is read from ``<folder>/<name>.parquet``
with its declared schema, so a file with a drifting schema fails loudly
instead of being silently re-typed. Parquet column pruning and filter
pushdown apply to every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("user_id", L), ("item_id", L), ("category_id", I),
                             ("behavior", S), ("ts_s", L)),
    "ad_clicks": _schema(("user_id", L), ("ad_id", L), ("province", S), ("city", S), ("ts_s", L)),
    "login_events": _schema(("user_id", L), ("ip", S), ("event_type", S), ("ts_s", L)),
    "order_events": _schema(("order_id", L), ("event_type", S), ("tx_id", S), ("ts_s", L)),
    "order_feed": _schema(("arrival_id", L), ("delivery_no", L), ("order_id", L), ("event_type", S),
                          ("tx_id", S), ("ts_s", L)),
    "receipts": _schema(("tx_id", S), ("pay_channel", S), ("ts_s", L)),
    "access_log": _schema(("line", S)),
    "sensor_readings": _schema(("sensor_id", S), ("ts_ms", L), ("temperature", D)),
    "smoke_levels": _schema(("ts_ms", L), ("level", S)),
    "audit_messages": _schema(("msg_offset", L), ("received_at", TS), ("payload", S)),
    "product_docs": _schema(("load_id", L), ("doc", S)),
    "city_population": _schema(("state", S), ("city", S), ("population", L)),
    "population_changes": _schema(("change_id", L), ("op", S), ("state", S), ("city", S),
                                  ("population", L), ("changed_at", TS)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; declared schema when the table has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
