"""Headerless event CSV files read with a declared schema.

Fields are trimmed and an empty text field becomes null. Lines that do not
fit the schema are returned as rejects instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.cleaning import parse_event_csv

# Field names and types of each event kind, in file order.
EVENT_FIELDS = {
    "user_behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                      ("behavior", "string"), ("ts_s", "bigint")],
    "ad_clicks": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                  ("city", "string"), ("ts_s", "bigint")],
    "login_events": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("ts_s", "bigint")],
    "order_events": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("ts_s", "bigint")],
    "receipts": [("tx_id", "string"), ("pay_channel", "string"), ("ts_s", "bigint")],
}


def read_event_csv(spark: SparkSession, path: str, kind: str,
                   as_timestamp: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows and rejects of the CSV files under ``path`` for one event kind.

    With ``as_timestamp`` the epoch-seconds field ``ts_s`` becomes a
    TIMESTAMP column ``ts``.
    """
    return parse_lines(spark.read.text(path), kind, as_timestamp)


def parse_lines(lines: DataFrame, kind: str, as_timestamp: bool = True) -> tuple[DataFrame, DataFrame]:
    """The same for lines (column ``value``) from anywhere, for example from a stream."""
    return parse_event_csv(lines, EVENT_FIELDS[kind], "value", "ts_s" if as_timestamp else None)
