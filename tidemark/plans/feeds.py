"""Jobs over folders of raw text files: event CSV and sensor lines, with unusable lines kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cleaning
from tidemark.sources.csv_events import read_event_csv
from tidemark.sources.text import read_text_lines


def load_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order events from headerless CSV files."""
    return read_event_csv(spark, folder, "order_events")[0]


def load_event_csv_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return dict(zip(("records", "rejects"), read_event_csv(spark, folder, "order_events"), strict=True))


def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from text files of sensor lines."""
    return cleaning.parse_sensor_lines(read_text_lines(spark, folder))[0]


def parse_sensor_lines_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return dict(zip(("records", "rejects"), cleaning.parse_sensor_lines(read_text_lines(spark, folder)), strict=True))
