"""Cleaning jobs: raw text and JSON to typed records, with rejects kept.

Every parser returns the typed rows and the rejected input as two
DataFrames over the same scan, so valid plus rejected always equals the
input; nothing is dropped silently. All checks are Spark built-ins
(``try_*`` functions, regular expressions, the variant JSON type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J

AUDIT_DT_PATTERN = "^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$"
AUDIT_DT_FORMAT = "yyyy-MM-dd HH:mm:ss"
ACCESS_TIME_PATTERN = "^\\d{2}/\\d{2}/\\d{4}:\\d{2}:\\d{2}:\\d{2}$"
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def strict_timestamp(text: Column, pattern: str, fmt: str) -> Column:
    """TIMESTAMP of ``text`` when it has exactly the layout and is a real time."""
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_ok", F.coalesce(valid, F.lit(False)))
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def audit_records(messages: DataFrame) -> DataFrame:
    """Audit payload fields next to each message, before validation."""
    v = J.parse("payload")
    return messages.select(
        "msg_offset", "payload", J.is_object(v).alias("_obj"),
        J.string_field(v, "dt").alias("dt"), J.text_field(v, "type").alias("type"),
        J.text_field(v, "username").alias("username"), J.text_field(v, "area").alias("area"))


def clean_audit_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid audit records with event time ``ts``, and the rejected messages."""
    r = audit_records(messages).withColumn(
        "ts", strict_timestamp(F.col("dt"), AUDIT_DT_PATTERN, AUDIT_DT_FORMAT))
    good, bad = split_valid(r, F.col("_obj") & F.col("ts").isNotNull())
    return (good.select("msg_offset", "dt", "type", "username", "area", "ts"),
            bad.select("msg_offset", "payload"))


def bind_audit_json(messages: DataFrame) -> DataFrame:
    """Payloads bound to a four-text-field record; a non-object is corrupt."""
    v = J.parse("payload")
    obj = J.is_object(v)
    fields = [F.when(obj, J.string_field(v, f)).alias(f) for f in ("dt", "type", "username", "area")]
    return messages.select("msg_offset", *fields, (~obj).alias("corrupt"))


def audit_json_columns(messages: DataFrame) -> DataFrame:
    """Field access and serialisation: type and area, and them as compact JSON."""
    v = J.parse("payload")
    obj = J.is_object(v)
    t = F.when(obj, J.text_field(v, "type"))
    a = F.when(obj, J.text_field(v, "area"))
    return messages.select("msg_offset", t.alias("type"), a.alias("area"),
                           F.to_json(F.struct(t.alias("type"), a.alias("area"))).alias("out"))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Web server lines to (ip, user_id, ts, method, url), and rejected lines.

    Fields are split on single spaces; fields 0, 1, 3, 5 and 6 are used and
    field 3 must be a real ``dd/MM/yyyy:HH:mm:ss`` time (UTC).
    """
    f = F.split(F.col(line_col), " ", -1)
    x = lines.select(line_col, f.alias("_f"))
    ts = strict_timestamp(F.try_element_at("_f", F.lit(4)), ACCESS_TIME_PATTERN, ACCESS_TIME_FORMAT)
    x = x.withColumn("ts", F.when(F.size("_f") >= 7, ts))
    good, bad = split_valid(x, F.col("ts").isNotNull())
    return (good.select(F.col("_f")[0].alias("ip"), F.col("_f")[1].alias("user_id"), "ts",
                        F.col("_f")[5].alias("method"), F.col("_f")[6].alias("url")),
            bad.select(F.col(line_col).alias("line")))


SENSOR_LINE = ("^SensorReading\\{id='([^']*)', timestamp=(-?\\d+), "
               "temperature=(-?\\d+(?:\\.\\d+)?(?:[eE][-+]?\\d+)?)\\}\\z")


def parse_sensor_lines(lines: DataFrame, line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``SensorReading{id='..', timestamp=.., temperature=..}`` lines to readings.

    The timestamp keeps all its digits; its unit is whatever the writer used.
    """
    v = F.col("value")
    x = lines.select(F.col(line_col).alias("value")).select(
        "value",
        F.regexp_extract(v, SENSOR_LINE, 1).alias("sensor_id"),
        F.regexp_extract(v, SENSOR_LINE, 2).try_cast("bigint").alias("ts_ms"),
        F.regexp_extract(v, SENSOR_LINE, 3).try_cast("double").alias("temperature"))
    good, bad = split_valid(x, v.rlike(SENSOR_LINE) & F.col("ts_ms").isNotNull()
                            & F.col("temperature").isNotNull())
    return good.select("sensor_id", "ts_ms", "temperature"), bad.select("value")


def parse_event_csv(lines: DataFrame, schema: list[tuple[str, str]], line_col: str = "value",
                    time_field: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Headerless comma-separated lines to typed rows; fields are trimmed.

    A line is rejected unless it has exactly as many fields as the schema
    and every non-text field parses; an empty text field becomes null.
    """
    f = F.split(F.col(line_col), ",", -1)
    cols, checks = [], [F.size(f) == len(schema)]
    for i, (name, typ) in enumerate(schema):
        raw = F.trim(F.try_element_at(f, F.lit(i + 1)))
        if typ == "string":
            cols.append(F.when(raw != "", raw).alias(name))
        else:
            val = raw.try_cast(typ)
            cols.append(val.alias(name))
            checks.append(val.isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    x = lines.select(F.col(line_col).alias("_line"), *cols, ok.alias("_valid"))
    good, bad = split_valid(x, F.col("_valid"))
    good = good.drop("_line", "_valid")
    if time_field:
        good = good.withColumn("ts", F.timestamp_seconds(time_field)).drop(time_field)
    return good, bad.select(F.col("_line").alias("value"))


def tag_log_events(events: DataFrame) -> DataFrame:
    """Set header 'type' to 'letter' or 'number' from the body's first byte."""
    first = F.conv(F.hex(F.substring("body", 1, 1)), 16, 10).cast("int")
    letter = first.between(65, 90) | first.between(97, 122)
    kind = F.when(F.coalesce(letter, F.lit(False)), "letter").otherwise("number")
    headers = F.map_concat(F.map_filter("headers", lambda k, v: k != "type"),
                           F.create_map(F.lit("type"), kind))
    return events.withColumn("headers", headers)
