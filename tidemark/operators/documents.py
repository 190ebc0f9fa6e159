"""Typed document import: JSON documents checked against a field mapping.

The mapping of the product index: ``id`` keyword, ``name`` and ``desc``
text, ``num`` integer, ``price`` double and ``date`` (a
``yyyy-MM-dd HH:mm:ss`` date-time, a ``yyyy-MM-dd`` date, or epoch
milliseconds). A document that does not fit is rejected with a reason;
missing fields are null; fields outside the mapping are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators.cleaning import strict_timestamp

DATETIME = ("^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$", "yyyy-MM-dd HH:mm:ss")
DATE = ("^\\d{4}-\\d{2}-\\d{2}$", "yyyy-MM-dd")
AUTO_ID_PREFIX = "auto-"


def _date_value(v: Column) -> Column:
    t = J.field_type(v, "date")
    s = J.string_field(v, "date")
    as_text = F.coalesce(strict_timestamp(s, *DATETIME), strict_timestamp(s, *DATE))
    return (F.when(t == "STRING", as_text)
            .when(J.is_integral(t), F.timestamp_millis(F.variant_get(v, "$.date", "bigint"))))


def typed_documents(raw: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Every raw document with its typed fields and a rejection reason (or null)."""
    v = J.parse(doc_col)
    t = {f: J.field_type(v, f) for f in ("id", "name", "desc", "num", "price", "date")}

    def given(f):
        return t[f].isNotNull() & (t[f] != "VOID")

    date = _date_value(v)
    reason = (F.when(~J.is_object(v), "not a JSON object")
              .when(given("id") & (t["id"].startswith("ARRAY") | t["id"].startswith("OBJECT")),
                    "id is not a keyword")
              .when(given("name") & (t["name"] != "STRING"), "name is not text")
              .when(given("desc") & (t["desc"] != "STRING"), "desc is not text")
              .when(given("num") & ~J.is_integral(t["num"]), "num is not an integer")
              .when(given("price") & ~J.is_number(t["price"]), "price is not a number")
              .when(given("date") & date.isNull(), "date has no known format"))
    return raw.select(
        "*",
        J.text_field(v, "id").alias("_id"),
        J.string_field(v, "name").alias("name"),
        J.string_field(v, "desc").alias("desc"),
        F.when(J.is_integral(t["num"]), F.variant_get(v, "$.num", "bigint")).alias("num"),
        F.when(J.is_number(t["price"]), F.variant_get(v, "$.price", "double")).alias("price"),
        date.alias("date"),
        reason.alias("reason"))


def import_documents(raw: DataFrame, load_col: str = "load_id",
                     doc_col: str = "doc") -> tuple[DataFrame, DataFrame]:
    """The document index (one row per id, later load wins) and the rejects."""
    typed = typed_documents(raw, doc_col)
    ok = typed.where(F.col("reason").isNull()).withColumn(
        "doc_id", F.coalesce("_id", F.concat(F.lit(AUTO_ID_PREFIX), F.col(load_col).cast("string"))))
    cols = [load_col, "name", "desc", "num", "price", "date"]
    index = (ok.groupBy("doc_id").agg(F.max_by(F.struct(*cols), F.col(load_col)).alias("_d"))
             .select("doc_id", *[F.col("_d." + c).alias(c) for c in cols]))
    rejects = typed.where(F.col("reason").isNotNull()).select(load_col, doc_col, "reason")
    return index, rejects


def read_json_array(spark, path: str) -> DataFrame:
    """Rows of a file holding one JSON array of product documents.

    The whole file is parsed as one value (never line by line). Fields are
    read as variants so that a value of the wrong type becomes null instead
    of text.
    """
    df = (spark.read.option("multiLine", True)
          .schema("id variant, name variant, num variant, price variant").json(path))
    tid, tn, tnum, tp = (F.schema_of_variant(F.col(c)) for c in ("id", "name", "num", "price"))
    scalar = tid.isNotNull() & (tid != "VOID") & ~tid.startswith("ARRAY") & ~tid.startswith("OBJECT")
    return df.select(
        F.when(scalar, F.variant_get("id", "$", "string")).alias("id"),
        F.when(tn == "STRING", F.variant_get("name", "$", "string")).alias("name"),
        F.when(J.is_integral(tnum), F.variant_get("num", "$", "bigint")).alias("num"),
        F.when(J.is_number(tp), F.variant_get("price", "$", "double")).alias("price"))
