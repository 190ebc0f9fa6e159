"""Relational building blocks: dimension lookups, rows from collections.

Joins, set operations and keyed aggregates are Spark's own
(``join``, ``unionByName``, ``intersect``, ``groupBy``); what lives here
is the logic around them that Spark leaves to the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broadcast_lookup(df: DataFrame, dim: DataFrame, key: str, seq: str | None = None) -> DataFrame:
    """Left-join ``df`` to a dimension table on ``key``; a miss gives nulls.

    A repeated dimension key keeps its last row by ``seq`` (or any row when
    no ``seq`` is given). Spark broadcasts the dimension where its
    measured size is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    both sides otherwise.
    """
    cols = [c for c in dim.columns if c != key]
    order = F.col(seq) if seq else F.lit(0)
    d = (dim.where(F.col(key).isNotNull())
         .groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_d"))
         .select(key, *[F.col("_d." + c).alias(c) for c in cols if c != seq]))
    return df.join(d, key, "left")


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Distribute an in-memory collection of tuples or dicts as a table."""
    return spark.createDataFrame(rows, schema)
