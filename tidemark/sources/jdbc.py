"""Relational sources and sinks over JDBC.

Reads split a half-open key range into disjoint predicates, one per task,
so the range is both the filter and the split: no row outside it is read,
and no row is read by two tasks. Spark's own ``lowerBound``/``upperBound``
options only decide the split and still return rows outside the bounds,
which is why the predicates are built here.

Appends go through Spark's JDBC writer: each task opens one connection,
sends rows in batches of ``batch_size`` and commits once at the end of its
partition, so a failed task rolls back and its retry writes the partition
again from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(key: str, lo: int, hi: int, parts: int) -> list[str]:
    """Disjoint ``lo <= key < hi`` slices that together cover the range."""
    if hi <= lo:
        return ["1 = 0"]
    parts = max(1, min(parts, hi - lo))
    step, extra = divmod(hi - lo, parts)
    out, start = [], lo
    for i in range(parts):
        end = start + step + (1 if i < extra else 0)
        out.append(f"{key} >= {start} AND {key} < {end}")
        start = end
    return out


def read_key_range(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int,
                   columns: list[str], parts: int = 1, properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``lo <= key < hi``, projected to ``columns``.

    ``parts`` tasks each read one slice of the range through its own
    predicate, which the database evaluates (and can serve from an index).
    """
    preds = range_predicates(key, lo, hi, parts)
    df = spark.read.jdbc(url, table, predicates=preds, properties=dict(properties or {}))
    return df.select(*columns)


def append_batched(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                   properties: dict | None = None) -> None:
    """Append ``df`` to ``table`` in JDBC batches of ``batch_size`` rows.

    Every partition is one transaction (``READ_COMMITTED``), so a task that
    fails midway leaves nothing behind and its retry stores each row once.
    """
    (df.write.mode("append")
       .option("batchsize", str(batch_size))
       .option("isolationLevel", "READ_COMMITTED")
       .jdbc(url, table, properties=dict(properties or {})))
