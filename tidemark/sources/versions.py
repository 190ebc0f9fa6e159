"""Stored tables that change in whole versions.

A table is a folder with ``data/``, where every write adds a new folder, and
``versions/``, where one small file per version lists the data folders that
make up the table. A version appears by renaming its finished file into place,
which fails if another writer took the number. So a reader sees the old or the
new table, never a mixture, and of two writers that started from the same
version only one succeeds.

A keyed table is dealt into buckets by its key. Replacing some keys writes only
the buckets that hold them; the new version takes the others over as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64


class VersionTaken(RuntimeError):
    """Another writer has stored the version that this one was about to."""


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop package, a path in it, and the file system that the path is on."""
    package = spark._jvm.org.apache.hadoop.fs
    path = package.Path(path)
    return package, path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table: str) -> int:
    """The number of the table's latest version; 0 if it has none."""
    _, folder, files = _hadoop(spark, f"{table}/versions")
    if not files.exists(folder):
        return 0
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)


def _describe(spark: SparkSession, table: str, version: int) -> dict:
    return json.loads(spark.read.text(f"{table}/versions/{version:010d}.json", wholetext=True).first()[0])


def _publish(spark: SparkSession, table: str, version: int, description: dict) -> None:
    package, draft, files = _hadoop(spark, f"{table}/versions/.{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(description).encode()))
    out.close()
    final = package.Path(f"{table}/versions/{version:010d}.json")
    option = getattr(package, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.NONE
    context = package.FileContext.getFileContext(files.makeQualified(draft).toUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(final), options)
    except Exception as e:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in str(e):
            raise VersionTaken(f"version {version} of {table} was stored by another writer") from e
        raise


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The table as of a version, by default the latest."""
    version = latest_version(spark, table) if version is None else version
    if version < 1:
        raise ValueError(f"no version of a table at {table}")
    return _read(spark, table, _describe(spark, table, version))


def _read(spark: SparkSession, table: str, description: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(description["schema"])
    folders = [f for b, f in description["folders"].items() if buckets is None or int(b) in buckets]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/{f}" for f in folders))


def write_version(df: DataFrame, table: str, after: int) -> int:
    """Store ``df`` as the whole table, as the version that follows ``after``; returns its number.

    ``after`` is the version that ``df`` was made from, 0 for a new table.
    """
    folder = f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    _publish(df.sparkSession, table, after + 1, {"schema": df.schema.jsonValue(), "folders": {"0": folder}})
    return after + 1


def replace_keys(rows: DataFrame, table: str, key: str, buckets: int = BUCKETS) -> int:
    """Store ``rows`` in a keyed table in place of all earlier rows with their keys; returns the new version.

    ``buckets`` counts for a new table. Null keys are a key like others.
    """
    spark, after = rows.sparkSession, latest_version(rows.sparkSession, table)
    known = _describe(spark, table, after) if after else {"schema": rows.schema.jsonValue(), "folders": {}, "buckets": buckets, "key": key}
    if known.get("key") != key:
        raise ValueError(f"{table} isn't keyed by {key!r}")
    bucket = F.pmod(F.xxhash64(key), F.lit(known["buckets"])).cast("int")
    folder = f"data/{uuid.uuid4().hex}"
    touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # at most one number per bucket
    kept = _read(spark, table, known, touched)
    new_keys = rows.select(F.col(key).alias("_key")).distinct()
    kept = kept.join(new_keys, kept[key].eqNullSafe(F.col("_key")), "left_anti")
    both = kept.unionByName(rows.select(*kept.columns)).withColumn("_bucket", bucket)
    both.repartition("_bucket", key).write.partitionBy("_bucket").parquet(f"{table}/{folder}")
    folders = known["folders"] | {str(b): f"{folder}/_bucket={b}" for b in touched}
    _publish(spark, table, after + 1, known | {"folders": folders})
    return after + 1


def lookup(spark: SparkSession, table: str, value) -> DataFrame:
    """The rows of one key of a keyed table, read from its bucket alone."""
    known = _describe(spark, table, latest_version(spark, table))
    column = F.lit(value).cast(T.StructType.fromJson(known["schema"])[known["key"]].dataType)
    bucket = spark.range(1).select(F.pmod(F.xxhash64(column), F.lit(known["buckets"]))).first()[0]
    return _read(spark, table, known, [bucket]).where(F.col(known["key"]).eqNullSafe(column))
