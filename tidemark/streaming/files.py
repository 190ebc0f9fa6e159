"""Streams over folders of arriving files and sinks that survive restarts.

Every streaming job here keeps its progress and state in a checkpoint
location; restarted with the same location it resumes after the last
committed micro-batch. Sinks are idempotent on the batch id (a replayed
batch overwrites its own folder) or are Spark's file sink, whose commit
log makes each file visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``folder``.

    By default the table is what its name matches (``<name>*.parquet``):
    single files, or folders of part files. ``glob`` matches file names
    instead, e.g. ``*.parquet`` for a folder that holds only that table's
    part files.
    """
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    else:
        reader = reader.schema(spark.read.parquet(f"{folder}/{glob or name + '*.parquet'}").schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder if glob else f"{folder.rstrip('/')}/{name}*.parquet")


def batch_folder_sink(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each micro-batch to ``out_dir/batch_id=N``.

    A batch that is replayed after a failure overwrites its own folder, so
    the union of the folders holds every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        df = transform(batch) if transform else batch
        df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def routed_batch_sink(out_dir: str, routes: dict):
    """A foreachBatch function writing each route of a micro-batch to its own folder.

    ``routes`` maps an output name to a predicate; route ``name`` of batch
    ``N`` goes to ``out_dir/name/batch_id=N``. The batch is persisted once so
    the routes do not recompute it (its stateful steps run once per batch),
    and a replayed batch rewrites only its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, cond in routes.items():
                batch.where(cond).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_available(df: DataFrame, checkpoint: str, *, foreach_batch=None, output_mode: str = "append",
                  fmt: str | None = None, path: str | None = None) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif fmt is not None:
        w = w.format(fmt).option("path", path)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All micro-batch folders written by :func:`batch_folder_sink`."""
    return spark.read.parquet(out_dir)


def written_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table that earlier batches wrote to a folder; None where there is none yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def last_batch(spark: SparkSession, folder: str) -> int | None:
    """The number of the latest batch that wrote to a folder; each must have written a row."""
    table = written_table(spark, folder)
    return None if table is None else table.agg(F.max("batch_id")).first()[0]


def latest_per_key(batches: DataFrame, key: list[str], batch_col: str = "batch_id") -> DataFrame:
    """The row of the latest batch per key (update-mode outputs, where a batch has a key once)."""
    cols = [c for c in batches.columns if c not in key and c != batch_col]
    return batches.groupBy(*key).agg(*[F.max_by(c, batch_col).alias(c) for c in cols])
