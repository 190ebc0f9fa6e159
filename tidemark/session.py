"""Session settings shared by every job.

Event times are read as UTC, ANSI mode stays on (dirty input goes through
``try_*`` functions), and adaptive execution coalesces small shuffles and
splits skewed ones at run time.

Partition sizing: on a cluster, set ``spark.sql.shuffle.partitions`` high
(several times the total cores) and let adaptive execution coalesce each
shuffle after it has measured the map output. Coalescing keeps at least
one partition per core, so small shuffles still use every core, and large
ones are cut near ``advisoryPartitionSizeInBytes`` (also the target when a
skewed partition is split). Scans split Parquet into ``maxPartitionBytes``
pieces, so a scan's task count grows with the data while each task's
input stays the same size.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of the settings to an existing session."""
    for k, v in SESSION_CONF.items():
        if k.startswith("spark.ui."):
            continue
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always read from
    the session. Where it is unset, the folder given to ``setCheckpointDir``
    counts; a local session without either gets a fresh local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        known = context._jsc.sc().getCheckpointDir()
        if known.isDefined():
            return known.get().rstrip("/")
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        context.setCheckpointDir(root)
        return context._jsc.sc().getCheckpointDir().get().rstrip("/")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
