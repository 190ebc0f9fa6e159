"""Streams whose lateness follows the feed, not the micro-batches that Spark cuts.

Spark advances its own watermark between micro-batches, so what counts as late
would depend on how files fall into them. These jobs compute their watermarks
from the feed itself: from each message's offset, from delivery numbers, or
from another stream. What later rows can still change is written after every
batch, as a table of that batch: batch ``N`` reads the tables of batch ``N - 1``
and writes its own, so a batch replayed after a failure gives the same again.

A run ends by closing what is still open as if nothing followed. That result
is written under the number of the next batch, which replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, cleaning, orders, sensors
from tidemark.sources.text import read_line_stream
from tidemark.streaming.files import last_batch, run_available, table_stream, written_table


def _write(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")


def _of_batch(spark: SparkSession, out_dir: str, name: str, batch_id: int) -> DataFrame | None:
    return written_table(spark, f"{out_dir}/{name}/batch_id={batch_id}")


def run_text_records(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                     parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]], max_files: int | None = None) -> None:
    """Parse text files as they arrive: ``records/`` and ``rejects/`` per micro-batch.

    ``parse`` takes lines (column ``value``) and returns the good rows and the lines set aside.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, rows in zip(("records", "rejects"), parse(batch), strict=True):
                _write(rows, out_dir, name, batch_id)
        finally:
            batch.unpersist()

    run_available(read_line_stream(spark, source_dir, max_files), checkpoint, foreach_batch=per_batch)


def run_audit_report(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, max_files: int | None = None,
                     glob: str | None = None, size_s: int = 10, delay_s: int = 1, lateness_s: int = 10) -> None:
    """The audit report as messages arrive: ``firings/``, ``too_late/`` and ``rejects/`` per micro-batch.

    Files must arrive in the order of ``msg_offset``. Each window is written
    when the watermark passes its end and again for every late update, with
    its values at that moment and the number of the firing. Windows that can
    still change are kept in ``_open/``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        known = _of_batch(spark, out_dir, "_newest", batch_id - 1)
        newest = None if known is None else known.first()[0]
        records, rejects = cleaning.clean_audit_messages(batch)
        rows = audit.judged(records, size_s, delay_s, lateness_s, newest).persist()
        try:
            newest = rows.agg(F.greatest(F.max(F.unix_micros("ts")), F.lit(newest).cast("bigint"))).first()[0]
            _write(spark.createDataFrame([(newest,)], "newest bigint"), out_dir, "_newest", batch_id)
            before = _of_batch(spark, out_dir, "_open", batch_id - 1)
            fired, still_open = audit.fire_windows(rows.where(~F.col("too_late")), before, (newest or 0) - delay_s * 1_000_000, lateness_s)
            _write(fired, out_dir, "firings", batch_id)
            _write(still_open, out_dir, "_open", batch_id)
            _write(audit.expired(rows), out_dir, "too_late", batch_id)
            _write(rejects, out_dir, "rejects", batch_id)
        finally:
            rows.unpersist()

    run_available(table_stream(spark, source_dir, "audit_messages", max_files, glob), checkpoint, foreach_batch=per_batch)
    last = last_batch(spark, f"{out_dir}/_newest")
    if last is not None:
        still_open = _of_batch(spark, out_dir, "_open", last)
        nothing = still_open.limit(0).select(*audit.GROUP, F.col("max_ts").alias("ts"), F.lit(True).alias("on_time"),
                                             F.col("n").alias("msg_offset"))
        _write(audit.fire_windows(nothing, still_open)[0], out_dir, "firings", last + 1)


def audit_report_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window's latest values and how often it fired."""
    fired = spark.read.parquet(f"{out_dir}/firings")
    last = F.max_by(F.struct("n", "max_ts", "min_ts"), "firing")
    return (fired.groupBy(*audit.GROUP).agg(last.alias("_l"), F.max("firing").alias("firings"))
            .select(*audit.GROUP, "_l.n", "_l.max_ts", "_l.min_ts", "firings"))


def run_fire_alerts(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, max_files: int | None = None,
                    glob: str | None = None, above: float = 100.0, delay_ms: int = 0) -> None:
    """Fire alerts from ``source_dir/sensor_readings`` and ``source_dir/smoke_levels``: ``alerts/`` per micro-batch.

    ``levels/`` is the history of smoke levels. Hot readings wait in ``_held/``
    until a level more than ``delay_ms`` newer has arrived, so every level that
    holds at their time is known, in whatever order the two streams arrive.
    Levels themselves may be out of order by up to ``delay_ms``. Each batch
    reads only the part of the history that its readings need.
    """
    readings = table_stream(spark, f"{source_dir}/sensor_readings", "sensor_readings", max_files, glob)
    levels = table_stream(spark, f"{source_dir}/smoke_levels", "smoke_levels", max_files, glob)

    def judge(ready: DataFrame, batch_id: int) -> None:
        history = spark.read.parquet(f"{out_dir}/levels").where(F.col("batch_id") <= batch_id)
        first = ready.agg(F.min("ts_ms")).first()[0]
        since = None if first is None else history.where(F.col("ts_ms") <= first).agg(F.max("ts_ms")).first()[0]
        needed = history if since is None else history.where(F.col("ts_ms") >= since)
        _write(sensors.fire_alerts(ready, needed.select("ts_ms", "level"), above), out_dir, "alerts", batch_id)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write(batch.where("level is not null").select("ts_ms", "level"), out_dir, "levels", batch_id)
            known = _of_batch(spark, out_dir, "_newest", batch_id - 1)
            passed = batch.where("level is not null").agg(
                F.greatest(F.max("ts_ms"), F.lit(None if known is None else known.first()[0]).cast("bigint"))).first()[0]
            _write(spark.createDataFrame([(passed,)], "newest bigint"), out_dir, "_newest", batch_id)
            hot = batch.where((F.col("temperature") > above) & F.col("ts_ms").isNotNull()).select("sensor_id", "ts_ms", "temperature")
            held = _of_batch(spark, out_dir, "_held", batch_id - 1)
            hot = hot if held is None else hot.unionByName(held)
            ready = F.lit(False) if passed is None else F.col("ts_ms") < passed - delay_ms
            _write(hot.where(~ready), out_dir, "_held", batch_id)
            judge(hot.where(ready), batch_id)
        finally:
            batch.unpersist()

    run_available(readings.unionByName(levels, allowMissingColumns=True), checkpoint, foreach_batch=per_batch)
    last = last_batch(spark, f"{out_dir}/_newest")
    if last is not None:
        judge(_of_batch(spark, out_dir, "_held", last), last + 1)


def fire_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts").drop("batch_id")


VERDICTS = {"payed successfully": "paid", "timeout": "timed_out"}


def run_late_order_timeouts(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, max_files: int | None = None,
                            glob: str | None = None, within_s: int = 900, delay_s: int = 2,
                            remember_s: int = 14 * 86_400) -> None:
    """Order verdicts from a feed of deliveries: ``paid/``, ``timed_out/`` and ``too_late/`` per micro-batch.

    Deliveries must arrive in the order of ``delivery_no``; a batch may hold
    several, or a part of one. Rows are judged by the watermark of their
    delivery, which ``_deliveries/`` keeps. An order is decided once no row
    that still counts can change its verdict; until then its rows wait in
    ``_open/``. A create that comes again within ``remember_s`` of event time
    after the verdict gives no second one.
    """
    def verdicts(rows: DataFrame, batch_id: int) -> None:
        decided = orders.order_timeouts(rows, within_s).persist()
        try:
            for message, name in VERDICTS.items():
                _write(decided.where(F.col("result_msg") == message), out_dir, name, batch_id)
        finally:
            decided.unpersist()

    def decided_before(batch_id: int, newest: int | None) -> DataFrame | None:
        """Orders decided by the batches whose newest event is recent enough."""
        deliveries = written_table(spark, f"{out_dir}/_deliveries")
        if deliveries is None or newest is None:
            return None
        first = deliveries.where((F.col("batch_id") < batch_id) & (F.col("newest") >= newest - remember_s)).agg(F.min("batch_id")).first()[0]
        if first is None:
            return None
        parts = [spark.read.parquet(f"{out_dir}/{name}").where(F.col("batch_id").between(first, batch_id - 1)).select("order_id")
                 for name in VERDICTS.values()]
        return parts[0].unionByName(parts[1])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        feed = orders.trimmed_events(batch).persist()
        try:
            _write(orders.newest_per_delivery(feed), out_dir, "_deliveries", batch_id)
            newest = spark.read.parquet(f"{out_dir}/_deliveries").where(F.col("batch_id") <= batch_id).drop("batch_id")
            judged = orders.judge_deliveries(feed, newest, delay_s)
            _write(judged.where("too_late").drop("too_late"), out_dir, "too_late", batch_id)
            rows = judged.where(~F.col("too_late")).select("order_id", "event_type", "ts_s")
            current = newest.agg(F.max("delivery_no")).first()[0]
            latest = newest.where(F.col("delivery_no") < current).agg(F.max("newest")).first()[0]
            known = decided_before(batch_id, latest)
            if known is not None:
                rows = rows.join(known, "order_id", "left_anti")
            held = _of_batch(spark, out_dir, "_open", batch_id - 1)
            rows = rows if held is None else rows.unionByName(held)
            created = rows.groupBy("order_id").agg(F.min(F.when(F.col("event_type") == "create", F.col("ts_s"))).alias("created"))
            # More of the current delivery may follow, so only what came before it is settled: rows that
            # still count are newer than this. Without a create, only newer pays can matter.
            settled = F.lit(latest).cast("bigint") - delay_s
            rows = rows.join(created, "order_id").withColumn(
                "done", F.coalesce(F.coalesce(F.col("created") + within_s - 1, F.col("ts_s")) <= settled, F.lit(False))).persist()
            try:
                _write(rows.where(~F.col("done")).select("order_id", "event_type", "ts_s"), out_dir, "_open", batch_id)
                verdicts(rows.where("done"), batch_id)
            finally:
                rows.unpersist()
        finally:
            feed.unpersist()

    run_available(table_stream(spark, source_dir, "order_feed", max_files, glob), checkpoint, foreach_batch=per_batch)
    last = last_batch(spark, f"{out_dir}/_deliveries")
    if last is not None:
        verdicts(_of_batch(spark, out_dir, "_open", last), last + 1)


def late_order_timeouts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The verdicts so far, paid and timed out."""
    parts = [spark.read.parquet(f"{out_dir}/{name}").drop("batch_id") for name in VERDICTS.values()]
    return parts[0].unionByName(parts[1])
