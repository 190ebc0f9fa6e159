"""Streaming jobs: running word counts, line relay, hot items and keyed state.

Each job reads files as they arrive, keeps its state in a checkpoint and
writes through a sink that tolerates replayed batches, so stopping and
restarting it (or losing an executor mid-batch) neither loses nor repeats
output. The final rows equal the batch form of the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import shop, text
from tidemark.operators.windows import sliding_top_n, to_timestamp, tumbling_end
from tidemark.streaming.files import (batch_folder_sink, latest_per_key, read_batches, routed_batch_sink,
                                      run_available, table_stream, written_table)


def word_counts_stream(docs: DataFrame) -> DataFrame:
    """All-time word counts over a stream of documents (a stateful aggregate)."""
    return text.word_count(text.document_lines(docs))


def run_word_count(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                   max_files: int | None = None, glob: str | None = None) -> None:
    """Process the arrived document files; each batch writes its updated counts."""
    counts = word_counts_stream(table_stream(spark, source_dir, "documents", max_files, glob))
    run_available(counts, checkpoint, output_mode="update", foreach_batch=batch_folder_sink(out_dir))


def word_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: per word, the value of the latest batch that updated it."""
    return latest_per_key(read_batches(spark, out_dir), ["word"])


def run_relay(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
              prefix: str = "test=", suffix: str = "test", max_files: int | None = None,
              glob: str | None = None) -> None:
    """Relay every document line, wrapped, into a transactional file sink."""
    lines = text.document_lines(table_stream(spark, source_dir, "documents", max_files, glob))
    run_available(text.relay_values(lines, prefix, suffix), checkpoint, fmt="parquet", path=out_dir)


def relay_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Delivered values; the sink's commit log hides files of unfinished batches."""
    return spark.read.parquet(out_dir)


def run_hot_item_panes(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                       slide: int = 300, max_files: int | None = None, glob: str | None = None) -> None:
    """Keep per-(item, pane) view counts as streaming state; every row counts however late."""
    v = shop.views(table_stream(spark, source_dir, "user_behavior", max_files, glob))
    panes = (v.select("item_id", (F.col("ts_s") - F.pmod("ts_s", F.lit(slide))).alias("pane"))
             .groupBy("item_id", "pane").agg(F.count(F.lit(1)).alias("views")))
    run_available(panes, checkpoint, output_mode="update", foreach_batch=batch_folder_sink(out_dir))


def hot_items_from_panes(spark: SparkSession, out_dir: str, size: int = 3600, slide: int = 300,
                         n: int = 3) -> DataFrame:
    """Rank the current pane counts into the hot items of every window."""
    batches = read_batches(spark, out_dir)
    panes = latest_per_key(batches, ["item_id", "pane"])
    ranked = sliding_top_n(panes, "pane", "item_id", size, slide, n, weight="views", count_col="views",
                           rows=batches.count())
    return ranked.select(to_timestamp("window_end", "s").alias("window_end"), "item_id",
                         F.col("views").cast("bigint").alias("views"), F.col("rank").cast("int").alias("rank"))


ORDER_STATE_SCHEMA = "created long, pays array<long>, decided boolean"
ORDER_RESULT_SCHEMA = "order_id long, result_msg string"


def order_timeout_state(within_s: int = 900, remember_s: int = 86_400):
    """Per-order state function: gather creates and pays, decide once.

    The verdict waits until the watermark passes ``first create + within``.
    No earlier create and no pay in time can be accepted after that, so the
    order in which rows arrive and rows delivered twice change nothing. The
    order is then remembered for ``remember_s`` more seconds of event time, in
    which further creates give no second verdict. Pays without a create are
    forgotten once every create they could belong to would come too late.
    """
    import pandas as pd

    def fn(key, pdfs, state):
        (order_id,) = key
        created, pays, decided = state.get if state.exists else (None, [], False)
        pays = list(pays)
        now_ms = state.getCurrentWatermarkMs()
        if state.hasTimedOut:
            if created is None or decided:
                state.remove()
                return
            paid = any(created <= p < created + within_s for p in pays)
            pays, decided = [], True
            yield pd.DataFrame({"order_id": [order_id], "result_msg": ["payed successfully" if paid else "timeout"]})
        elif not decided:
            for pdf in pdfs:
                for kind, ts in zip(pdf["event_type"].tolist(), pdf["ts_s"].tolist()):
                    if kind == "create":
                        created = ts if created is None else min(created, ts)
                    elif kind == "pay":
                        pays.append(ts)
            pays = sorted({p for p in pays if created is None or p < created + within_s})
            if created is None and not pays:
                return
        state.update((created, pays, decided))
        until = pays[-1] if created is None else created + within_s + (remember_s if decided else 0)
        state.setTimeoutTimestamp(max(until * 1000, now_ms + 1))

    return fn


def order_timeouts_stream(orders: DataFrame, delay: str = "1 hour", within_s: int = 900) -> DataFrame:
    """Streaming order timeouts keyed by order id (applyInPandasWithState).

    Equals the batch verdicts for rows at most ``delay`` behind the newest
    event; Spark leaves out later rows and counts them in its progress report.
    """
    from tidemark.operators.udfs import apply_keyed_state
    o = orders.where(F.col("ts_s").isNotNull()).withColumn("ts", F.timestamp_seconds("ts_s")).withWatermark("ts", delay)
    return apply_keyed_state(o.select("order_id", "event_type", "ts_s", "ts"), "order_id",
                             order_timeout_state(within_s), ORDER_RESULT_SCHEMA, ORDER_STATE_SCHEMA)


PAIR_STATE_SCHEMA = "last_s long, last_type string, held_s array<long>, held_types array<string>"
PAIR_RESULT_SCHEMA = "user_id long, first_s long, last_s long"


def login_fail_pair_state(within_s: int = 2):
    """Per-user state function: pair failures in time order, however they arrive.

    Events are held until the watermark passes them, when none before them can
    be accepted any more, and are then compared with the user's previous event.
    That event is kept only while another can still pair with it.
    """
    import pandas as pd

    def fn(key, pdfs, state):
        (user_id,) = key
        last_s, last_type, held_s, held_types = state.get if state.exists else (None, None, [], [])
        events = list(zip(held_s, held_types))
        if not state.hasTimedOut:
            for pdf in pdfs:
                events.extend(zip(pdf["ts_s"].tolist(), pdf["event_type"].tolist()))
        events.sort(key=lambda e: (e[0], e[1] or ""))
        now_ms = state.getCurrentWatermarkMs()
        ready = sum(ts * 1000 <= now_ms for ts, _ in events)
        out = []
        for ts, kind in events[:ready]:
            if last_type == "fail" and kind == "fail" and ts - last_s < within_s:
                out.append((user_id, last_s, ts))
            last_s, last_type = ts, kind
        held = events[ready:]
        if held or (last_s is not None and (last_s + within_s) * 1000 > now_ms):
            state.update((last_s, last_type, [ts for ts, _ in held], [kind for _, kind in held]))
            until = held[0][0] if held else last_s + within_s
            state.setTimeoutTimestamp(max(until * 1000, now_ms + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["user_id", "first_s", "last_s"])

    return fn


def login_fail_pairs_stream(logins: DataFrame, delay: str = "1 minute", within_s: int = 2,
                            warning: str = "login fails in 2 seconds for 2 times!") -> DataFrame:
    """Streaming failed-login pairs keyed by user (applyInPandasWithState).

    Equals the batch pairs for rows at most ``delay`` behind the newest event;
    Spark leaves out later rows and counts them in its progress report. A pair
    is reported once the newest event is ``delay`` past it.
    """
    from tidemark.operators.udfs import apply_keyed_state
    x = (logins.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
         .withColumn("ts", F.timestamp_seconds("ts_s")).withWatermark("ts", delay))
    pairs = apply_keyed_state(x.select("user_id", "ip", "event_type", "ts_s", "ts"), "user_id",
                              login_fail_pair_state(within_s), PAIR_RESULT_SCHEMA, PAIR_STATE_SCHEMA)
    return pairs.select("user_id", F.timestamp_seconds("first_s").alias("first_fail_ts"),
                        F.timestamp_seconds("last_s").alias("last_fail_ts"), F.lit(warning).alias("warning"))


CAP_KEY = ["user_id", "province", "day"]
CAP_ROUTES = ("passed", "warnings", "dropped")


def _counts_before(spark: SparkSession, counts_dir: str, batch_id: int, days: list) -> DataFrame | None:
    """Clicks per key counted by earlier batches, for the given days only."""
    deltas = written_table(spark, counts_dir)
    if deltas is None:
        return None
    return (deltas.where((F.col("batch_id") < batch_id) & (F.col("day").isin(days) | F.col("day").isNull()))
            .groupBy(*CAP_KEY).agg(F.sum("n").alias("_prior")))


def _judge_batch(spark: SparkSession, clicks: DataFrame, out_dir: str, batch_id: int, limit: int,
                 split_seconds: int) -> None:
    """Number clicks after those that earlier batches counted, and write them by outcome."""
    from tidemark.operators.ads import judge_clicks
    from tidemark.operators.sequences import position_in_group
    counts_dir = f"{out_dir}/_counts"
    order = [F.col("ts_s"), F.col("ad_id"), F.asc_nulls_first("city")]
    bucket = F.col("ts_s") - F.pmod("ts_s", F.lit(split_seconds))
    b = clicks.withColumn("day", F.to_date(F.timestamp_seconds("ts_s"))).persist()
    try:
        numbered = position_in_group(b, CAP_KEY, order, bucket)
        days = [r.day for r in b.where(F.col("day").isNotNull()).select("day").distinct().collect()]
        prior = _counts_before(spark, counts_dir, batch_id, days)
        if prior is not None:
            prior = prior.select(F.struct(*CAP_KEY).alias("_k"), "_prior")  # as a struct, nulls match too
            numbered = (numbered.withColumn("_k", F.struct(*CAP_KEY)).join(prior, "_k", "left")
                        .withColumn("seq", (F.col("seq") + F.coalesce("_prior", F.lit(0))).cast("int"))
                        .drop("_k", "_prior"))
        judged = judge_clicks(numbered, limit).persist()
        try:
            for route, outcome in zip(CAP_ROUTES, ("pass", "warn", "drop")):
                (judged.where(F.col("outcome") == outcome)
                 .write.mode("overwrite").parquet(f"{out_dir}/{route}/batch_id={batch_id}"))
        finally:
            judged.unpersist()
        (b.groupBy(*CAP_KEY).agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{counts_dir}/batch_id={batch_id}"))
    finally:
        b.unpersist()


def run_click_cap(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                  max_files: int | None = None, glob: str | None = None, limit: int = 100,
                  split_seconds: int = 60, delay_seconds: int = 60) -> None:
    """Cap the arrived clicks: ``passed/``, ``warnings/``, ``dropped/`` and ``late/`` per micro-batch.

    Clicks are judged in time order, whatever order they arrive in: a batch
    holds back (``_held/``) those less than ``delay_seconds`` older than the
    newest click, and the next batch takes them up. A click that arrives after
    its time was judged goes to ``late/`` and isn't counted. The others are
    numbered per (user, province, day) on the JVM, after the clicks that
    earlier batches counted (``_counts/``, pruned to the batch's days).

    At the end of a run the held clicks are judged as if nothing followed, under
    the number of the next batch, which judges them again and replaces that
    result. A batch replayed after a failure likewise writes the same again.
    """
    def older(newest: int | None, unknown: bool):
        """Whether a click is past the delay; ``unknown`` where there is no time to compare."""
        if newest is None:
            return F.lit(unknown)
        return F.coalesce(F.col("ts_s") < newest - delay_seconds, F.lit(unknown))

    def newest_of(clicks: DataFrame) -> int | None:
        return clicks.agg(F.max("ts_s")).first()[0]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        held = written_table(spark, f"{out_dir}/_held/batch_id={batch_id - 1}")
        late = older(None if held is None else newest_of(held), False)
        batch.where(late).write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
        clicks = batch.where(~late)
        clicks = (clicks if held is None else clicks.unionByName(held)).persist()
        try:
            ready = older(newest_of(clicks), True)
            clicks.where(~ready).write.mode("overwrite").parquet(f"{out_dir}/_held/batch_id={batch_id}")
            _judge_batch(spark, clicks.where(ready), out_dir, batch_id, limit, split_seconds)
        finally:
            clicks.unpersist()

    run_available(table_stream(spark, source_dir, "ad_clicks", max_files, glob), checkpoint,
                  foreach_batch=per_batch)
    held = written_table(spark, f"{out_dir}/_held")
    last = None if held is None else held.agg(F.max("batch_id")).first()[0]
    if last is not None:
        _judge_batch(spark, held.where(F.col("batch_id") == last).drop("batch_id"), out_dir, last + 1, limit,
                     split_seconds)


def click_cap_result(spark: SparkSession, out_dir: str, routes=CAP_ROUTES) -> DataFrame:
    """Every judged click written by :func:`run_click_cap` for the given routes."""
    parts = [spark.read.parquet(f"{out_dir}/{r}").drop("batch_id") for r in routes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_average_celsius(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                        max_files: int | None = None, glob: str | None = None, size_ms: int = 5000) -> None:
    """Per micro-batch partial sums and counts of Celsius per sensor and window.

    Event time is ``ts_ms`` with a five-second out-of-order bound. The
    stream keeps no aggregation state: each batch writes its own partials
    (combined map-side before its shuffle), so every reading counts however
    late it arrives, and :func:`average_celsius_result` merges them.
    """
    from tidemark.operators.sensors import celsius
    readings = (table_stream(spark, source_dir, "sensor_readings", max_files, glob)
                .withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", "5 seconds"))

    def partials(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("sensor_id", tumbling_end("ts_ms", size_ms).alias("we"))
                .agg(F.sum(celsius()).alias("s"), F.count(F.lit(1)).alias("n")))

    run_available(readings, checkpoint, foreach_batch=batch_folder_sink(out_dir, partials))


def average_celsius_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mean Celsius per sensor and window from all batches' partials."""
    return (read_batches(spark, out_dir).groupBy("sensor_id", "we")
            .agg((F.sum("s") / F.sum("n")).alias("mean_celsius"))
            .select("sensor_id", to_timestamp("we", "ms").alias("window_end"), "mean_celsius"))


def run_hot_url_panes(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                      slide: int = 5, max_files: int | None = None, glob: str | None = None) -> None:
    """Keep per-(url, pane) hit counts of parsed log lines as streaming state."""
    from tidemark.operators.cleaning import parse_access_log
    good, _ = parse_access_log(table_stream(spark, source_dir, "access_log", max_files, glob))
    t = F.unix_seconds("ts")
    panes = (good.select("url", (t - F.pmod(t, F.lit(slide))).alias("pane"))
             .groupBy("url", "pane").agg(F.count(F.lit(1)).alias("hits")))
    run_available(panes, checkpoint, output_mode="update", foreach_batch=batch_folder_sink(out_dir))


def hot_urls_from_panes(spark: SparkSession, out_dir: str, size: int = 600, slide: int = 5,
                        n: int = 5) -> DataFrame:
    """Rank the current pane counts into the top URLs of every window."""
    batches = read_batches(spark, out_dir)
    panes = latest_per_key(batches, ["url", "pane"])
    ranked = sliding_top_n(panes, "pane", "url", size, slide, n, weight="hits", count_col="hits",
                           rows=batches.count())
    return ranked.select(to_timestamp("window_end", "s").alias("window_end"), "url",
                         F.col("hits").cast("bigint").alias("hits"), F.col("rank").cast("int").alias("rank"))


def clicks_by_province_from_cap(spark: SparkSession, out_dir: str) -> DataFrame:
    """Province windows over the passed clicks written by :func:`run_click_cap`.

    The streamed cap's ``passed/`` folders are the intermediate table of
    capped clicks; windowing reads them, so it always sees the cap applied.
    """
    from tidemark.operators.ads import clicks_by_province
    return clicks_by_province(spark.read.parquet(f"{out_dir}/passed").drop("batch_id"))


RECONCILE_STATUSES = ("matched", "unmatched_pay", "unmatched_receipt")


def reconcile_payments_stream(orders: DataFrame, receipts: DataFrame, delay: str = "1 minute",
                              lo: int = -5, hi: int = 5) -> DataFrame:
    """Pays and provider receipts reconciled as a stream-stream full outer join.

    Both sides carry an event-time watermark and the join condition bounds
    the receipt time to ``[pay + lo, pay + hi]`` seconds, so Spark keeps
    each row in state only until no partner can still arrive. A pair is
    emitted when it matches; a pay or receipt left alone is emitted as
    unmatched once the watermark passes its bound.
    """
    from tidemark.operators.payments import pays, receipts_by_tx
    p = (pays(orders).withColumnRenamed("tx_id", "p_tx")
         .withColumn("pay_ts", F.timestamp_seconds("pay_ts_s")).withWatermark("pay_ts", delay))
    r = (receipts_by_tx(receipts).withColumnRenamed("tx_id", "r_tx")
         .withColumn("receipt_ts", F.timestamp_seconds("receipt_ts_s")).withWatermark("receipt_ts", delay))
    cond = (F.col("p_tx") == F.col("r_tx")) & F.expr(
        f"receipt_ts >= pay_ts + INTERVAL {lo} SECONDS AND receipt_ts <= pay_ts + INTERVAL {hi} SECONDS")
    j = p.join(r, cond, "full_outer")
    status = (F.when(F.col("p_tx").isNotNull() & F.col("r_tx").isNotNull(), "matched")
              .when(F.col("p_tx").isNotNull(), "unmatched_pay").otherwise("unmatched_receipt"))
    return j.select(F.coalesce("p_tx", "r_tx").alias("tx_id"), status.alias("status"), "order_id",
                    "pay_ts", "receipt_ts", "pay_channel")


def run_reconcile(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                  max_files: int | None = None, glob: str | None = None) -> None:
    """Reconcile ``source_dir/order_events`` with ``source_dir/receipts``; one output per status."""
    orders = table_stream(spark, f"{source_dir}/order_events", "order_events", max_files, glob)
    receipts = table_stream(spark, f"{source_dir}/receipts", "receipts", max_files, glob)
    routes = {s: F.col("status") == s for s in RECONCILE_STATUSES}
    run_available(reconcile_payments_stream(orders, receipts), checkpoint,
                  foreach_batch=routed_batch_sink(out_dir, routes))
