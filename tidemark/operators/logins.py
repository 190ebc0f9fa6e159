"""Login monitoring: failure pairs and bursts, address lists, merged feeds."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequences import previous_in_group, running_max, running_sum

PAIR_WARNING = "login fails in 2 seconds for 2 times!"


def login_fail_pairs(logins: DataFrame, within: int = 2, warning: str = PAIR_WARNING,
                     split_seconds: int = 60) -> DataFrame:
    """Adjacent failures of one user strictly less than ``within`` s apart.

    Adjacency is over all of the user's events in (ts_s, event_type, ip)
    order, so a success in between breaks a pair; three quick failures give
    two overlapping warnings.
    """
    x = previous_in_group(logins, ["user_id"], ["ts_s", "event_type", "ip"],
                          F.col("ts_s") - F.pmod("ts_s", F.lit(split_seconds)),
                          ["ts_s", "event_type"])
    hit = ((F.col("event_type") == "fail") & (F.col("prev_event_type") == "fail")
           & (F.col("ts_s") - F.col("prev_ts_s") < within))
    return x.where(hit).select("user_id",
                               F.timestamp_seconds("prev_ts_s").alias("first_fail_ts"),
                               F.timestamp_seconds("ts_s").alias("last_fail_ts"),
                               F.lit(warning).alias("warning"))


BURST_SCHEMA = "user_id bigint, first_s bigint, last_s bigint, fails bigint"


class _BurstReplay:
    """One user's buffered-failure state: the buffer and its pending timers.

    A failure joins the buffer; each failure after the first buffered one
    sets a timer ``wait`` s later. A timer that fires reports the buffer when
    it holds ``min_fails`` or more failures and clears it either way; a
    success clears the buffer but leaves timers pending. Timers are set in
    time order, so they form a queue.
    """

    def __init__(self, user_id, min_fails: int, wait: int, out: list):
        self.user_id, self.min_fails, self.wait, self.out = user_id, min_fails, wait, out
        self.buf: list = []
        self.timers: deque = deque()

    def fire_until(self, t) -> None:
        while self.timers and self.timers[0] <= t:
            self.timers.popleft()
            if len(self.buf) >= self.min_fails:
                self.out.append((self.user_id, self.buf[0], self.buf[-1], len(self.buf)))
            self.buf = []

    def event(self, ts, kind) -> None:
        self.fire_until(ts)
        if kind == "fail":
            if self.buf and (not self.timers or self.timers[-1] != ts + self.wait):
                self.timers.append(ts + self.wait)
            self.buf.append(ts)
        else:
            self.buf = []


def _burst_scan(batches: Iterator[pd.DataFrame], min_fails: int, wait: int) -> Iterator[pd.DataFrame]:
    """Replay (user, segment) runs, sorted by them and then time, batch by batch."""
    out: list = []
    user, run = None, None
    for b in batches:
        for uid, seg, ts, kind in zip(b["user_id"].tolist(), b["_seg"].tolist(), b["ts_s"].tolist(),
                                      b["event_type"].tolist()):
            if user is None or (uid, seg) != run:
                if user is not None:
                    user.fire_until(float("inf"))
                user, run = _BurstReplay(uid, min_fails, wait, out), (uid, seg)
            user.event(ts, kind)
        if out:
            yield pd.DataFrame(out, columns=["user_id", "first_s", "last_s", "fails"]).astype("int64")
            out.clear()
    if user is not None:
        user.fire_until(float("inf"))
    if out:
        yield pd.DataFrame(out, columns=["user_id", "first_s", "last_s", "fails"]).astype("int64")


def burst_segments(logins: DataFrame, wait: int = 2, split_seconds: int = 60) -> DataFrame:
    """Number the points where a user's burst state is provably empty.

    A non-failure event at ``t`` with no failure of the user in
    ``(t - wait, t]`` (in replay order) leaves an empty buffer and no pending
    timer: every earlier timer fired at or before ``t``, and the event
    clears the buffer. Replaying from there with fresh state gives the same
    reports, so each such event starts a new segment ``_seg``. Both scans
    are split per minute (see :mod:`tidemark.operators.sequences`), so a
    hot user never sits in one task here.
    """
    order = ["ts_s", "event_type", "ip"]
    bucket = F.col("ts_s") - F.pmod("ts_s", F.lit(split_seconds))
    is_fail = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    x = running_max(logins, ["user_id"], order, bucket, F.when(is_fail, F.col("ts_s")), "_last_fail")
    clean = ~is_fail & (F.col("_last_fail").isNull() | (F.col("_last_fail") <= F.col("ts_s") - wait))
    x = x.withColumn("_clean", clean.cast("long"))
    return running_sum(x, ["user_id"], order, bucket, "_clean", "_seg").drop("_last_fail", "_clean")


def login_fail_bursts(logins: DataFrame, min_fails: int = 2, wait: int = 2) -> DataFrame:
    """Bursts of failures reported when a timer ``wait`` s after a failure fires.

    The timers make this an ordered per-user state machine (see
    :class:`_BurstReplay`). Each user's events are first cut into segments
    at points where the state is provably empty (:func:`burst_segments`);
    segments are shuffled by (user, segment), sorted within partitions and
    replayed in Arrow batches, so a heavy user's segments spread over tasks
    and state stays bounded by the buffer and ``wait`` seconds of timers.
    Events without a user id belong to no user's state and are skipped.
    """
    order = ["user_id", "_seg", "ts_s", "event_type", "ip"]
    events = burst_segments(logins.where(F.col("user_id").isNotNull())
                            .select("user_id", "ip", "event_type", "ts_s"), wait)
    bursts = (events.repartition("user_id", "_seg").sortWithinPartitions(*order)
              .mapInPandas(lambda it: _burst_scan(it, min_fails, wait), BURST_SCHEMA))
    return bursts.select("user_id", F.timestamp_seconds("first_s").alias("first_fail_ts"),
                         F.timestamp_seconds("last_s").alias("last_fail_ts"), "fails",
                         F.format_string(f"login fails in {wait} seconds for %d times!", "fails")
                         .alias("warning"))


def users_per_ip(logins: DataFrame) -> DataFrame:
    """Per source address (null its own group), its user ids sorted."""
    return (logins.groupBy("ip")
            .agg(F.sort_array(F.collect_list("user_id")).alias("users"))
            .withColumn("n", F.size("users").cast("bigint")))


def flatten_lists(df: DataFrame, key: str, values: str) -> DataFrame:
    """A header line ``'========' + size`` then ``',' + x`` per element."""
    lines = F.concat(F.array(F.concat(F.lit("========"), F.size(values).cast("string"))),
                     F.transform(values, lambda x: F.concat(F.lit(","), x.cast("string"))))
    return df.select(key, F.posexplode(lines).alias("pos", "text")).select(
        key, F.col("pos").cast("int").alias("pos"), "text")


def merged_security_feed(logins: DataFrame, clicks: DataFrame) -> DataFrame:
    """Two differently shaped streams mapped to one schema and unioned."""
    a = logins.select(F.lit("login").alias("side"), "user_id",
                      F.timestamp_seconds("ts_s").alias("ts"), F.col("event_type").alias("detail"))
    b = clicks.select(F.lit("click").alias("side"), "user_id",
                      F.timestamp_seconds("ts_s").alias("ts"), F.col("province").alias("detail"))
    return a.unionByName(b)


def login_time_columns(logins: DataFrame) -> DataFrame:
    ts = F.timestamp_seconds("ts_s")
    return logins.select("user_id", ts.alias("ts"), (F.col("ts_s") * 1000).alias("ts_ms"),
                         F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("text"),
                         (F.date_trunc("day", ts) + F.expr("INTERVAL 1 DAY")).alias("next_midnight"),
                         (ts + F.expr("INTERVAL 8 HOURS")).alias("shifted"))


def user_risk_profile(fail_pairs: DataFrame, capped_clicks: DataFrame) -> DataFrame:
    """Per user, counts of failure warnings, click warnings and dropped clicks."""
    f = fail_pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("fail_pairs"))
    c = (capped_clicks.where(F.col("outcome").isin("warn", "drop"))
         .groupBy("user_id")
         .agg(F.count(F.when(F.col("outcome") == "warn", 1)).alias("click_warnings"),
              F.count(F.when(F.col("outcome") == "drop", 1)).alias("dropped_clicks")))
    return f.join(c, "user_id", "full").select(
        "user_id", *[F.coalesce(c_, F.lit(0)).cast("bigint").alias(c_)
                     for c_ in ("fail_pairs", "click_warnings", "dropped_clicks")])
