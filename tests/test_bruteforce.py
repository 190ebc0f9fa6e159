"""Jobs without an SQL statement of their result, checked against plain-Python versions and invariants."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import duck_rows, odd_dir, sf_dir
from tidemark.operators import sequences, windows
from tidemark.plans import logins, orders, population, products, relational, sensors
from tidemark.sources.tables import read_table

CJK = re.compile("[\\u4e00-\\u9fff]+")


def py_analyze(text):
    if text is None:
        return []
    out = []
    for run in re.findall("[\\u4e00-\\u9fff]+|[^\\W_\\u4e00-\\u9fff]+", text.lower()):
        if CJK.fullmatch(run) and len(run) > 1:
            out.extend(run[i:i + 2] for i in range(len(run) - 1))
        else:
            out.append(run)
    return out


def py_bm25(docs, field, q_tokens, k1=1.2, b=0.75):
    toks = {d["doc_id"]: py_analyze(d[field]) for d in docs}
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    dfreq = {t: sum(1 for ts in toks.values() if t in ts) for t in set(q_tokens)}
    scores = {}
    for doc, ts in toks.items():
        c = Counter(ts)
        s = 0.0
        for t in set(q_tokens):
            if c[t]:
                idf = math.log(1 + (n - dfreq[t] + 0.5) / (dfreq[t] + 0.5))
                s += idf * c[t] * (k1 + 1) / (c[t] + k1 * (1 - b + b * len(ts) / avgdl))
        if s > 0:
            scores[doc] = s
    return scores


def _page(scores, size=10):
    ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:size]
    return [(i + 1, d, round(s, 6)) for i, (d, s) in enumerate(ranked)]


@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")])
def test_search_matches_plain_python_bm25(spark, folder):
    idx = [r.asDict() for r in products.import_product_docs(spark, folder).collect()]
    named = sorted((d["load_id"], d["name"]) for d in idx if py_analyze(d["name"]))
    q = named[0][1]
    got = [(r.rank, r.doc_id, round(r.score, 6)) for r in products.match_search_products(spark, folder).collect()]
    assert got == _page(py_bm25(idx, "name", py_analyze(q)))
    term = py_analyze(q)[0]
    got = [(r.rank, r.doc_id, round(r.score, 6)) for r in products.term_search_products(spark, folder).collect()]
    assert got == _page(py_bm25(idx, "name", [term]))
    in_range = {d["doc_id"] for d in idx if d["price"] is not None and 50 <= d["price"] <= 500}
    scores = {k: v for k, v in py_bm25(idx, "desc", py_analyze(q)).items() if k in in_range}
    got = [(r.rank, r.doc_id, round(r.score, 6)) for r in products.bool_search_products(spark, folder).collect()]
    assert got == _page(scores)
    assert got, "the case proves nothing without hits"


def test_change_merge_matches_sequential_replay(spark):
    folder = odd_dir()
    table = {(r.state, r.city): r.population for r in read_table(spark, folder, "city_population").collect()}
    changes = sorted(read_table(spark, folder, "population_changes").collect(),
                     key=lambda r: (r.changed_at, r.change_id))
    for c in changes:
        k = ((c.state or "").strip(), (c.city or "").strip())
        if c.op not in ("upsert", "update", "delete", "insert") or not k[0] or not k[1]:
            continue
        if c.op == "upsert":
            table[k] = c.population
        elif c.op == "insert" and k not in table:
            table[k] = c.population
        elif c.op == "update" and k in table and c.population is not None:
            table[k] = c.population
        elif c.op == "delete":
            table.pop(k, None)
    got = {(r.state, r.city): r.population for r in population.apply_population_changes(spark, folder).collect()}
    assert got == table
    outs = population.apply_population_changes_outputs(spark, folder)
    counts = outs["counts"].first()
    assert counts.inserted > 0 and counts.deleted > 0


def test_partitioning_jobs_keep_rows_and_place_them(spark):
    folder = odd_dir()
    n = read_table(spark, folder, "login_events").count()
    rb = logins.rebalance_logins(spark, folder)
    sizes = rb.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert rb.rdd.getNumPartitions() == 4 and sum(r["count"] for r in sizes) == n
    assert max(r["count"] for r in sizes) - min(r["count"] for r in sizes) <= 0.01 * n + 1
    par = logins.parity_partition_logins(spark, folder)
    placed = par.select("bucket", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(r.bucket == r.p for r in placed)
    rp = orders.range_partition_orders(spark, folder)
    spans = sorted((r.part, r.lo, r.hi) for r in rp.groupBy("part").agg(F.min("ts_s").alias("lo"),
                                                                       F.max("ts_s").alias("hi")).collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    assert rp.count() == read_table(spark, folder, "order_events").count()


def test_split_scans_equal_plain_window_functions(spark):
    df = read_table(spark, odd_dir(), "sensor_readings")
    bucket = F.col("ts_ms") - F.pmod("ts_ms", F.lit(7_000))
    w = Window.partitionBy("sensor_id").orderBy("ts_ms", "temperature")
    pos = sequences.position_in_group(df, ["sensor_id"], ["ts_ms", "temperature"], bucket)
    plain = df.withColumn("seq", F.row_number().over(w))
    assert Counter(pos.collect()) == Counter(plain.collect())
    prev = sequences.previous_in_group(df, ["sensor_id"], ["ts_ms", "temperature"], bucket, ["temperature"])
    plain = df.withColumn("prev_temperature", F.lag("temperature").over(w))
    assert Counter(prev.collect()) == Counter(plain.collect())


def test_whole_table_running_max_and_position_equal_single_task_versions(spark):
    df = read_table(spark, odd_dir(), "sensor_readings").withColumn("arrival", F.monotonically_increasing_id())
    df = df.cache()
    got = sequences.running_max(df, [], ["arrival"], F.floor(F.col("arrival") / 100), F.col("ts_ms"), "m", exclusive=True)
    plain = df.withColumn("m", F.max("ts_ms").over(Window.orderBy("arrival").rowsBetween(
        Window.unboundedPreceding, -1)))
    assert Counter(got.collect()) == Counter(plain.select(*got.columns).collect())
    order = [F.asc("sensor_id"), F.desc("temperature"), F.asc("ts_ms"), F.asc("arrival")]
    gp = sequences.position_in_group(df, [], order, F.struct("sensor_id", -F.floor("temperature")), "pos")
    plain = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert Counter(gp.collect()) == Counter(plain.select(*gp.columns).collect())


def test_marker_watermark_flags_rows_in_arrival_order(spark):
    rows = [r.asDict() for r in sensors.marker_late_flags(spark, odd_dir()).collect()]
    rows.sort(key=lambda r: r["arrival"])
    best = None
    for r in rows:
        assert r["watermark_ms"] == best
        assert r["is_late"] == (best is not None and r["ts_ms"] <= best)
        if r["sensor_id"] == "sensor_1":
            best = r["ts_ms"] - 60_000 if best is None else max(best, r["ts_ms"] - 60_000)
    assert any(r["is_late"] for r in rows)


def test_sliding_counts_equal_expanded_windows(spark):
    df = read_table(spark, odd_dir(), "ad_clicks").select("province", "ts_s")
    got = windows.sliding_counts(df, "ts_s", ["province"], 60, 5)
    exp = (df.groupBy("province", F.window(F.timestamp_seconds("ts_s"), "60 seconds", "5 seconds"))
           .count().select("province", F.unix_seconds(F.col("window.end")).alias("window_end"),
                           F.col("count").alias("n")))
    assert Counter(got.collect()) == Counter(exp.collect())


def test_observed_metrics_come_from_the_same_pass(spark):
    folder = odd_dir()
    df, obs = orders.observe_order_counts_with_metrics(spark, folder)
    n = df.count()
    m = obs.get
    want = duck_rows(folder, "SELECT count(*), count(*) FILTER (WHERE event_type = 'pay') FROM order_events")[0]
    assert (m["rows"], m["pays"]) == want and n == want[0]


def test_table_lifecycle_steps(spark):
    steps = {r.step: r for r in relational.table_lifecycle(spark, odd_dir()).collect()}
    assert steps["create_if_absent"].present and steps["list"].present
    assert steps["create_if_absent"].rows == read_table(spark, odd_dir(), "city_population").count()
    assert not steps["drop_if_present"].present


def test_login_bursts_are_only_failures_and_ordered(spark):
    rows = logins.login_fail_bursts(spark, odd_dir()).collect()
    assert rows and all(r.fails >= 2 and r.first_fail_ts <= r.last_fail_ts for r in rows)
    per_user = defaultdict(list)
    for r in rows:
        per_user[r.user_id].append((r.first_fail_ts, r.last_fail_ts))
    for spans in per_user.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("lo,hi,parts", [(0, 10, 3), (100, 5100, 7), (5, 6, 4), (7, 7, 2), (-20, 13, 5)])
def test_range_predicates_cover_each_key_exactly_once(lo, hi, parts):
    from tidemark.sources.jdbc import range_predicates
    preds = range_predicates("k", lo, hi, parts)
    bounds = [tuple(int(x) for x in re.findall(r"-?\d+", p)) for p in preds if p != "1 = 0"]
    for k in range(lo - 3, hi + 3):
        hits = sum(a <= k < b for a, b in bounds)
        assert hits == (1 if lo <= k < hi else 0), (k, preds)
    assert len(preds) <= max(1, parts)


@pytest.mark.parametrize("size", [1, 70, 1 << 40])
def test_whole_table_running_sum_and_carried_value_equal_single_task_versions(spark, size):
    df = read_table(spark, sf_dir("0.01"), "sensor_readings").withColumn(
        "arrival", F.monotonically_increasing_id()).withColumn(
        "t", F.when(F.col("sensor_id") == "sensor_100000", None).otherwise(F.col("ts_ms")))
    df = df.where("sensor_id < 'sensor_15'").cache()
    w, bucket = Window.orderBy("arrival"), F.floor(F.col("arrival") / size)
    got = sequences.running_sum(df, [], ["arrival"], bucket, "ts_ms", "s")
    plain = df.withColumn("s", F.sum("ts_ms").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert Counter(got.collect()) == Counter(plain.select(*got.columns).collect())
    got = sequences.carried_value(df, ["arrival"], bucket, "t", "carried")
    plain = df.withColumn("carried", F.last("t", ignorenulls=True).over(w))
    assert Counter(got.collect()) == Counter(plain.select(*got.columns).collect())
    df.unpersist()


def _py_bursts(events, min_fails=2, wait=2):
    """Plain replay: per user, events in (time, type, address) order."""
    by_user = defaultdict(list)
    for uid, ip, kind, ts in events:
        by_user[uid].append((ts, kind, "" if ip is None else "~" + ip))
    out = []
    for uid, evs in by_user.items():
        buf, timers = [], []
        for ts, kind, _ in sorted(evs) + [(math.inf, None, "")]:
            while timers and timers[0] <= ts:
                timers.pop(0)
                if len(buf) >= min_fails:
                    out.append((uid, buf[0], buf[-1], len(buf)))
                buf = []
            if kind == "fail":
                if buf and ts + wait not in timers:
                    timers.append(ts + wait)
                buf.append(ts)
            elif kind is not None:
                buf = []
    return Counter(out)


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_login_bursts_equal_plain_replay(spark, batch):
    from tidemark.operators import logins as ops
    df = read_table(spark, sf_dir("0.01"), "login_events")
    events = [(r.user_id, r.ip, r.event_type, r.ts_s) for r in df.select("user_id", "ip", "event_type", "ts_s").collect()]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = Counter((r.user_id, int(r.first_fail_ts.timestamp()), int(r.last_fail_ts.timestamp()), r.fails)
                      for r in ops.login_fail_bursts(df).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = _py_bursts(events)
    assert sum(want.values()) > 0
    assert got == want


def test_login_bursts_split_a_hot_user_and_equal_plain_replay(spark):
    import random as _random
    from tidemark.operators import logins as ops
    rnd = _random.Random(11)
    t0, events = 1_772_409_600, []
    for uid, n in ((1, 3000), (2, 40), (3, 5)):
        t = t0
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 1, 2, 3, 7])
            kind = "fail" if rnd.random() < 0.7 else "success"
            events.append((uid, rnd.choice(["a", "b", None]), kind, t))
    df = spark.createDataFrame(events, "user_id bigint, ip string, event_type string, ts_s bigint")
    segs = ops.burst_segments(df).where("user_id = 1").agg(F.countDistinct("_seg")).first()[0]
    assert segs > 50
    got = Counter((r.user_id, int(r.first_fail_ts.timestamp()), int(r.last_fail_ts.timestamp()), r.fails)
                  for r in ops.login_fail_bursts(df).collect())
    want = _py_bursts(events)
    assert sum(want.values()) > 50
    assert got == want
