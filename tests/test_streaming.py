"""Streams over arriving files end with the batch result, also across restarts."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators import orders
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import jobs
from tidemark.streaming.files import run_available


def _dirs(n):
    return [tempfile.mkdtemp(prefix="tidemark-stream-") for _ in range(n)]


def test_relay_delivers_every_line_once_across_restarts(spark):
    docs = [(i, f"line {i}\n\nend", "en", "s", 1) for i in range(12)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    src, ckpt, out = _dirs(3)
    for part in (docs[:5], docs[5:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(src)
        jobs.run_relay(spark, src, ckpt, out, max_files=1, glob="*.parquet")
        jobs.run_relay(spark, src, ckpt, out, max_files=1, glob="*.parquet")
    got = Counter(r.value for r in jobs.relay_result(spark, out).collect())
    want = Counter(f"test={x}test" for i in range(12) for x in (f"line {i}", "", "end"))
    assert got == want


def test_order_timeout_state_equals_batch(spark):
    rnd = random.Random(3)
    rows = []
    for oid in range(40):
        c = 1_772_409_600 + rnd.randint(0, 1000)
        rows.append((oid, "create", None, c))
        if oid % 4:
            rows.append((oid, "pay", f"t{oid}", c + rnd.choice([0, 5, 899, 900, 1500, -3])))
    rows.append((99, "pay", "t99", 1_772_409_600))
    # the one-hour watermark delay covers all disorder here: events span well under an hour
    rnd.shuffle(rows)
    schema = SCHEMAS["order_events"]
    src, ckpt, out = _dirs(3)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    result = jobs.order_timeouts_stream(stream)
    spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
    run_available(result, ckpt, fmt="parquet", path=out)
    far = 4_102_444_800  # 2100-01-01 UTC, past every deadline
    for k in (1, 2):
        spark.createDataFrame([(-k, "create", None, far)], schema).write.mode("append").parquet(src)
        run_available(result, ckpt, fmt="parquet", path=out)
    got = {r.order_id: r.result_msg for r in spark.read.parquet(out).where(F.col("order_id") >= 0).collect()}
    want = {r.order_id: r.result_msg for r in orders.order_timeouts(spark.createDataFrame(rows, schema)).collect()}
    assert got == want


def test_login_pair_state_spans_arrivals_and_expires(spark):
    from tidemark.operators import logins
    t0 = 1_772_409_600
    arrivals = [
        [(1, "a", "fail", t0), (2, "b", "fail", t0 + 1), (3, None, "fail", t0 + 2), (3, "c", "fail", t0 + 2)],
        [(1, "a", "fail", t0 + 1), (2, "b", "success", t0 + 2), (2, "b", "fail", t0 + 3)],
        [(1, "a", "fail", t0 + 50), (1, "a", "fail", t0 + 51), (1, "a", "fail", t0 + 52),
         (2, "b", "fail", t0 + 60)],
        [(9, "z", "success", t0 + 1000)],  # a pair is reported once the newest event is past the delay
    ]
    schema = SCHEMAS["login_events"]
    src, ckpt, out = _dirs(3)
    for rows in arrivals:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        run_available(jobs.login_fail_pairs_stream(stream), ckpt, fmt="parquet", path=out)
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    every = spark.createDataFrame([r for rows in arrivals for r in rows], schema)
    want = Counter(tuple(r) for r in logins.login_fail_pairs(every).collect())
    # user 1 pairs across the first two arrivals and twice later; user 3 pairs within one second
    assert sum(want.values()) == 4
    assert got == want


def test_click_counts_of_a_replayed_batch_leave_out_its_own_earlier_attempt(spark, tmp_path):
    import datetime as dt
    from tidemark.streaming.jobs import _counts_before
    counts = str(tmp_path / "_counts")
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    schema = "user_id long, province string, day date, n long"
    for batch_id, rows in ((0, [(1, "p", d1, 3), (2, "p", d1, 1)]),
                           (1, [(1, "p", d1, 4), (1, "p", d2, 9)])):
        spark.createDataFrame(rows, schema).write.partitionBy("day").parquet(f"{counts}/batch_id={batch_id}")
    assert _counts_before(spark, str(tmp_path / "absent"), 0, [d1]) is None
    got = {(r.user_id, r.day): r._prior for r in _counts_before(spark, counts, 1, [d1, d2]).collect()}
    assert got == {(1, d1): 3, (2, d1): 1}
    got = {(r.user_id, r.day): r._prior for r in _counts_before(spark, counts, 2, [d1]).collect()}
    assert got == {(1, d1): 7, (2, d1): 1}


T0 = 1_772_409_600


def _disordered(rows, at, delay, parts, rnd):
    """Rows in ``parts`` arrivals, each up to ``delay`` s late; some are delivered again in that time."""
    arriving = [(row[at] + rnd.randint(0, delay), row) for row in rows]
    arriving += [(row[at] + rnd.randint(0, delay), row) for row in rows if rnd.random() < 0.2]
    arriving.sort(key=lambda x: x[0])
    cuts = [0, *sorted(rnd.sample(range(1, len(arriving)), parts - 1)), len(arriving)]
    return [[row for _, row in arriving[a:b]] for a, b in zip(cuts, cuts[1:])]


def test_order_verdicts_do_not_depend_on_arrival(spark):
    rnd = random.Random(11)
    rows = []
    for oid in range(60):
        c = T0 + rnd.randint(0, 6000)
        rows.append((oid, "create", None, c))
        if oid % 3:
            rows.append((oid, "pay", f"t{oid}", c + rnd.choice([-5, 0, 1, 2, 899, 900, 1500])))
        if oid % 5 == 0:
            rows.append((oid, "create", None, c + rnd.choice([2, 600, 3000])))
    rows.append((99, "pay", "t99", T0 + 5))
    schema = SCHEMAS["order_events"]
    src, ckpt, out = _dirs(3)
    arrivals = _disordered(rows, 3, 600, 4, rnd)
    for part in [*arrivals, [(-1, "create", None, T0 + 50_000)]]:
        spark.createDataFrame(part, schema).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        run_available(jobs.order_timeouts_stream(stream, "10 minutes"), ckpt, fmt="parquet", path=out)
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    every = spark.createDataFrame([r for part in arrivals for r in part], schema)
    assert got == Counter(tuple(r) for r in orders.order_timeouts(every).collect())


def test_login_pairs_do_not_depend_on_arrival(spark):
    from tidemark.operators import logins
    rnd = random.Random(12)
    rows = [(rnd.randint(1, 4), rnd.choice(["a", None]), rnd.choice(["fail", "fail", "success"]),
             T0 + rnd.randint(0, 400)) for _ in range(400)]
    schema = SCHEMAS["login_events"]
    src, ckpt, out = _dirs(3)
    arrivals = _disordered(rows, 3, 50, 4, rnd)
    for part in [*arrivals, [(9, None, "success", T0 + 5000)]]:
        spark.createDataFrame(part, schema).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        run_available(jobs.login_fail_pairs_stream(stream), ckpt, fmt="parquet", path=out)
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    every = spark.createDataFrame([r for part in arrivals for r in part], schema)
    want = Counter(tuple(r) for r in logins.login_fail_pairs(every).collect())
    assert sum(want.values()) > 20 and got == want


def test_click_cap_does_not_depend_on_arrival_and_keeps_late_clicks_apart(spark):
    from tidemark.operators import ads
    rnd = random.Random(13)
    rows = [(rnd.randint(1, 3), rnd.randint(1, 2), rnd.choice(["p", None]), rnd.choice(["c", None]),
             T0 + rnd.randint(0, 600)) for _ in range(300)]
    schema = SCHEMAS["ad_clicks"]
    src, ckpt, out = _dirs(3)
    arrivals = _disordered(rows, 4, 50, 3, rnd)
    late = (1, 1, "p", "c", T0 - 5000)
    for part in [*arrivals, [late]]:
        spark.createDataFrame(part, schema).write.mode("append").parquet(src)
        jobs.run_click_cap(spark, src, ckpt, out, glob="*.parquet", limit=20)
    want = ads.cap_ad_clicks(spark.createDataFrame([r for part in arrivals for r in part], schema), limit=20)
    got = jobs.click_cap_result(spark, out).select(*want.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert [tuple(r) for r in spark.read.parquet(f"{out}/late").drop("batch_id").collect()] == [late]


def test_a_table_of_part_files_is_streamed_whole(spark, tmp_path):
    from tidemark.plans import udfs
    rows = [(i, 1, f"p{i % 3}", None, T0 + i) for i in range(30)]
    spark.createDataFrame(rows, SCHEMAS["ad_clicks"]).repartition(3).write.parquet(f"{tmp_path}/ad_clicks.parquet")
    got = {r.province: r.n for r in udfs.for_each_batch(spark, str(tmp_path)).collect()}
    assert got == {"p0": 10, "p1": 10, "p2": 10}


def test_latest_counts_are_found_without_sorting(spark):
    from tidemark.streaming.files import latest_per_key
    rows = [(k, b, 10 * b + k) for k in range(5) for b in range(k + 1)]
    latest = latest_per_key(spark.createDataFrame(rows, "k long, batch_id long, n long"), ["k"])
    assert {r.k: r.n for r in latest.collect()} == {k: 11 * k for k in range(5)}
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()
