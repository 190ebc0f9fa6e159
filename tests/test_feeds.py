"""Streams with watermarks of their own: firings, held readings and late deliveries, across restarts.

All feeds are made up for the test.
"""

from __future__ import annotations

import json
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators import audit, cleaning, orders, sensors
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import feeds


def folders(n):
    return [tempfile.mkdtemp(prefix="tidemark-feeds-") for _ in range(n)]


def arrive(spark, rows, table, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def audit_feed(n):
    rng = random.Random(11)
    start, rows = datetime(2026, 3, 2), []
    for i in range(n):
        at = start + timedelta(seconds=i // 3 - rng.choice([0, 0, 0, 1, 4, 9, 15, 40]))
        body = {"dt": at.strftime("%Y-%m-%d %H:%M:%S"), "type": rng.choice("ab"), "area": rng.choice(["x", None])}
        rows.append((i, start, "{broken" if i % 37 == 5 else json.dumps(body)))
    return rows


def plain_firings(rows, size=10, delay=1, lateness=10):
    """Every firing, by going through the messages one by one."""
    newest, windows, fired, late = None, {}, [], 0
    second = timedelta(seconds=1)
    for _, _, payload in rows:
        if payload.startswith("{broken"):
            continue
        body = json.loads(payload)
        ts = datetime.strptime(body["dt"], "%Y-%m-%d %H:%M:%S")
        end = ts - timedelta(seconds=ts.second % size) + size * second
        watermark = None if newest is None else newest - delay * second
        if watermark and watermark >= end + lateness * second:
            late += 1
            continue
        w = windows.setdefault((end, body["type"], body["area"]), {"ts": [], "n": 0, "waiting": False})
        w["ts"].append(ts)
        if watermark and watermark >= end:
            w["n"] += 1
            fired.append((end, body["type"], body["area"], len(w["ts"]), max(w["ts"]), min(w["ts"]), w["n"]))
        else:
            w["waiting"] = True
        newest = max(newest or ts, ts)
        fired += fire(windows, newest - delay * second)
    return fired + fire(windows, datetime.max), late


def fire(windows, watermark):
    out = []
    for key, w in windows.items():
        if w["waiting"] and watermark >= key[0]:
            w["waiting"], w["n"] = False, w["n"] + 1
            out.append((*key, len(w["ts"]), max(w["ts"]), min(w["ts"]), w["n"]))
    return out


def test_audit_windows_fire_again_for_every_late_row(spark):
    rows = audit_feed(900)
    src, out, ckpt = folders(3)
    for a, b in ((0, 1), (1, 250), (250, 260), (260, 900)):
        arrive(spark, rows[a:b], "audit_messages", src)
        feeds.run_audit_report(spark, src, ckpt, out, glob="*.parquet")
        feeds.run_audit_report(spark, src, ckpt, out, glob="*.parquet")
    want, late = plain_firings(rows)
    got = spark.read.parquet(f"{out}/firings").select(*audit.GROUP, "n", "max_ts", "min_ts", "firing").collect()
    utc = lambda r: tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r)
    assert Counter(map(utc, got)) == Counter(want)
    assert max(w[-1] for w in want) > 2
    assert spark.read.parquet(f"{out}/too_late").count() == late > 0
    assert spark.read.parquet(f"{out}/rejects").count() == sum(r[2] == "{broken" for r in rows)
    records = cleaning.clean_audit_messages(spark.createDataFrame(rows, SCHEMAS["audit_messages"]))[0]
    batch = audit.late_window_updates(records)
    assert Counter(feeds.audit_report_result(spark, out).select(*batch.columns).collect()) == Counter(batch.collect())


def test_readings_wait_for_the_smoke_stream(spark):
    rng = random.Random(12)
    levels = [(t, rng.choice(["LOW", "HIGH"])) for t in range(100, 9000, 300)] + [(1000, "HIGH"), (1000, "LOW")]
    readings = [(f"sensor_{rng.randrange(4)}", rng.randrange(10_000), rng.choice([99.0, 100.0, 100.1, 120.0])) for _ in range(400)]
    readings += [("sensor_1", 1000, 101.0)] * 2
    src, out, ckpt = folders(3)
    schema = SCHEMAS["smoke_levels"]
    arrive(spark, readings[:200], "sensor_readings", f"{src}/sensor_readings")
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{src}/smoke_levels")
    feeds.run_fire_alerts(spark, src, ckpt, out, glob="*.parquet")
    assert feeds.fire_alerts_result(spark, out).count() == 0
    levels.sort()
    for a, b, c, d in ((0, 10, 200, 200), (10, 11, 200, 390), (11, 40, 390, 402)):
        arrive(spark, levels[a:b], "smoke_levels", f"{src}/smoke_levels")
        arrive(spark, readings[c:d], "sensor_readings", f"{src}/sensor_readings")
        feeds.run_fire_alerts(spark, src, ckpt, out, glob="*.parquet")
    want = sensors.fire_alerts(spark.createDataFrame(readings, SCHEMAS["sensor_readings"]), spark.createDataFrame(levels, schema))
    got = feeds.fire_alerts_result(spark, out)
    assert Counter(got.collect()) == Counter(want.collect()) and want.count() > 20
    plain = 0
    for _, t, degrees in readings:
        before = [(at, level == "HIGH") for at, level in levels if at <= t]
        plain += degrees > 100 and bool(before) and max(before)[1]
    assert want.count() == plain


def order_rows():
    rng = random.Random(13)
    rows = []
    for delivery in range(12):
        for _ in range(60):
            at = delivery * 2000 + rng.randrange(2000) - rng.choice([0, 0, 0, 1, 3, 900, 5000])
            rows.append((len(rows), delivery * 2, rng.randrange(150), rng.choice(["create", " create", "pay", "pay ", "other"]), None, at))
    return rows


def test_late_deliveries_change_no_verdict(spark):
    rows = order_rows()
    newest, counting = {}, []
    for r in rows:
        newest[r[1]] = max(newest.get(r[1], r[5]), r[5])
    for r in rows:
        before = [t for d, t in newest.items() if d < r[1]]
        if not before or r[5] > max(before) - 2:
            counting.append(r)
    want = {}
    for order in {r[2] for r in counting if r[3].strip() == "create"}:
        c = min(r[5] for r in counting if r[2] == order and r[3].strip() == "create")
        paid = any(r[2] == order and r[3].strip() == "pay" and 0 <= r[5] - c < 900 for r in counting)
        want[order] = "payed successfully" if paid else "timeout"
    assert len(set(want.values())) == 2 and len(counting) < len(rows)
    for max_files in (None, 1):
        src, out, ckpt = folders(3)
        for a, b in ((0, 60), (60, 330), (330, 500), (500, len(rows))):  # two cuts lie inside a delivery
            arrive(spark, rows[a:b], "order_feed", src)
            feeds.run_late_order_timeouts(spark, src, ckpt, out, max_files=max_files, glob="*.parquet")
        got = feeds.late_order_timeouts_result(spark, out).collect()
        late = spark.read.parquet(f"{out}/too_late")
        if max_files is None:
            assert late.count() == len(rows) - len(counting)
        assert len(got) == len({r.order_id for r in got}) and {r.order_id: r.result_msg for r in got} == want
    feed = orders.trimmed_events(spark.createDataFrame(rows, SCHEMAS["order_feed"]))
    judged = orders.judge_deliveries(feed, orders.newest_per_delivery(feed))
    assert judged.where(F.col("too_late")).count() == len(rows) - len(counting)
