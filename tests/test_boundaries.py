"""Hand-written rows for every strict or inclusive limit, tie rule and reset."""

from __future__ import annotations

import datetime as dt
import time
from tidemark.operators import ads, keyed, logins, orders, sensors

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def _ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)


def test_three_quick_failures_give_two_overlapping_warnings(spark):
    rows = [(1, "ip", "fail", T0), (1, "ip", "fail", T0 + 1), (1, "ip", "fail", T0 + 2)]
    df = spark.createDataFrame(rows, "user_id bigint, ip string, event_type string, ts_s bigint")
    got = sorted((r.first_fail_ts, r.last_fail_ts) for r in logins.login_fail_pairs(df).collect())
    assert got == [(_ts(T0), _ts(T0 + 1)), (_ts(T0 + 1), _ts(T0 + 2))]


def test_failures_exactly_two_seconds_apart_or_split_by_success_do_not_warn(spark):
    rows = [(1, "a", "fail", T0), (1, "a", "fail", T0 + 2),
            (2, "a", "fail", T0 + 10), (2, None, "success", T0 + 10), (2, "a", "fail", T0 + 11),
            (3, "a", "fail", T0 + 5), (3, "a", "fail", T0 + 5)]
    df = spark.createDataFrame(rows[::-1], "user_id bigint, ip string, event_type string, ts_s bigint")
    got = [r.user_id for r in logins.login_fail_pairs(df).collect()]
    # user 2: the success sorts between the failures of the same second ('fail' < 'success'),
    # so its first failure pairs with nothing; the later one follows the success.
    assert sorted(got) == [3]


def test_burst_state_machine_reports_on_timer_and_clears_on_success(spark):
    rows = [(1, "a", "fail", 0), (1, "a", "fail", 1), (1, "a", "fail", 10), (1, "a", "success", 11),
            (1, "a", "fail", 20), (1, "a", "fail", 100), (1, "a", "fail", 101)]
    df = spark.createDataFrame(rows, "user_id bigint, ip string, event_type string, ts_s bigint")
    got = sorted((r.fails, r.first_fail_ts, r.last_fail_ts) for r in logins.login_fail_bursts(df).collect())
    assert got == [(2, _ts(0), _ts(1)), (3, _ts(20), _ts(101))]


def test_order_timeout_limits(spark):
    rows = [(1, "create", None, T0), (1, "pay", "a", T0 + 899),
            (2, "create", "", T0), (2, "pay", "b", T0 + 900),
            (3, "create", None, T0), (3, "pay", "c", T0),
            (4, "pay", "d", T0),
            (5, "pay", "e", T0 - 1), (5, "create", None, T0),
            (6, "create", None, T0), (6, "create", None, T0 + 100), (6, "pay", "f", T0 + 950)]
    df = spark.createDataFrame(rows, "order_id bigint, event_type string, tx_id string, ts_s bigint")
    got = {r.order_id: r.result_msg for r in orders.order_timeouts(df).collect()}
    assert got == {1: "payed successfully", 2: "timeout", 3: "payed successfully", 5: "timeout", 6: "timeout"}
    deadline = {r.order_id: r.result_msg for r in orders.order_deadline_status(df).collect()}
    assert 5 not in deadline and 4 not in deadline and deadline[3] == "order payed successfully"


def test_click_cap_warns_once_and_resets_at_midnight(spark):
    schema = "user_id bigint, ad_id bigint, province string, city string, ts_s bigint"
    midnight = T0 + 86400
    rows = [(7, 1, "p", None, midnight - 100 + i) for i in range(150)] + [(7, 1, "q", "c", midnight - 1)]
    got = ads.cap_ad_clicks(spark.createDataFrame(rows, schema), split_seconds=10).collect()
    p = sorted((r.ts_s, r.seq, r.outcome) for r in got if r.province == "p")
    assert [x[1] for x in p if x[0] < midnight] == list(range(1, 101))
    assert [x[1] for x in p if x[0] >= midnight] == list(range(1, 51))
    assert all(r.outcome == "pass" for r in got)
    many = [(8, 1, "p", None, T0 + i // 3) for i in range(103)]
    out = ads.cap_ad_clicks(spark.createDataFrame(many, schema), split_seconds=5).collect()
    outcomes = sorted((r.seq, r.outcome, r.msg) for r in out)
    assert [o[0] for o in outcomes] == list(range(1, 104))
    assert outcomes[99][1] == "pass" and outcomes[100][1:] == ("warn", ads.CAP_WARNING)
    assert [o[1] for o in outcomes[101:]] == ["drop", "drop"]


def test_temperature_limits(spark):
    rows = [("s", 1000, 35.0), ("s", 2000, 38.0), ("s", 3000, 41.5), ("s", 4000, 32.0), ("s", 5000, 100.0),
            ("s", 6000, 100.5), ("s", 7000, 31.9)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, temperature double")
    jumps = sorted(r.ts_ms for r in sensors.jump_alerts(df).collect())
    assert jumps == [1000, 3000, 4000, 5000, 7000]
    routes = {r.ts_ms: (r.route, r.message) for r in sensors.freezing_alerts(df).collect()}
    assert routes[4000] == ("main", None) and routes[7000] == ("alert", "freezing output31.9")
    smoke = spark.createDataFrame([(5500, "LOW"), (5500, "HIGH"), (6500, "LOW")], "ts_ms bigint, level string")
    fire = [(r.ts_ms, r.message) for r in sensors.fire_alerts(df, smoke).collect()]
    assert fire == [(6000, "risk of fire!")]
    before_any = spark.createDataFrame([(9000, "HIGH")], "ts_ms bigint, level string")
    assert sensors.fire_alerts(df, before_any).count() == 0


def test_rising_alert_needs_a_full_second_without_a_fall(spark):
    rows = [("a", 0, 1.0), ("a", 999, 0.5), ("b", 0, 1.0), ("b", 500, 1.0), ("b", 1000, 0.5),
            ("c", 0, -1.0), ("c", 10, 2.0)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, temperature double")
    got = sorted((r.sensor_id, r.start_ts_ms) for r in sensors.rising_alerts(df).collect())
    assert got == [("b", 0), ("c", 10)]


def test_criteria_groups(spark):
    t = spark.createDataFrame([("AV", "Ka1", 50000), ("AV", "Zo", None), ("BR", "Ka2", None), ("CC", "Q", 5)],
                              "state string, city string, population bigint")
    from tidemark.plans.population import POP_CRITERIA
    got = sorted(r.city for r in t.where(keyed.criteria(POP_CRITERIA)).collect())
    assert got == ["Ka1", "Ka2"]
    assert t.where(keyed.criteria([])).count() == 4
    try:
        keyed.criteria([[("state", "eq")]])
    except ValueError:
        pass
    else:
        raise AssertionError("a missing operand must be an error")


def test_apply_changes_in_change_order(spark):
    table = spark.createDataFrame([("A", "a", 1), ("A", "b", 2), ("A", "c", 3)],
                                  "state string, city string, population bigint")
    at = dt.datetime(2026, 3, 2)
    ch = [(1, "delete", "A", "a", None, at), (2, "insert", "A", "a", 10, at), (3, "update", "A", "a", 11, at),
          (4, "update", "A", "b", None, at), (5, "insert", "A", "b", 99, at),
          (6, "update", "A", "d", 5, at), (7, "insert", "A", "d", 6, at), (8, "upsert", "A", "c", None, at),
          (9, "delete", "A", "e", None, at)]
    changes = spark.createDataFrame(ch, "change_id bigint, op string, state string, city string, "
                                        "population bigint, changed_at timestamp")
    got = {(r.city, r.population) for r in keyed.apply_changes(table, changes).collect()}
    assert got == {("a", 11), ("b", 2), ("c", None), ("d", 6)}


def test_delimited_lines_to_named_string_columns(spark, tmp_path):
    from tidemark.sources.text import read_delimited
    src = tmp_path / "people"
    src.mkdir()
    (src / "part-0.txt").write_text("ann,31\nbob\n,\ncid,40,extra\n")
    got = [tuple(r) for r in read_delimited(spark, str(src), "name age").collect()]
    assert sorted(got, key=str) == sorted([("ann", "31"), ("bob", None), (None, None), ("cid", "40")], key=str)
    assert [f.dataType.simpleString() for f in read_delimited(spark, str(src), ["a", "b"]).schema] == ["string"] * 2


def test_line_stream_delivers_every_line_of_arriving_files(spark, tmp_path):
    from tidemark.sources.text import read_line_stream
    from tidemark.streaming.files import run_available
    src, out, ckpt = tmp_path / "in", tmp_path / "out", tmp_path / "ckpt"
    src.mkdir()
    (src / "a.txt").write_text("x y\nz\n")
    run_available(read_line_stream(spark, str(src), max_files=1), str(ckpt), fmt="parquet", path=str(out))
    (src / "b.txt").write_text("\nw\n")
    run_available(read_line_stream(spark, str(src), max_files=1), str(ckpt), fmt="parquet", path=str(out))
    got = sorted(r.value for r in spark.read.parquet(str(out)).collect())
    assert got == sorted(["x y", "z", "", "w"])


def test_first_line_comes_from_the_first_sorted_part_file(spark, tmp_path):
    from tidemark.sources.text import first_line
    out = str(tmp_path / "side")
    rows = [(f"{i:04d},x",) for i in range(200, 0, -1)]
    df = spark.createDataFrame(rows, "value string")
    df.repartitionByRange(5, "value").sortWithinPartitions("value").write.text(out)
    assert len([p for p in (tmp_path / "side").iterdir() if p.name.startswith("part-")]) > 1
    assert [r.side for r in first_line(spark, out).collect()] == ["0001,x"]
