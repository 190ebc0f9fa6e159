"""Jobs over the order life cycle (``order_events``) and provider ``receipts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import orders as ops
from tidemark.operators import payments as pay
from tidemark.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def _pays_receipts(spark: SparkSession, folder: str):
    return pay.pays(_orders(spark, folder)), pay.receipts_by_tx(read_table(spark, folder, "receipts"))


def order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every created order: paid within 15 minutes of its first create, or timed out."""
    return ops.order_timeouts(_orders(spark, folder))


def order_timeouts_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Main output: paid orders; side output: timed-out orders."""
    r = order_timeouts(spark, folder)
    return {"paid": r.where(F.col("result_msg") == "payed successfully"),
            "timed_out": r.where(F.col("result_msg") == "timeout")}


_CREATES_PAYS = """
c AS (SELECT order_id, min(ts_s) AS c FROM order_events WHERE event_type = 'create' GROUP BY 1),
s AS (SELECT c.order_id, c.c, min(p.ts_s) AS first_pay,
             count(*) FILTER (WHERE p.ts_s >= c.c AND p.ts_s - c.c < 900) > 0 AS paid
      FROM c LEFT JOIN order_events p ON p.order_id = c.order_id AND p.event_type = 'pay'
      GROUP BY 1, 2)
"""

ORDER_TIMEOUTS_SQL = f"""
WITH {_CREATES_PAYS}
SELECT order_id, CASE WHEN paid THEN 'payed successfully' ELSE 'timeout' END AS result_msg FROM s
"""


def order_deadline_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per created order, paid before or timed out at a deadline 15 minutes after creation."""
    return ops.order_deadline_status(_orders(spark, folder))


ORDER_DEADLINE_STATUS_SQL = f"""
WITH {_CREATES_PAYS}
SELECT order_id, make_timestamp((c + 900) * 1000000) AS deadline,
       CASE WHEN paid THEN 'order payed successfully' ELSE 'order timeout' END AS result_msg
FROM s WHERE first_pay IS NULL OR first_pay >= c
"""


def daily_order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of creation: orders, paid within 15 minutes, timed out, paid rate."""
    return ops.daily_payment_summary(_orders(spark, folder))


DAILY_ORDER_PAYMENT_SUMMARY_SQL = f"""
WITH {_CREATES_PAYS}
SELECT make_timestamp(c * 1000000)::DATE AS day, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE NOT paid) AS timed_out,
       (count(*) FILTER (WHERE paid))::DOUBLE / count(*) AS paid_rate
FROM s GROUP BY 1
"""


def assign_order_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Time-ordered 64-bit ids for order events (datacenter 1, worker 1)."""
    order = [F.asc_nulls_first("order_id"), F.asc_nulls_first("event_type"), F.asc_nulls_first("tx_id")]
    return ops.assign_time_ids(_orders(spark, folder), F.col("ts_s") * 1000, order)


ASSIGN_ORDER_EVENT_IDS_SQL = """
SELECT order_id, event_type, tx_id, ts_s,
       ((ts_s * 1000 - 1420041600000) << 22) + (1 << 17) + (1 << 12)
       + row_number() OVER (PARTITION BY ts_s ORDER BY order_id, event_type, tx_id NULLS FIRST) - 1 AS event_uid
FROM order_events
"""


def sort_orders_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Order events newest first with an explicit global position."""
    return ops.sort_orders_newest_first(_orders(spark, folder))


SORT_ORDERS_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY ts_s DESC, order_id, event_type, tx_id NULLS FIRST) AS pos, *
FROM order_events
"""


def first_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The first three order events in time order."""
    order = [F.asc("ts_s"), F.asc_nulls_first("order_id"), F.asc_nulls_first("event_type"),
             F.asc_nulls_first("tx_id")]
    return ops.first_rows(_orders(spark, folder), order, 3, ops.ORDER_COLS)


FIRST_ORDER_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY ts_s, order_id, event_type, tx_id NULLS FIRST) AS pos, *
FROM order_events ORDER BY pos LIMIT 3
"""


def order_event_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its event types joined in time order."""
    return ops.event_trail(_orders(spark, folder))


ORDER_EVENT_TRAIL_SQL = """
SELECT order_id, string_agg(event_type, ',' ORDER BY ts_s, event_type) AS trail, count(*) AS n
FROM order_events GROUP BY 1
"""


def observe_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order events unchanged, with row and pay counts observed on the same pass.

    The metrics are read from ``observe_order_counts_metrics`` after the
    returned DataFrame has been consumed by an action.
    """
    df, _ = observe_order_counts_with_metrics(spark, folder)
    return df


def observe_order_counts_with_metrics(spark: SparkSession, folder: str):
    obs = Observation("order_counts")
    df = _orders(spark, folder).observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_type") == "pay", 1)).alias("pays"))
    return df, obs


OBSERVE_ORDER_COUNTS_SQL = "SELECT * FROM order_events"


def range_partition_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order events range-partitioned by time into four ordered parts."""
    return (_orders(spark, folder).repartitionByRange(4, "ts_s")
            .withColumn("part", F.spark_partition_id()))


def tx_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pays joined to receipts of the same transaction within five seconds."""
    return pay.interval_join(*_pays_receipts(spark, folder))


_PR = """
p AS (SELECT order_id, trim(tx_id) AS tx_id, ts_s AS pay_ts_s FROM order_events
      WHERE event_type = 'pay' AND trim(tx_id) <> ''),
r AS (SELECT trim(tx_id) AS tx_id, pay_channel, ts_s AS receipt_ts_s FROM receipts)
"""

TX_INTERVAL_JOIN_SQL = f"""
WITH {_PR}
SELECT order_id, p.tx_id, make_timestamp(pay_ts_s * 1000000) AS pay_ts,
       make_timestamp(receipt_ts_s * 1000000) AS receipt_ts, pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND receipt_ts_s - pay_ts_s BETWEEN -5 AND 5
"""


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs within 5 s, pays without a receipt and receipts without a pay."""
    return pay.reconcile(*_pays_receipts(spark, folder))


def reconcile_payments_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    r = reconcile_payments(spark, folder)
    return {s: r.where(F.col("status") == s) for s in ("matched", "unmatched_pay", "unmatched_receipt")}


RECONCILE_PAYMENTS_SQL = f"""
WITH {_PR}
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id,
       CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched'
            WHEN p.tx_id IS NOT NULL THEN 'unmatched_pay' ELSE 'unmatched_receipt' END AS status,
       order_id, make_timestamp(pay_ts_s * 1000000) AS pay_ts,
       make_timestamp(receipt_ts_s * 1000000) AS receipt_ts, pay_channel
FROM p FULL JOIN r ON p.tx_id = r.tx_id AND receipt_ts_s - pay_ts_s BETWEEN -5 AND 5
"""


def pay_receipt_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every pay joined to every receipt sharing its transaction id."""
    return pay.equi_join(*_pays_receipts(spark, folder), "inner")


PAY_RECEIPT_INNER_JOIN_SQL = f"""
WITH {_PR}
SELECT order_id, p.tx_id, pay_ts_s, receipt_ts_s, pay_channel FROM p JOIN r USING (tx_id)
"""


def pay_receipt_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every pay with its receipts, keeping pays that have none."""
    return pay.equi_join(*_pays_receipts(spark, folder), "left")


PAY_RECEIPT_LEFT_JOIN_SQL = f"""
WITH {_PR}
SELECT order_id, p.tx_id, pay_ts_s, receipt_ts_s, pay_channel FROM p LEFT JOIN r USING (tx_id)
"""


def pay_receipt_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction id on either side, pay times and receipt times side by side."""
    return pay.cogroup_times(*_pays_receipts(spark, folder))


PAY_RECEIPT_COGROUP_SQL = f"""
WITH {_PR},
a AS (SELECT tx_id, list(pay_ts_s ORDER BY pay_ts_s) AS pay_times FROM p GROUP BY 1),
b AS (SELECT tx_id, list(receipt_ts_s ORDER BY receipt_ts_s) AS receipt_times FROM r GROUP BY 1)
SELECT coalesce(a.tx_id, b.tx_id) AS tx_id, coalesce(pay_times, []::BIGINT[]) AS pay_times,
       coalesce(receipt_times, []::BIGINT[]) AS receipt_times
FROM a FULL JOIN b ON a.tx_id = b.tx_id
"""


def pays_without_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Pay transaction ids no receipt carries, each pay row kept."""
    p, r = _pays_receipts(spark, folder)
    return pay.subtract_keeping_duplicates(p.select("tx_id"), r.select("tx_id"), ["tx_id"])


PAYS_WITHOUT_RECEIPT_SQL = f"""
WITH {_PR}
SELECT tx_id FROM p WHERE tx_id NOT IN (SELECT tx_id FROM r WHERE tx_id IS NOT NULL)
"""


def paid_and_received_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transaction ids present among pays and among receipts."""
    p, r = _pays_receipts(spark, folder)
    return p.select("tx_id").intersect(r.select("tx_id"))


PAID_AND_RECEIVED_TX_SQL = f"""
WITH {_PR}
SELECT tx_id FROM p INTERSECT SELECT tx_id FROM r
"""


def tx_event_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of pay and receipt transaction events."""
    left = _orders(spark, folder).where(F.col("event_type") == "pay").select("tx_id", "ts_s")
    right = read_table(spark, folder, "receipts").select("tx_id", "ts_s")
    return left.unionByName(right)


TX_EVENT_UNION_SQL = """
SELECT tx_id, ts_s FROM order_events WHERE event_type = 'pay'
UNION ALL SELECT tx_id, ts_s FROM receipts
"""


def order_timeouts_late(spark: SparkSession, folder: str) -> DataFrame:
    """Order verdicts from the partner shops' feed, in which rows behind the watermark change nothing."""
    return ops.order_timeouts(_judged_feed(spark, folder).where(~F.col("too_late")))


def _judged_feed(spark: SparkSession, folder: str) -> DataFrame:
    feed = ops.trimmed_events(read_table(spark, folder, "order_feed"))
    return ops.judge_deliveries(feed, ops.newest_per_delivery(feed))


def order_timeouts_late_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    verdicts = order_timeouts_late(spark, folder)
    return {"paid": verdicts.where("result_msg <> 'timeout'"), "timed_out": verdicts.where("result_msg = 'timeout'"),
            "too_late": _judged_feed(spark, folder).where("too_late").drop("too_late")}


ORDER_TIMEOUTS_LATE_SQL = """
WITH d AS (SELECT delivery_no, max(max(ts_s)) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - 2 AS w FROM order_feed GROUP BY delivery_no),
r AS (SELECT order_id, trim(event_type) AS event_type, ts_s FROM order_feed JOIN d USING (delivery_no)
      WHERE w IS NULL OR ts_s > w),
c AS (SELECT order_id, min(ts_s) AS c FROM r WHERE event_type = 'create' GROUP BY order_id)
SELECT order_id, CASE WHEN count(*) FILTER (WHERE event_type = 'pay' AND ts_s - c >= 0 AND ts_s - c < 900) > 0
                      THEN 'payed successfully' ELSE 'timeout' END AS result_msg
FROM c JOIN r USING (order_id) GROUP BY order_id
"""
