"""Order life cycle: payment timeouts, deadlines, trails and event ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import position_in_group

# Epoch of the time-ordered ids: 2015-01-01 00:00:00 UTC in milliseconds.
ID_EPOCH_MS = 1420041600000
# Bit layout of the ids: 12 sequence bits, 5 worker bits, 5 datacenter bits.
SEQUENCE_BITS, WORKER_BITS, DATACENTER_BITS = 12, 5, 5


def _creates_with_pays(orders: DataFrame, within: int) -> DataFrame:
    """Per created order: first create time, earliest pay, paid-in-time flag.

    Creates are reduced per order first (partial aggregation); the join to
    the pays and the final aggregate share one partitioning on order_id.
    """
    creates = (orders.where(F.col("event_type") == "create")
               .groupBy("order_id").agg(F.min("ts_s").alias("c")))
    pays = orders.where(F.col("event_type") == "pay").select("order_id", F.col("ts_s").alias("p"))
    j = creates.join(pays, "order_id", "left")
    in_time = (F.col("p") >= F.col("c")) & (F.col("p") - F.col("c") < within)
    return j.groupBy("order_id").agg(
        F.min("c").alias("c"),
        F.min("p").alias("first_pay"),
        (F.count(F.when(in_time, 1)) > 0).alias("paid"))


def order_timeouts(orders: DataFrame, within: int = 900) -> DataFrame:
    """Every created order: paid within ``within`` s of its first create, or not."""
    s = _creates_with_pays(orders, within)
    return s.select("order_id", F.when(F.col("paid"), "payed successfully")
                    .otherwise("timeout").alias("result_msg"))


def judge_deliveries(feed: DataFrame, newest: DataFrame, delay_s: int = 2) -> DataFrame:
    """Add ``too_late``: whether a row is behind the watermark of its delivery.

    ``newest`` has (delivery_no, newest), the largest event time of each
    delivery. The watermark of a delivery is the largest of those before it,
    less ``delay_s``; the first delivery has none. Rows of one delivery don't
    affect each other.
    """
    before = Window.orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per delivery
    watermarks = newest.groupBy("delivery_no").agg(F.max("newest").alias("newest")).select(
        "delivery_no", (F.max("newest").over(before) - delay_s).alias("_watermark"))
    return (feed.join(watermarks, "delivery_no", "left")
            .withColumn("too_late", F.coalesce(F.col("ts_s") <= F.col("_watermark"), F.lit(False)))
            .drop("_watermark"))


def newest_per_delivery(feed: DataFrame) -> DataFrame:
    return feed.groupBy("delivery_no").agg(F.max("ts_s").alias("newest"))


def trimmed_events(feed: DataFrame) -> DataFrame:
    return feed.withColumn("event_type", F.trim("event_type"))


def order_deadline_status(orders: DataFrame, within: int = 900) -> DataFrame:
    """Verdict at a deadline ``within`` s after the first create.

    An order with a pay earlier than its create gives no row.
    """
    s = _creates_with_pays(orders, within)
    return (s.where(F.col("first_pay").isNull() | (F.col("first_pay") >= F.col("c")))
            .select("order_id", F.timestamp_seconds(F.col("c") + within).alias("deadline"),
                    F.when(F.col("paid"), "order payed successfully")
                    .otherwise("order timeout").alias("result_msg")))


def daily_payment_summary(orders: DataFrame, within: int = 900) -> DataFrame:
    """Per UTC day of first create: orders, paid, timed out and paid rate."""
    s = _creates_with_pays(orders, within)
    return (s.groupBy(F.to_date(F.timestamp_seconds("c")).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("paid"), 1)).alias("paid"),
                 F.count(F.when(~F.col("paid"), 1)).alias("timed_out"))
            .withColumn("paid_rate", (F.col("paid") / F.col("orders")).cast("double")))


def assign_time_ids(df: DataFrame, ms: F.Column, order: list, datacenter: int = 1,
                    worker: int = 1) -> DataFrame:
    """Add time-ordered 64-bit ids: ms since the id epoch, node bits, sequence.

    The sequence numbers rows of one millisecond in ``order``; more than
    4096 rows in one millisecond is an error, so every numbered group is
    bounded in size.
    """
    from pyspark.sql import Window
    if not (0 <= datacenter < 32 and 0 <= worker < 32):
        raise ValueError("datacenter and worker must be in 0..31")
    x = df.withColumn("_ms", ms)
    n = F.row_number().over(Window.partitionBy("_ms").orderBy(*order)) - 1
    x = x.withColumn("_n", n)
    seq = F.when(F.col("_n") >= (1 << SEQUENCE_BITS),
                 F.raise_error(F.lit("more than 4096 ids in one millisecond"))).otherwise(F.col("_n"))
    uid = (F.shiftleft(F.col("_ms") - ID_EPOCH_MS, SEQUENCE_BITS + WORKER_BITS + DATACENTER_BITS)
           + F.lit(datacenter << (SEQUENCE_BITS + WORKER_BITS))
           + F.lit(worker << SEQUENCE_BITS) + seq.cast("bigint"))
    return x.withColumn("event_uid", uid).drop("_ms", "_n")


def event_trail(orders: DataFrame) -> DataFrame:
    """Per order, its event types in time order joined by ','."""
    return (orders.groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct("ts_s", "event_type"))).alias("_e"))
            .select("order_id",
                    F.array_join(F.transform("_e", lambda e: e["event_type"]), ",").alias("trail"),
                    F.size("_e").cast("bigint").alias("n")))


ORDER_COLS = ["order_id", "event_type", "tx_id", "ts_s"]


def sort_orders_newest_first(orders: DataFrame) -> DataFrame:
    order = [F.desc("ts_s"), F.asc_nulls_first("order_id"), F.asc_nulls_first("event_type"),
             F.asc_nulls_first("tx_id")]
    return position_in_group(orders, [], order, -F.floor(F.col("ts_s") / 60), "pos").select("pos", *ORDER_COLS)


def first_rows(df: DataFrame, order: list, n: int, cols: list) -> DataFrame:
    """The first ``n`` rows in ``order`` with positions; a distributed top-n."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint")) \
        .select("pos", *cols)
