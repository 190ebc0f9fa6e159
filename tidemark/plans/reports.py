"""Reports that bring the results of several jobs together, and returning visitors.

The jobs behind a report run over the whole log; only their results are
counted by day, so an alarm just after midnight still knows the reading before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.plans import ads, logins, orders, sensors
from tidemark.sources.tables import read_table


def _utc_day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def _side_by_side(counts: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row per key with the counts of every table; 0 where a table has no such key."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    names = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])


def daily_shop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: visits, purchases, ad clicks, login warnings, orders, and payments that don't reconcile.

    Ad clicks are those that pass the daily cap. Days on which nothing is counted have no row.
    """
    def per_day(rows: DataFrame, seconds: Column, name: str) -> DataFrame:
        return rows.groupBy(_utc_day(seconds).alias("day")).agg(F.count("*").alias(name))

    action, user = F.trim("behavior"), F.col("user_id")
    visits = (read_table(spark, folder, "user_behavior").where(action.isin("pv", "buy"))
              .groupBy(_utc_day(F.col("ts_s")).alias("day"))
              .agg(F.count_if(action == "pv").alias("views"), F.count_distinct(F.when(action == "pv", user)).alias("visitors"),
                   F.count_if(action == "buy").alias("buys")))
    payments = orders.reconcile_payments(spark, folder)
    return _side_by_side([
        visits,
        per_day(ads.ad_click_blacklist(spark, folder).where("outcome = 'pass'"), F.col("ts_s"), "ad_clicks"),
        per_day(logins.login_fail_pairs(spark, folder), F.unix_seconds("last_fail_ts"), "login_warnings"),
        orders.daily_order_payment_summary(spark, folder).select("day", "orders", F.col("paid").alias("paid_orders")),
        per_day(payments.where("status = 'unmatched_pay'"), F.unix_seconds("pay_ts"), "unmatched_pays"),
        per_day(payments.where("status = 'unmatched_receipt'"), F.unix_seconds("receipt_ts"), "unmatched_receipts"),
    ], ["day"])


DAILY_SHOP_REPORT_SQL = f"""
WITH u AS (
    SELECT make_timestamp(ts_s * 1000000)::DATE AS day, trim(behavior) AS what, user_id FROM user_behavior
    WHERE trim(behavior) IN ('pv', 'buy')
    UNION ALL SELECT day, 'click', NULL FROM ({ads.AD_CLICK_BLACKLIST_SQL}) WHERE outcome = 'pass'
    UNION ALL SELECT last_fail_ts::DATE, 'login', NULL FROM ({logins.LOGIN_FAIL_PAIRS_SQL})
    UNION ALL SELECT coalesce(pay_ts, receipt_ts)::DATE, status, NULL FROM ({orders.RECONCILE_PAYMENTS_SQL})
    WHERE status <> 'matched'),
o AS ({orders.DAILY_ORDER_PAYMENT_SUMMARY_SQL}),
d AS (SELECT day, count(*) FILTER (WHERE what = 'pv') AS views, count(DISTINCT user_id) FILTER (WHERE what = 'pv') AS visitors,
             count(*) FILTER (WHERE what = 'buy') AS buys, count(*) FILTER (WHERE what = 'click') AS clicks,
             count(*) FILTER (WHERE what = 'login') AS warnings, count(*) FILTER (WHERE what = 'unmatched_pay') AS pays,
             count(*) FILTER (WHERE what = 'unmatched_receipt') AS receipts FROM u GROUP BY day)
SELECT day, coalesce(views, 0), coalesce(visitors, 0), coalesce(buys, 0), coalesce(clicks, 0), coalesce(warnings, 0),
       coalesce(orders, 0), coalesce(paid, 0), coalesce(pays, 0), coalesce(receipts, 0)
FROM d FULL JOIN o USING (day)
"""


def sensor_alarm_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: readings, and alarms for frost, jumps, lasting rises and fire risk."""
    def per_day(rows: DataFrame, name: str, millis: str = "ts_ms") -> DataFrame:
        return rows.groupBy("sensor_id", _utc_day(F.col(millis) / 1000).alias("day")).agg(F.count("*").alias(name))

    return _side_by_side([
        per_day(read_table(spark, folder, "sensor_readings"), "readings"),
        per_day(sensors.freezing_alerts(spark, folder).where("route = 'alert'"), "freezing"),
        per_day(sensors.temperature_jump_alerts(spark, folder), "jumps"),
        per_day(sensors.rising_temperature_alerts(spark, folder), "rises", "start_ts_ms"),
        per_day(sensors.smoke_fire_alerts(spark, folder), "fires"),
    ], ["sensor_id", "day"])


SENSOR_ALARM_REPORT_SQL = f"""
WITH u AS (
    SELECT sensor_id, ts_ms, 'reading' AS what FROM sensor_readings
    UNION ALL SELECT sensor_id, ts_ms, 'frost' FROM ({sensors.FREEZING_ALERTS_SQL}) WHERE route = 'alert'
    UNION ALL SELECT sensor_id, ts_ms, 'jump' FROM ({sensors.TEMPERATURE_JUMP_ALERTS_SQL})
    UNION ALL SELECT sensor_id, start_ts_ms, 'rise' FROM ({sensors.RISING_TEMPERATURE_ALERTS_SQL})
    UNION ALL SELECT sensor_id, ts_ms, 'fire' FROM ({sensors.SMOKE_FIRE_ALERTS_SQL}))
SELECT sensor_id, make_timestamp(ts_ms * 1000)::DATE AS day, count(*) FILTER (WHERE what = 'reading') AS readings,
       count(*) FILTER (WHERE what = 'frost') AS freezing, count(*) FILTER (WHERE what = 'jump') AS jumps,
       count(*) FILTER (WHERE what = 'rise') AS rises, count(*) FILTER (WHERE what = 'fire') AS fires
FROM u GROUP BY ALL
"""


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors who first came on a day, how many viewed something that many days later.

    A user's days are gathered as a set, which is no longer than the log has days.
    """
    users = (read_table(spark, folder, "user_behavior").where(F.trim("behavior") == "pv")
             .groupBy("user_id").agg(F.collect_set(_utc_day(F.col("ts_s"))).alias("days")))
    visits = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = (visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count("*").alias("returned")))
    visitors = F.max("returned").over(W.partitionBy("first_day"))  # on the first day itself, all of them
    return counts.select("first_day", "days_later", visitors.alias("visitors"), "returned",
                         (F.col("returned") / visitors).alias("return_rate"))


VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT user_id, make_timestamp(ts_s * 1000000)::DATE AS day FROM user_behavior WHERE trim(behavior) = 'pv'),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id),
n AS (SELECT first_day, count(*) AS visitors FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, visitors, count(*) AS returned, count(*)::DOUBLE / visitors
FROM v JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, day, visitors
"""
