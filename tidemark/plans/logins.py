"""Jobs over login attempts (``login_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ads, logins
from tidemark.operators.orders import first_rows
from tidemark.sources.tables import read_table

LOGIN_COLS = ["user_id", "ip", "event_type", "ts_s"]


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_events")


def login_fail_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings for two adjacent failed logins of a user less than 2 s apart."""
    return logins.login_fail_pairs(_logins(spark, folder))


LOGIN_FAIL_PAIRS_SQL = """
WITH o AS (SELECT *, lag(event_type) OVER w AS pe, lag(ts_s) OVER w AS pt FROM login_events
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, event_type, ip NULLS FIRST))
SELECT user_id, make_timestamp(pt * 1000000) AS first_fail_ts, make_timestamp(ts_s * 1000000) AS last_fail_ts,
       'login fails in 2 seconds for 2 times!' AS warning
FROM o WHERE event_type = 'fail' AND pe = 'fail' AND ts_s - pt < 2
"""


def login_fail_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of buffered failures reported when a 2 s timer fires, cleared by success."""
    return logins.login_fail_bursts(_logins(spark, folder))


def users_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Per source address, the sorted user ids that used it."""
    return logins.users_per_ip(_logins(spark, folder))


USERS_PER_IP_SQL = """
SELECT ip, list(user_id ORDER BY user_id) AS users, count(*) AS n FROM login_events GROUP BY ip
"""


def flatten_ip_user_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's user list as a header line and one line per element."""
    return logins.flatten_lists(users_per_ip(spark, folder), "ip", "users")


FLATTEN_IP_USER_LISTS_SQL = """
WITH l AS (SELECT ip, list(user_id ORDER BY user_id) AS users FROM login_events GROUP BY ip)
SELECT ip, 0 AS pos, '========' || len(users) AS text FROM l
UNION ALL
SELECT ip, k::INTEGER AS pos, ',' || users[k] AS text FROM l, range(1, 100000) t(k) WHERE k <= len(users)
"""


def merged_security_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Login attempts and ad clicks merged into one feed with a common schema."""
    return logins.merged_security_feed(_logins(spark, folder), read_table(spark, folder, "ad_clicks"))


MERGED_SECURITY_FEED_SQL = """
SELECT 'login' AS side, user_id, make_timestamp(ts_s * 1000000) AS ts, event_type AS detail FROM login_events
UNION ALL
SELECT 'click', user_id, make_timestamp(ts_s * 1000000), province FROM ad_clicks
"""


def login_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch conversion, formatting, next UTC midnight and an 8-hour shift."""
    return logins.login_time_columns(_logins(spark, folder))


LOGIN_TIME_COLUMNS_SQL = """
SELECT user_id, make_timestamp(ts_s * 1000000) AS ts, ts_s * 1000 AS ts_ms,
       strftime(make_timestamp(ts_s * 1000000), '%Y-%m-%d %H:%M:%S') AS text,
       date_trunc('day', make_timestamp(ts_s * 1000000)) + INTERVAL 1 DAY AS next_midnight,
       make_timestamp(ts_s * 1000000) + INTERVAL 8 HOUR AS shifted
FROM login_events
"""


def rebalance_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Login events spread evenly (round robin) over four partitions."""
    return _logins(spark, folder).repartition(4)


def parity_partition_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Login events placed in partition 0 or 1 by user id parity."""
    df = _logins(spark, folder).withColumn("bucket", F.pmod("user_id", F.lit(2)).cast("int"))
    return df.repartitionById(2, F.col("bucket"))


PARITY_PARTITION_LOGINS_SQL = """
SELECT *, (user_id % 2)::INTEGER AS bucket FROM login_events
"""


def sorted_bucket_head(spark: SparkSession, folder: str) -> DataFrame:
    """Login events sorted within user-id buckets; the first two rows overall."""
    df = _logins(spark, folder).withColumn("bucket", F.pmod("user_id", F.lit(4)))
    order = [F.asc("bucket"), F.asc("user_id"), F.desc("ts_s"), F.asc("event_type"),
             F.asc_nulls_first("ip")]
    return first_rows(df, order, 2, ["bucket", "user_id", "ts_s", "event_type", "ip"])


SORTED_BUCKET_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY user_id % 4, user_id, ts_s DESC, event_type, ip NULLS FIRST) AS pos,
       user_id % 4 AS bucket, user_id, ts_s, event_type, ip
FROM login_events ORDER BY pos LIMIT 2
"""


def user_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: login failure warnings, click cap warnings and dropped clicks."""
    pairs = login_fail_pairs(spark, folder)
    capped = ads.cap_ad_clicks(read_table(spark, folder, "ad_clicks"))
    return logins.user_risk_profile(pairs, capped)


USER_RISK_PROFILE_SQL = """
WITH o AS (SELECT *, lag(event_type) OVER w AS pe, lag(ts_s) OVER w AS pt FROM login_events
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, event_type, ip NULLS FIRST)),
f AS (SELECT user_id, count(*) AS fail_pairs FROM o
      WHERE event_type = 'fail' AND pe = 'fail' AND ts_s - pt < 2 GROUP BY 1),
n AS (SELECT user_id, row_number() OVER (PARTITION BY user_id, province, make_timestamp(ts_s * 1000000)::DATE
                                         ORDER BY ts_s, ad_id, city NULLS FIRST) AS seq FROM ad_clicks),
c AS (SELECT user_id, count(*) FILTER (WHERE seq = 101) AS click_warnings,
             count(*) FILTER (WHERE seq > 101) AS dropped_clicks FROM n WHERE seq > 100 GROUP BY 1)
SELECT coalesce(f.user_id, c.user_id) AS user_id, coalesce(fail_pairs, 0) AS fail_pairs,
       coalesce(click_warnings, 0) AS click_warnings, coalesce(dropped_clicks, 0) AS dropped_clicks
FROM f FULL JOIN c ON f.user_id = c.user_id
"""
