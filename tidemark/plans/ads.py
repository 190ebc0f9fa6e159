"""Jobs over the ad click log (``ad_clicks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ads
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_clicks")


def ad_click_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every click numbered per user, province and UTC day, judged against the cap of 100."""
    return ads.cap_ad_clicks(_clicks(spark, folder))


def ad_click_blacklist_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Main output: passed clicks; side output: one warning per capped group and day."""
    judged = ad_click_blacklist(spark, folder)
    return {"passed": judged.where(F.col("outcome") == "pass"),
            "warnings": judged.where(F.col("outcome") == "warn")
            .select("user_id", "ad_id", "province", "day", "msg")}


AD_CLICK_BLACKLIST_SQL = """
WITH s AS (SELECT *, make_timestamp(ts_s * 1000000)::DATE AS day FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, province, day
                                   ORDER BY ts_s, ad_id, city NULLS FIRST)::INTEGER AS seq FROM s)
SELECT user_id, ad_id, province, city, ts_s, day, seq,
       CASE WHEN seq <= 100 THEN 'pass' WHEN seq = 101 THEN 'warn' ELSE 'drop' END AS outcome,
       CASE WHEN seq = 101 THEN 'click over 100 times today.' END AS msg
FROM n
"""


def capped_clicks_table(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Write the clicks that pass the daily cap as a table and return its path.

    The table goes to ``out`` or to a new folder under the shared
    checkpoint folder; later stages (and their retries after a lost
    executor) read it instead of recomputing the cap.
    """
    path = out or scratch_dir(spark, "capped-clicks")
    (ad_click_blacklist(spark, folder).where(F.col("outcome") == "pass")
     .drop("outcome", "msg").write.parquet(path))
    return path


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that pass the daily cap, per province in hour windows sliding by 5 s.

    The capped clicks are kept as an intermediate table first.
    """
    return ads.clicks_by_province(spark.read.parquet(capped_clicks_table(spark, folder)))


AD_CLICKS_BY_PROVINCE_SQL = """
WITH s AS (SELECT *, make_timestamp(ts_s * 1000000)::DATE AS day FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, province, day
                                   ORDER BY ts_s, ad_id, city NULLS FIRST) AS seq FROM s),
p AS (SELECT province, ts_s - ts_s % 5 AS pane, count(*) AS c FROM n WHERE seq <= 100 GROUP BY ALL)
SELECT make_timestamp((pane + 5 * k) * 1000000) AS window_end, province, sum(c)::BIGINT AS n
FROM p, range(1, 721) t(k) GROUP BY ALL
"""


def top_ads_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """The three most clicked ads per province over the whole log."""
    return ads.top_ads_per_province(_clicks(spark, folder))


TOP_ADS_PER_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT province, ad_id, clicks, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""


def click_row_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each whole click row occurs."""
    return ads.row_frequency(_clicks(spark, folder))


CLICK_ROW_FREQUENCY_SQL = """
SELECT user_id, ad_id, province, city, ts_s, count(*) AS n FROM ad_clicks GROUP BY ALL
"""


def click_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trim, case, substring, length, contains and join over click text fields."""
    return ads.click_string_columns(_clicks(spark, folder))


CLICK_STRING_COLUMNS_SQL = """
SELECT user_id, lower(trim(province)) AS province_clean, substring(province, 1, 3) AS prefix3,
       length(city)::INTEGER AS city_len, contains(province, 'an') AS has_an,
       concat_ws('-', province, city) AS label
FROM ad_clicks
"""


def click_collection_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Array and map building, sorting, indexing, merging and lookup over clicks."""
    return ads.click_collection_columns(_clicks(spark, folder))


CLICK_COLLECTION_COLUMNS_SQL = """
WITH t AS (SELECT list_filter([province, city], lambda x: x IS NOT NULL) AS tags,
                  MAP {'province': province, 'city': city, 'ad': ad_id::VARCHAR} AS meta FROM ad_clicks)
SELECT tags, len(tags)::INTEGER AS n_tags, list_sort(tags) AS sorted_tags, tags[1] AS first_tag,
       meta, meta['city'] AS meta_city, meta['zone'] AS meta_missing
FROM t
"""


def split_click_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks routed to 'even' or 'odd' by ad id parity."""
    routes = {"even": F.pmod("ad_id", F.lit(2)) == 0, "odd": F.pmod("ad_id", F.lit(2)) != 0}
    return ads.split_routes(_clicks(spark, folder), routes)


SPLIT_CLICK_ROUTES_SQL = """
SELECT CASE WHEN ad_id % 2 = 0 THEN 'even' ELSE 'odd' END AS route, * FROM ad_clicks
"""
