"""Ad click analytics: the daily click cap, province windows and top ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequences import position_in_group
from tidemark.operators.windows import sliding_counts, to_timestamp, top_n_per

CAP_WARNING = "click over 100 times today."


def cap_ad_clicks(clicks: DataFrame, limit: int = 100, warning: str = CAP_WARNING,
                  split_seconds: int = 60) -> DataFrame:
    """Number each user's clicks per province and UTC day and judge them.

    The first ``limit`` clicks pass, the next one warns and the rest are
    dropped. A heavy clicker's day is split by minute for the numbering
    (see :mod:`tidemark.operators.sequences`), so it never sits in one task.
    """
    day = F.to_date(F.timestamp_seconds("ts_s"))
    numbered = position_in_group(
        clicks.withColumn("day", day), ["user_id", "province", "day"],
        [F.col("ts_s"), F.col("ad_id"), F.asc_nulls_first("city")],
        F.col("ts_s") - F.pmod("ts_s", F.lit(split_seconds)))
    return judge_clicks(numbered, limit, warning)


def judge_clicks(numbered: DataFrame, limit: int = 100, warning: str = CAP_WARNING) -> DataFrame:
    """Outcome of numbered clicks: the first ``limit`` pass, the next warns, the rest drop."""
    outcome = (F.when(F.col("seq") <= limit, "pass")
               .when(F.col("seq") == limit + 1, "warn").otherwise("drop"))
    return numbered.select("user_id", "ad_id", "province", "city", "ts_s", "day", F.col("seq").cast("int").alias("seq"),
                           outcome.alias("outcome"),
                           F.when(outcome == "warn", F.lit(warning)).alias("msg"))


def clicks_by_province(passed: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    """Sliding-window click counts per province."""
    counts = sliding_counts(passed, "ts_s", ["province"], size, slide)
    return counts.select(to_timestamp("window_end", "s").alias("window_end"), "province", "n")


def top_ads_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per province, counts compared as numbers."""
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return top_n_per(counts, ["province"], [F.desc("clicks"), F.asc("ad_id")], n).select(
        "province", "ad_id", "clicks", F.col("rank").cast("int").alias("rank"))


def row_frequency(df: DataFrame, count_col: str = "n") -> DataFrame:
    """How often each whole row occurs (null equals null)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def click_string_columns(clicks: DataFrame) -> DataFrame:
    p, c = F.col("province"), F.col("city")
    return clicks.select("user_id",
                         F.lower(F.trim(p)).alias("province_clean"),
                         F.substring(p, 1, 3).alias("prefix3"),
                         F.length(c).alias("city_len"),
                         p.contains("an").alias("has_an"),
                         F.concat_ws("-", p, c).alias("label"))


def click_collection_columns(clicks: DataFrame) -> DataFrame:
    tags = F.array_compact(F.array("province", "city"))
    meta = F.map_concat(F.create_map(F.lit("province"), F.col("province"), F.lit("city"), F.col("city")),
                        F.create_map(F.lit("ad"), F.col("ad_id").cast("string")))
    return (clicks.select(tags.alias("tags"), meta.alias("meta"))
            .select("tags", F.size("tags").alias("n_tags"), F.sort_array("tags").alias("sorted_tags"),
                    F.try_element_at("tags", F.lit(1)).alias("first_tag"), "meta",
                    F.try_element_at("meta", F.lit("city")).alias("meta_city"),
                    F.try_element_at("meta", F.lit("zone")).alias("meta_missing")))


def split_routes(df: DataFrame, routes: dict, route_col: str = "route") -> DataFrame:
    """Give each row every route name whose predicate holds (one row each)."""
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in routes.items()]))
    return df.select(F.explode(names).alias(route_col), *df.columns)


def select_route(routed: DataFrame, name: str, route_col: str = "route") -> DataFrame:
    return routed.where(F.col(route_col) == name).drop(route_col)
