"""General relational jobs: dimension lookup, SQL over views, table lifecycle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import broadcast_lookup
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table


def customer_nation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Customers enriched with their nation's name from a small dimension."""
    customers = read_table(spark, folder, "customer").select("c_custkey", "c_name", "c_nationkey")
    nations = read_table(spark, folder, "nation").select(
        F.col("n_nationkey").alias("c_nationkey"), "n_name")
    return broadcast_lookup(customers, nations, "c_nationkey").select("c_custkey", "c_name", "n_name")


CUSTOMER_NATION_LOOKUP_SQL = """
SELECT c_custkey, c_name, n_name FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey
"""

CLICKS_BY_PROVINCE_VIEW_SQL = """
SELECT s.province, s.clicks, s.users, g.ads
FROM (SELECT province, count(*) AS clicks, count(DISTINCT user_id) AS users FROM clicks GROUP BY province) s
JOIN (SELECT province, count(DISTINCT ad_id) AS ads FROM global_temp.clicks_all GROUP BY province) g
  ON s.province = g.province
"""


def sql_over_views(spark: SparkSession, folder: str, sql: str = CLICKS_BY_PROVINCE_VIEW_SQL) -> DataFrame:
    """User SQL over ad clicks registered as a session view and a global view."""
    clicks = read_table(spark, folder, "ad_clicks")
    clicks.createOrReplaceTempView("clicks")
    clicks.createOrReplaceGlobalTempView("clicks_all")
    return spark.sql(sql)


SQL_OVER_VIEWS_SQL = """
SELECT province, count(*) AS clicks, count(DISTINCT user_id) AS users, count(DISTINCT ad_id) AS ads
FROM ad_clicks GROUP BY province
"""


def table_lifecycle(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Create a table if absent, test it exists, list it, then drop it if present.

    Returns one row per step with the table's existence and row count at
    that step. The table gets a new name unless one is given, and lives in a
    fresh folder under the checkpoint root. A table that was there before is
    left in place.
    """
    name = name or f"city_population_{uuid.uuid4().hex[:12]}"
    ours = not spark.catalog.tableExists(name)
    location = scratch_dir(spark, "table-lifecycle")
    read_table(spark, folder, "city_population").createOrReplaceTempView("_lifecycle_source")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}' "
              "AS SELECT * FROM _lifecycle_source")
    steps = []
    exists = spark.catalog.tableExists(name)
    rows = spark.table(name).count()
    steps.append(("create_if_absent", name, exists, rows))
    listed = [t.name for t in spark.catalog.listTables() if t.name == name]
    steps.append(("list", name, bool(listed), rows))
    if ours:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    steps.append(("drop_if_present", name, spark.catalog.tableExists(name), None))
    spark.catalog.dropTempView("_lifecycle_source")
    return spark.createDataFrame(steps, "step string, table_name string, present boolean, rows bigint")
