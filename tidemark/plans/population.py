"""Jobs over the keyed city table (``city_population``) and its change batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed
from tidemark.operators.sequences import position_in_group
from tidemark.sources.tables import read_table

#: Jobs that return the whole changed table. Each can be given the table to change; by default it is ``city_population``.
CHANGES = ("insert_population_rows", "upsert_population", "update_population_by_keys", "update_population_where",
           "delete_population_by_keys", "delete_population_where", "apply_population_changes")

POP_CRITERIA = [
    [("state", "in", ("AV", "BR")), ("population", "between", (10000, 100000))],
    [("city", "like", "Ka%"), ("population", "is_not_null")],
    [("population", "is_null"), ("state", "ne", "AV")],
]


def _table(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    return read_table(spark, folder, "city_population") if table is None else table


def _changes(spark: SparkSession, folder: str, op: str | None = None) -> DataFrame:
    c = keyed.trimmed_changes(read_table(spark, folder, "population_changes"))
    return c if op is None else c.where(F.col("op") == op)


# Changes with trimmed keys, and the latest change per key of one operation.
_CH = """
ch AS (SELECT change_id, op, trim(state) AS state, trim(city) AS city, population, changed_at
       FROM population_changes)
"""


def _latest_sql(op: str) -> str:
    return f"""lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, city
                 ORDER BY changed_at DESC, change_id DESC) AS r FROM ch WHERE op = '{op}') WHERE r = 1)"""


def select_population_by_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities matching an OR of AND-groups, ordered, with positions."""
    rows = _table(spark, folder).where(keyed.criteria(POP_CRITERIA)).distinct()
    initials = F.struct("state", F.substring("city", 1, 2))
    return position_in_group(rows, [], ["state", "city"], initials, "pos").select("pos", "state", "city", "population")


_CRIT = """((state IN ('AV', 'BR') AND population BETWEEN 10000 AND 100000)
  OR (city LIKE 'Ka%' AND population IS NOT NULL) OR (population IS NULL AND state <> 'AV'))"""

SELECT_POPULATION_BY_CRITERIA_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM city_population WHERE {_CRIT})
SELECT row_number() OVER (ORDER BY state, city) AS pos, state, city, population FROM d
"""


def count_population_by_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Number of cities matching an OR of AND-groups."""
    return _table(spark, folder).where(keyed.criteria(POP_CRITERIA)).agg(F.count(F.lit(1)).alias("n"))


COUNT_POPULATION_BY_CRITERIA_SQL = f"SELECT count(*) AS n FROM city_population WHERE {_CRIT}"


def lookup_population_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cities named by the change batch's keys; absent keys give nothing."""
    return keyed.lookup_by_keys(_table(spark, folder), _changes(spark, folder))


LOOKUP_POPULATION_BY_KEYS_SQL = f"""
WITH {_CH}
SELECT * FROM city_population p WHERE EXISTS (SELECT 1 FROM ch WHERE ch.state = p.state AND ch.city = p.city)
"""


def insert_population_rows(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """New cities from insert changes; existing keys are kept as they are."""
    ins = keyed.latest_per_key(_changes(spark, folder, "insert"))
    return keyed.insert_rows(_table(spark, folder, table), ins)


INSERT_POPULATION_ROWS_SQL = f"""
WITH {_CH}, {_latest_sql('insert')}
SELECT * FROM city_population
UNION ALL
SELECT state, city, population FROM lt
WHERE NOT EXISTS (SELECT 1 FROM city_population p WHERE p.state = lt.state AND p.city = lt.city)
"""


def upsert_population(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Cities inserted or replaced by key from upsert changes."""
    ups = keyed.latest_per_key(_changes(spark, folder, "upsert"))
    return keyed.upsert_rows(_table(spark, folder, table), ups)


UPSERT_POPULATION_SQL = f"""
WITH {_CH}, {_latest_sql('upsert')}
SELECT * FROM city_population p
WHERE NOT EXISTS (SELECT 1 FROM lt WHERE p.state = lt.state AND p.city = lt.city)
UNION ALL SELECT state, city, population FROM lt
"""


def update_population_by_keys(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Existing cities' population set from the latest non-null update change."""
    upd = keyed.latest_per_key(_changes(spark, folder, "update").where(F.col("population").isNotNull()))
    return keyed.update_by_keys(_table(spark, folder, table), upd, "population")


UPDATE_POPULATION_BY_KEYS_SQL = f"""
WITH {_CH}, lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, city
                 ORDER BY changed_at DESC, change_id DESC) AS r FROM ch
                 WHERE op = 'update' AND population IS NOT NULL) WHERE r = 1)
SELECT p.state, p.city, coalesce(lt.population, p.population) AS population
FROM city_population p LEFT JOIN lt ON p.state = lt.state AND p.city = lt.city
"""


def update_population_where(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Small cities of state AV raised to a population of 1000."""
    pred = (F.col("state") == "AV") & (F.col("population") < 1000)
    return keyed.update_where(_table(spark, folder, table), pred, "population", F.lit(1000).cast("bigint"))


UPDATE_POPULATION_WHERE_SQL = """
SELECT state, city, CASE WHEN state = 'AV' AND population < 1000 THEN 1000 ELSE population END AS population
FROM city_population
"""


def delete_population_by_keys(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Cities removed by key as named by delete changes."""
    return keyed.delete_by_keys(_table(spark, folder, table), _changes(spark, folder, "delete"))


DELETE_POPULATION_BY_KEYS_SQL = f"""
WITH {_CH}
SELECT * FROM city_population p
WHERE NOT EXISTS (SELECT 1 FROM ch WHERE op = 'delete' AND ch.state = p.state AND ch.city = p.city)
"""


def delete_population_where(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Cities with a population below 500 removed; null populations stay."""
    return keyed.delete_where(_table(spark, folder, table), F.col("population") < 500)


DELETE_POPULATION_WHERE_SQL = "SELECT * FROM city_population WHERE NOT coalesce(population < 500, false)"


def apply_population_changes(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """The whole change batch merged per key in change order."""
    valid, _ = keyed.split_changes(read_table(spark, folder, "population_changes"))
    return keyed.apply_changes(_table(spark, folder, table), valid)


def apply_population_changes_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    table = _table(spark, folder)
    valid, rejected = keyed.split_changes(read_table(spark, folder, "population_changes"))
    merged = keyed.apply_changes(table, valid)
    return {"table": merged, "rejected": rejected, "counts": keyed.change_counts(table, merged)}


def population_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Total population per state."""
    return _table(spark, folder).groupBy("state").agg(F.sum("population").alias("total"))


POPULATION_BY_STATE_SQL = "SELECT state, sum(population)::BIGINT AS total FROM city_population GROUP BY 1"


def seeded_population_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Fold of populations with seed 10 added once per each of 8 buckets and at the merge."""
    zero, buckets = 10, 8
    return _table(spark, folder).agg(
        (F.coalesce(F.sum("population"), F.lit(0)) + zero * (buckets + 1)).cast("bigint").alias("total"))


SEEDED_POPULATION_FOLD_SQL = "SELECT (coalesce(sum(population), 0) + 90)::BIGINT AS total FROM city_population"
