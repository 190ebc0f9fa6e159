"""Rows and sessions that the supplied tables don't have: null keys, odd line ends, missing settings."""

from __future__ import annotations

import subprocess
import sys

from pyspark.sql import functions as F
from tidemark.operators import sequences
from tidemark.operators.cleaning import parse_sensor_lines
from tidemark.plans.relational import table_lifecycle


def test_rows_without_a_key_are_a_group_of_their_own(spark):
    rows = [(None, 1, 5), (None, 70, 1), ("a", 1, 2), ("a", 130, 3), (None, 140, 4)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    bucket = F.floor(F.col("t") / 60)
    total = sequences.running_sum(df, ["k"], ["t"], bucket, "v", "s")
    assert sorted(((r.k, r.t, r.s) for r in total.collect()), key=str) == sorted(
        [(None, 1, 5), (None, 70, 6), (None, 140, 10), ("a", 1, 2), ("a", 130, 5)], key=str)
    top = sequences.running_max(df, ["k"], ["t"], bucket, F.col("v"), "m")
    assert sorted(r.m for r in top.collect()) == [2, 3, 5, 5, 5]
    place = sequences.position_in_group(df, ["k"], ["t"], bucket)
    assert sorted(r.seq for r in place.collect()) == [1, 1, 2, 2, 3] and place.columns == ["k", "t", "v", "seq"]
    before = sequences.previous_in_group(df, ["k"], ["t"], bucket, ["v"])
    assert sorted(str(r.prev_v) for r in before.collect()) == ["1", "2", "5", "None", "None"]


def test_a_table_that_was_there_stays(spark, tmp_path):
    spark.range(3).toDF("population").createOrReplaceTempView("three")
    spark.range(5).write.parquet(str(tmp_path / "city_population.parquet"))
    spark.sql(f"CREATE TABLE own_table USING parquet LOCATION '{tmp_path}/own' AS SELECT * FROM three")
    table_lifecycle(spark, str(tmp_path), "own_table")
    assert spark.table("own_table").count() == 3
    spark.sql("DROP TABLE own_table")


def test_a_local_session_without_a_checkpoint_folder():
    code = ("from tidemark.session import build_session, scratch_dir\n"
            "s = build_session('local[1]')\n"
            "s.range(3).write.parquet(scratch_dir(s, 'x')); s.range(3).checkpoint(); print('fine')")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.stdout.strip() == "fine", done.stderr[-500:]
