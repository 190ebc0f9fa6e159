"""Visits, purchase credit, baskets and pruned window rankings with hot users and huge baskets, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from tidemark.operators import sequences, windows


def test_a_hot_users_visits_are_cut_at_idle_gaps(spark):
    rng = random.Random(21)
    times = [0, 1799, 3599, 5398, 7198, 7198, 40_000] + sorted(rng.randrange(50_000, 2_000_000) for _ in range(1500))
    df = spark.createDataFrame([(u, t) for u in (1, None) for t in times], "u long, t long").repartition(6)
    want, start, last = [], None, None
    for t in times:
        start = t if last is None or t - last >= 1800 else start
        last = t
        want.append((t, start))
    got = sequences.start_of_run(df, ["u"], "t", 1800, 3600, "s").collect()
    assert Counter(tuple(r) for r in got) == Counter((u, t, s) for u in (1, None) for t, s in want)
    assert [s for _, s in want[:7]] == [0, 0, 3599, 3599, 7198, 7198, 40_000]


def test_dropping_stretches_keeps_every_window_ranking(spark):
    rng = random.Random(23)
    rows = [(rng.choice([1, 1, 1, 2, 2, 3, 4, rng.randrange(60)]), rng.randrange(-500, 6000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long")
    for size, slide, n in ((600, 5, 3), (600, 600, 2), (60, 20, 1)):
        counts = windows.sliding_counts(df, "t", ["k"], size, slide)
        plain = windows.top_n_per(counts, ["window_end"], [F.desc("n"), F.asc("k")], n)
        got = windows.sliding_top_n(df, "t", "k", size, slide, n)
        assert Counter(got.select(*plain.columns).collect()) == Counter(plain.collect())


def test_stretches_of_many_keys_stay_spread_over_tasks(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 50).alias("t"))
    for keys in (df, df.withColumn("k", F.concat(F.lit("/page/"), "k"))):
        parts = windows._stretches(keys, "t", ["k"], 60, 20, None).rdd.getNumPartitions()
        assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_larger_tables_are_ranked_by_more_tasks_of_the_same_size(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 50)
    df = spark.range(1000).select(F.concat(F.lit("/page/"), F.col("id") % 300).alias("k"), (F.col("id") % 50).alias("t"))
    asked = []
    stretches = windows._stretches
    monkeypatch.setattr(windows, "_stretches", lambda *a: asked.append(stretches(*a)) or asked[-1])
    counts = windows.sliding_counts(df, "t", ["k"], 60, 20)
    plain = windows.top_n_per(counts, ["window_end"], [F.desc("n"), F.asc("k")], 3)
    for rows in (None, 2000):
        got = windows.sliding_top_n(df, "t", "k", 60, 20, 3, rows=rows)
        assert asked[-1].rdd.getNumPartitions() == (rows or 1000) // 50
        assert Counter(got.select(*plain.columns).collect()) == Counter(plain.collect())
