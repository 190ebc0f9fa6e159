"""Stored tables: versions switch whole, keyed lists replace only their own buckets, jobs write rejects and metrics."""

from __future__ import annotations

import json

import pytest
from tidemark.plans import population
from tidemark.sources import versions


def test_a_reader_sees_one_version_and_only_one_writer_wins(spark, tmp_path):
    table = str(tmp_path / "t")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert versions.latest_version(spark, table) == 0
    with pytest.raises(ValueError):
        versions.read_version(spark, table)
    assert versions.write_version(one, table, 0) == 1
    reader = versions.read_version(spark, table)
    assert versions.write_version(one.where("k = 2"), table, 1) == 2
    assert reader.count() == 2 and versions.read_version(spark, table).count() == 1
    with pytest.raises(versions.VersionTaken):
        versions.write_version(one, table, 1)
    assert versions.latest_version(spark, table) == 2
    assert versions.read_version(spark, table).collect() == [(2, "b")]
    assert versions.read_version(spark, table, 1).count() == 2
    assert [p.name for p in (tmp_path / "t" / "versions").iterdir() if not p.name.startswith(".")] .__len__() == 2
    assert versions.write_version(one.limit(0), table, 2) == 3 and versions.read_version(spark, table).count() == 0


def test_keyed_rows_replace_only_their_own(spark, tmp_path):
    table = str(tmp_path / "lists")
    rows = [(k, [k, k + 1], 2) for k in range(200)] + [(None, [7], 1)]
    first = spark.createDataFrame(rows, "user_id long, items array<long>, n long")
    assert versions.replace_keys(first, table, "user_id", buckets=16) == 1
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "lists" / "data").rglob("*.parquet")}
    again = spark.createDataFrame([(5, [9], 1), (None, [8], 1), (1000, [], 0)], first.schema)
    assert versions.replace_keys(again, table, "user_id") == 2
    got = {r.user_id: list(r.items) for r in versions.read_version(spark, table).select("user_id", "items").collect()}
    want = {k: items for k, items, _ in rows} | {5: [9], None: [8], 1000: []}
    assert got == want
    assert all(p.stat().st_mtime_ns == t for p, t in untouched.items())
    new = [p for p in (tmp_path / "lists" / "data").rglob("_bucket=*") if not any(f.parent == p for f in untouched)]
    assert 1 <= len(new) <= 3
    assert versions.lookup(spark, table, 5).select("items").collect() == [([9],)]
    assert versions.lookup(spark, table, None).count() == 1 and versions.lookup(spark, table, 77_777).count() == 0
    with pytest.raises(ValueError):
        versions.replace_keys(again, table, "n")
