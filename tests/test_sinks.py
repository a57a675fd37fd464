"""Parquet sinks: partition appends, forced rewrites, snapshots, merges and upserts."""

from __future__ import annotations

import datetime as dt

from tickweave.sinks.parquet import (
    append_new_partitions,
    export_csv,
    read_stored,
    replace_snapshot,
    upsert_keep_latest,
    write_partitioned,
)

SCHEMA = "k string, v int, d date"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_append_skips_stored_dates_unless_forced(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    append_new_partitions(spark, _df(spark, [("a", 1, d1)]), path, "d")
    append_new_partitions(spark, _df(spark, [("a", 2, d1), ("b", 3, d2)]), path, "d")
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("b", 3)]
    append_new_partitions(spark, _df(spark, [("a", 9, d1)]), path, "d", force=True)
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9), ("b", 3)]


def test_empty_upsert_leaves_table(spark, tmp_path):
    path = str(tmp_path / "u")
    upsert_keep_latest(spark, _df(spark, [("a", 1, dt.date(2024, 1, 1))]), path, ["k"], ["d"])
    upsert_keep_latest(spark, _df(spark, []), path, ["k"], ["d"])
    assert [(r.k, r.v) for r in spark.read.parquet(path).collect()] == [("a", 1)]


def test_upsert_touches_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    upsert_keep_latest(spark, _df(spark, [("a", 1, d1), ("b", 1, d2)]), path, ["k", "d"], ["d"])
    upsert_keep_latest(spark, _df(spark, [("a", 2, d1), ("c", 5, d1)]), path, ["k", "d"], ["d"])
    got = sorted((r.k, r.v, r.d) for r in spark.read.parquet(path).collect())
    assert got == [("a", 2, d1), ("b", 1, d2), ("c", 5, d1)]


def test_snapshot_kept_when_span_unchanged(spark, tmp_path):
    path = str(tmp_path / "s")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert replace_snapshot(spark, _df(spark, [("a", 1, d1), ("a", 1, d2)]), path, "d")
    assert not replace_snapshot(spark, _df(spark, [("a", 7, d1), ("a", 7, d2)]), path, "d")
    assert {r.v for r in spark.read.parquet(path).collect()} == {1}
    assert replace_snapshot(spark, _df(spark, [("a", 3, d1), ("a", 3, dt.date(2024, 1, 3))]), path, "d")
    assert {r.v for r in spark.read.parquet(path).collect()} == {3}


def test_partitioned_write_and_empty_input(spark, tmp_path):
    path = str(tmp_path / "w")
    write_partitioned(_df(spark, []), path, ["d"], ["k"])
    assert read_stored(spark, path) is None
    write_partitioned(_df(spark, [("b", 1, dt.date(2024, 1, 1)), ("a", 2, dt.date(2024, 1, 1))]), path, ["d"], ["k"])
    assert [r.k for r in spark.read.parquet(path).collect()] == ["a", "b"]


def test_csv_export_has_header_and_order(spark, tmp_path):
    path = str(tmp_path / "c")
    export_csv(_df(spark, [("b", 2, dt.date(2024, 1, 1)), ("a", 1, dt.date(2024, 1, 1))]), path, ["k"])
    rows = spark.read.option("header", True).csv(path).collect()
    assert [r.k for r in rows] == ["a", "b"]
