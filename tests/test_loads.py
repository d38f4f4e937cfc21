"""Loads into tables: merge, high-water filter, batch appends and the full warehouse refresh."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from skyledger.operators import loads
from skyledger.plans import silver
from skyledger.plans.warehouse import ALL_TABLES, Warehouse
from tests.helpers import spark_rows


def test_upsert_replaces_inserts_keeps(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    loads.load_upsert(spark, spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string"), path, ["k"])
    source = spark.createDataFrame([(2, "B1"), (2, "B2"), (3, "c"), (None, "m")], "k int, v string")
    loads.load_upsert(spark, source, path, ["k"])
    want = {(1, "a"), (2, "B1"), (2, "B2"), (3, "c"), (None, "m")}
    assert set(spark_rows(loads.read_versioned(spark, path))) == want
    loads.load_upsert(spark, source, path, ["k"])
    assert sum(spark_rows(loads.read_versioned(spark, path)).values()) == 5


def test_upsert_rerun_is_a_noop_for_keyed_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    source = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    loads.load_upsert(spark, source, path, ["k"])
    first = spark_rows(loads.read_versioned(spark, path))
    loads.load_upsert(spark, source, path, ["k"])
    assert spark_rows(loads.read_versioned(spark, path)) == first


def test_high_water(spark):
    t = dt.datetime
    target = spark.createDataFrame([(t(2026, 1, 2),)], "ts timestamp_ntz")
    source = spark.createDataFrame([(t(2026, 1, 1),), (t(2026, 1, 2),), (t(2026, 1, 3),), (None,)], "ts timestamp_ntz")
    assert [r.ts for r in loads.filter_high_water(source, target, "ts").collect()] == [t(2026, 1, 3)]
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert loads.filter_high_water(source, empty, "ts").count() == 4
    assert loads.filter_high_water(source, None, "ts").count() == 4


def test_append_new_batches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "b")
    rows = [("x1", "2025-01"), ("x2", "2025-01"), ("y1", "2025-02")]
    loads.append_new_batches(spark, spark.createDataFrame(rows[:2], "v string, batch string"), path)
    loads.append_new_batches(spark, spark.createDataFrame(rows, "v string, batch string"), path)
    loads.append_new_batches(spark, spark.createDataFrame(rows, "v string, batch string"), path)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == ["x1", "x2", "y1"]
    batches = {r.batch for r in spark.read.parquet(path).select("batch").collect()}
    assert batches == {"2025-01", "2025-02"}


def test_warehouse_refresh_twice_changes_nothing(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, small_dir, scratch_dir)
    first = {r.table_name: r.rows for r in wh.refresh().collect()}
    assert set(first) == set(ALL_TABLES)
    snapshot = {name: spark_rows(wh.read(name)) for name in ALL_TABLES}
    second = {r.table_name: r.rows for r in wh.refresh().collect()}
    assert second == first
    assert {name: spark_rows(wh.read(name)) for name in ALL_TABLES} == snapshot
    malformed = wh.raw.payments.where("payment_id is not null and payment_data is not null").count() - first["silver_payments"]
    assert wh.read_quarantine("silver_payments").count() == malformed
    assert first["gold_payments"] == first["silver_payments"]


def test_partition_scoped_merge(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m")
    part = F.col("month")
    first = spark.createDataFrame([(1, "2026-01", "a"), (2, "2026-01", "b"), (3, "2026-02", "c"), (4, "2026-03", "d")],
                                  "k int, month string, v string")
    loads.merge_into_partitions(spark, first, path, ["k"], "p", part)
    untouched = sorted(glob_files(os.path.join(path, "p=2026-03")))
    # Key 2 moves from January to February; key 5 is new in February; March is not touched.
    change = spark.createDataFrame([(2, "2026-02", "B"), (5, "2026-02", "e")], "k int, month string, v string")
    loads.merge_into_partitions(spark, change, path, ["k"], "p", part)
    rows = sorted((r.k, r.month, r.v) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "2026-01", "a"), (2, "2026-02", "B"), (3, "2026-02", "c"), (4, "2026-03", "d"), (5, "2026-02", "e")]
    assert sorted(glob_files(os.path.join(path, "p=2026-03"))) == untouched
    loads.merge_into_partitions(spark, change, path, ["k"], "p", part)
    assert sorted((r.k, r.month, r.v) for r in spark.read.parquet(path).collect()) == rows
    # Key 4 was all that March had.
    loads.merge_into_partitions(spark, spark.createDataFrame([(4, "2026-01", "D")], "k int, month string, v string"), path, ["k"], "p", part)
    assert [(r.month, r.v) for r in spark.read.parquet(path).where("k = 4").collect()] == [("2026-01", "D")]


def test_merging_unchanged_rows_writes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "same")
    rows = spark.createDataFrame([(1, "2026-01"), (1, "2026-01"), (None, "2026-02")], "k int, month string")
    merge = lambda df, whole: loads.merge_into_partitions(spark, df, path, ["k"], "p", F.col("month"), whole)
    merge(rows, True)
    before = files(path)
    merge(rows, True)
    assert files(path) == before


def test_rows_without_a_key(spark, scratch_dir):
    """An increment adds its keyless rows to the older ones; a table computed anew replaces them."""
    path = os.path.join(scratch_dir, "keyless")
    merge = lambda v, whole: loads.merge_into_partitions(
        spark, spark.createDataFrame([(None, "2026-04", v)], "k int, month string, v string"), path, ["k"], "p", F.col("month"), whole
    )
    held = lambda: sorted(r.v for r in spark.read.parquet(path).collect())
    merge("a", False)
    merge("b", False)
    assert held() == ["a", "b"]
    merge("c", True)
    assert held() == ["c"]


def test_late_payments_of_a_loaded_batch_load_once(spark, small_dir, scratch_dir):
    raw, feed = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "raw", "raw_payments.parquet")
    payments = spark.read.parquet(os.path.join(small_dir, "raw_payments.parquet")).where("batch = '2025-06'")
    halves = [payments.where(f"pmod(hash(payment_id), 2) = {i}") for i in (0, 1)]
    wh = Warehouse(spark, raw, os.path.join(scratch_dir, "warehouse"))
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(feed)
        wh.load_silver_payments()
        wh.load_silver_payments()
    assert min(half.count() for half in halves) > 0
    assert spark_rows(wh.read("silver_payments")) == spark_rows(silver.silver_payments(payments))


def files(path):
    return sorted((p.name, p.stat().st_mtime_ns) for p in pathlib.Path(path).rglob("*.parquet"))


def glob_files(folder):
    return [(f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder) if f.endswith(".parquet")]


def test_replace_and_append(spark, scratch_dir):
    path = os.path.join(scratch_dir, "r")
    loads.load_append(spark.createDataFrame([(1,)], "k int"), path)
    loads.load_append(spark.createDataFrame([(2,)], "k int"), path)
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2]
    loads.load_replace(spark.createDataFrame([(3,)], "k int"), path)
    assert [r.k for r in spark.read.parquet(path).collect()] == [3]


def test_stopped_merge_is_finished_by_the_next_one(spark, scratch_dir, monkeypatch):
    path, month = f"{scratch_dir}/root/table", F.col("month")
    merge = lambda rows: loads.merge_into_partitions(spark, spark.createDataFrame(rows, "k int, month string, v string"), path, ["k"], "p", month)
    contents = lambda: sorted((r.k, r.p, r.v) for r in spark.read.parquet(path).collect())
    merge([(1, "2026-01", "a"), (2, "2026-02", "a"), (3, "2026-03", "a")])

    def stop_between_months(rows, table, partition_col):
        # As if Spark had put the first month in place and only emptied the second.
        rows.where("_kept and p = '2026-01'").drop("_kept").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("p").parquet(table)
        rows.drop("p").limit(0).write.mode("overwrite").parquet(f"{table}/p=2026-02")
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "_replace_partitions", stop_between_months)
        with pytest.raises(RuntimeError):
            merge([(1, "2026-01", "b"), (2, "2026-02", "b")])
    assert contents() == [(1, "2026-01", "b"), (3, "2026-03", "a")]
    merge([(3, "2026-03", "c")])
    assert contents() == [(1, "2026-01", "b"), (2, "2026-02", "b"), (3, "2026-03", "c")]


def test_repair_reports_differences_and_then_nothing(spark, scratch_dir):
    path, month = f"{scratch_dir}/root/table", F.col("month")
    frame = lambda rows: spark.createDataFrame(rows, "k int, month string, v string")
    loads.merge_into_partitions(spark, frame([(1, "a", "x"), (2, "a", "x"), (None, "a", "x"), (4, "b", "x")]), path, ["k"], "p", month)
    full = frame([(1, "a", "x"), (2, "c", "y"), (3, "a", "x"), (None, "a", "y")])
    old, new = loads.repair_table(spark, full, path, "k", "p", month)
    assert {r.k for r in old.collect()} == {2, 4, None} and {r.k for r in new.collect()} == {2, 3, None}
    assert {(r.k, r.p, r.v) for r in spark.read.parquet(path).collect()} == {tuple(r) for r in full.collect()}
    old, new = loads.repair_table(spark, full, path, "k", "p", month)
    assert old.isEmpty() and new.isEmpty()
