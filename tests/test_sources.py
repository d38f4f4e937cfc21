"""Declared-schema scans round-trip real files in a fresh folder; keyed reductions keep input columns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyledger.operators.relational import deduplicate, latest_per_key
from skyledger.sources import feeds


def test_scan_json_keeps_nested_object_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "payments")
    os.makedirs(path)
    # Payment lines made up for the test; the payload is a nested object declared as text.
    with open(os.path.join(path, "part.json"), "w") as fh:
        fh.write('{"payment_id": "P1-00001", "payment_date": "2026-01-01", "payment_data": {"currency": "USD"}}\n')
        fh.write('{"payment_id": "P2-00002", "payment_date": null, "payment_data": "{\\"amount\\": 5}"}\n')
    df = feeds.scan_json(spark, path, "payment_id string, payment_date string, payment_data string")
    rows = {r.payment_id: r for r in df.collect()}
    assert rows["P1-00001"].payment_data.replace(" ", "") == '{"currency":"USD"}'
    assert rows["P2-00002"].payment_date is None


def test_scan_csv_with_and_without_header(spark, scratch_dir):
    plain = os.path.join(scratch_dir, "plain")
    headed = os.path.join(scratch_dir, "headed")
    os.makedirs(plain)
    os.makedirs(headed)
    with open(os.path.join(plain, "a.csv"), "w") as fh:
        fh.write("date,number\n2026-01-01,LY001\n2026-01-02,\n")
    with open(os.path.join(headed, "a.csv"), "w") as fh:
        fh.write("date,number\n2026-01-01,LY001\n")
    schema = "date string, number string"
    rows = [tuple(r) for r in feeds.scan_csv(spark, plain, schema).collect()]
    assert rows == [("date", "number"), ("2026-01-01", "LY001"), ("2026-01-02", "")]
    assert [tuple(r) for r in feeds.scan_csv_header(spark, headed, schema).collect()] == [("2026-01-01", "LY001")]


def test_scan_parquet_with_spaced_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "check_in")
    spark.createDataFrame([("2026-01-01", "10:00", "7", "x")], "`check in date` string, `check in time` string, id string, extra string").write.parquet(path)
    df = feeds.scan_parquet(spark, path, {"check in date": "check_in_date", "check in time": "check_in_time", "id": "id"})
    assert df.columns == ["check_in_date", "check_in_time", "id"]
    assert tuple(df.first()) == ("2026-01-01", "10:00", "7")


def test_scan_batches_reads_batch_as_text_and_prunes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bookings")
    df = spark.createDataFrame([("a", "01"), ("b", "02"), ("c", "02")], "v string, batch string")
    df.write.partitionBy("batch").parquet(path)
    all_rows = feeds.scan_batches(spark, path, "v string, batch string")
    assert sorted((r.v, r.batch) for r in all_rows.collect()) == [("a", "01"), ("b", "02"), ("c", "02")]
    some = feeds.scan_batches(spark, path, "v string, batch string", batches=["02"])
    assert sorted(r.v for r in some.collect()) == ["b", "c"]
    assert "PartitionFilters: [isnotnull(batch" in some._jdf.queryExecution().executedPlan().toString()


def test_deduplicate_keeps_rows_with_nulls_and_only_input_columns(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "x", 3), (2, "y", None)], "k int, v string, o int")
    out = deduplicate(df, ["k"], [F.desc_nulls_last("o")])
    assert out.columns == ["k", "v", "o"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, None, 5), (2, "y", None)]


def test_latest_per_key_is_an_aggregate(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (None, 1, "n")], "k int, t int, v string")
    out = latest_per_key(df, ["k"], ["t", "v"], payload=[])
    assert sorted(map(tuple, out.collect()), key=str) == [(1, 2, "c"), (None, 1, "n")]
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()
