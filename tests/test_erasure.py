"""Customers erased from the feeds. All bookings, payments and check-ins here are made up."""

from __future__ import annotations

import os

from skyledger.operators import loads
from skyledger.plans.erasure import erase_from_feeds
from skyledger.sources.feeds import RawFeeds


def files(path: str) -> dict[str, set[str]]:
    """Data files of each partition folder."""
    return {d: {f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")} for d in os.listdir(path) if "=" in d}


def test_rows_of_erased_customers_go_and_other_batches_stay(spark, scratch_dir):
    feeds = {
        "raw_flight_booking": ("user_id string, booking_id string", [
            ("U50", "BK-1", "a"), ("usr-50", "2", "a"), ("7", "BK-2", "b"), ("7", "BK-3", "b"), (None, "BK-4", "b"), ("U500", "5", "b"), ("050", None, "c"),
        ]),
        "raw_booking_resends": ("user_id string, booking_id string", [("50", " BK-0001", "a"), ("7", "3", "b")]),
        "raw_payments": ("payment_id string", [("PAY1-000001", "a"), ("PAY2-000002", "a"), ("PAY3-x1", "b"), (None, "b"), ("PAY4-000003", "b")]),
        "raw_check_in": ("id string", [("0000000001", "a"), ("1", "c"), ("2", "b"), ("x", "b"), (None, "b")]),
    }
    for feed, (columns, rows) in feeds.items():
        spark.createDataFrame(rows, f"{columns}, batch string").write.partitionBy("batch").parquet(f"{scratch_dir}/{feed}.parquet")
    raw = RawFeeds(spark, scratch_dir)
    before = {feed: files(raw.path(feed)) for feed in feeds}
    asked = spark.createDataFrame([(50,), (50,), (None,), (99,)], "customer bigint")
    erase_from_feeds(raw, asked)

    left = {feed: {tuple(row)[:-1] for row in raw.table(feed).collect()} for feed in feeds}
    assert left == {
        "raw_flight_booking": {("7", "BK-2"), ("7", "BK-3"), (None, "BK-4"), ("U500", "5")},
        "raw_booking_resends": {("7", "3")},
        "raw_payments": {("PAY2-000002",), ("PAY3-x1",), (None,), ("PAY4-000003",)},
        "raw_check_in": {("2",), ("x",), (None,)},
    }
    after = {feed: files(raw.path(feed)) for feed in feeds}
    assert all(after[feed]["batch=b"] == before[feed]["batch=b"] for feed in feeds)
    assert after["raw_payments"]["batch=a"] != before["raw_payments"]["batch=a"]
    erase_from_feeds(raw, asked)
    assert {feed: files(raw.path(feed)) for feed in feeds} == after


def test_a_stopped_deletion_is_finished(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    spark.createDataFrame([(1, "a"), (2, "a"), (1, "b")], "k int, part string").write.partitionBy("part").parquet(path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "_replace_partitions", stop)
        try:
            loads.delete_keys(spark, path, spark.createDataFrame([(1,)], "k int"), "part")
        except RuntimeError:
            pass
    assert spark.read.parquet(path).count() == 3
    assert [tuple(row) for row in loads.read_merged(spark, path, "part").collect()] == [(2, "a")]
