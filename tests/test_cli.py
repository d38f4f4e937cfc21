"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

import numpy as np

from skyledger.__main__ import available_jobs, main
from skyledger.streaming import landing


def test_every_job_is_reachable_by_name():
    names = available_jobs()
    assert "revenue_by_destination" in names and "silver_payments" in names and "warehouse_refresh" in names


def test_run_writes_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "avg")
    main(["run", "avg_price_ils", small_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["avg_price_ils"]


def test_land_replays_a_topic_log_once(spark, scratch_dir):
    # Messages made up for the test: one comes twice, one repeats a name, one isn't JSON.
    rows = [("checkin-events", 0, 0, '{"id":"1"}'), ("checkin-events", 0, 0, '{"id":"1"}'), ("checkin-events", 0, 1, '{"id":"1","id":"2"}'),
            ("status-updates", 0, 0, "no json")]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, text string")
    log = log.selectExpr("topic", "partition", "offset", "timestamp'2026-01-01' as timestamp", "cast(text as binary) as value")
    log.write.parquet(f"{scratch_dir}/log")
    for again in range(2):
        if again:
            log.write.mode("append").parquet(f"{scratch_dir}/log")
        main(["land", f"{scratch_dir}/out", "--replay", f"{scratch_dir}/log"])
        landed = spark.read.parquet(f"{scratch_dir}/out/landed")
        assert sorted((r.offset, r.payload_json) for r in landed.collect()) == [(0, '{"id":"1"}'), (1, '{"id":"1","id":"2"}')]
        assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/out/refused").collect()] == ["malformed_json"]


def test_ranges_of_offsets_stay_few():
    ranges, come = [], 0
    for batch in range(1000):
        offsets = np.array([batch * 10 + i for i in range(10)] + [batch * 10, max(batch * 10 - 7, 0)])
        new, ranges = landing.add_range(ranges, offsets)
        come += new.sum()
    assert ranges == [0, 9999] and come == 10_000
    new, ranges = landing.add_range([0, 4, 8, 9], np.array([12, 5, 3, 12]))
    assert new.tolist() == [True, True, False, False] and ranges == [0, 5, 8, 9, 12, 12]
