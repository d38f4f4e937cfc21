"""Streaming jobs: topic landing with restart, silver from topics, and per-flight state."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import silver
from skyledger.plans.gold import latest_status
from skyledger.sources.files import stream_parquet
from skyledger.streaming import landing
from tests.helpers import spark_rows

MESSAGE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def _messages(n_good: int):
    """Topic messages made up for the test: valid check-ins plus one of each refusal and a repeat."""
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n_good):
        payload = {"check in date": "2026-01-02", "check in time": "10:15", "id": str(i), "flight number": "LY001",
                   "DEPARTURE DATE": "2026-01-03"}
        rows.append(("checkin-events", i % 3, i, base, json.dumps(payload).encode()))
    rows += [
        ("status-updates", 0, 0, base, b"{}"),
        ("status-updates", 0, 1, base, b"[1]"),
        ("status-updates", 0, 2, base, b'{"a": 1'),
        ("status-updates", 0, 3, base, None),
        ("status-updates", 0, 4, base, b"\xff\xfe{}"),
        ("status-updates", 0, 5, base, b"{'a': 1}"),
        ("status-updates", 0, 6, base, b'{"a": 1} trailing'),
        ("crew-roster", 0, 0, base, b"{}"),
        ("checkin-events", 0, 0, base, rows[0][4]),  # the same message delivered again
    ]
    return rows


@pytest.fixture()
def topic_dir(spark, scratch_dir):
    path = os.path.join(scratch_dir, "topic_messages.parquet")
    spark.createDataFrame(_messages(4001), MESSAGE_DDL).coalesce(1).write.parquet(path)
    return scratch_dir


def test_landing_caps_files_rejects_and_resumes(spark, topic_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run():
        source = stream_parquet(spark, os.path.join(topic_dir, "topic_messages.parquet"))
        now = F.lit("2026-01-01 00:00:00.000000")
        for q in landing.land_topics(source, f"{out}/landed", f"{out}/refused", f"{out}/_checkpoints", now=now):
            q.awaitTermination()

    run()
    landed = spark.read.parquet(f"{out}/landed")
    assert landed.count() == 4002
    assert {r[0] for r in landed.select("ingestion_timestamp").distinct().collect()} == {"2026-01-01 00:00:00.000000"}
    assert {r.topic for r in landed.select("topic").distinct().collect()} == {"checkin-events", "status-updates"}
    for f in glob.glob(f"{out}/landed/**/*.parquet", recursive=True):
        assert pq.ParquetFile(f).metadata.num_rows <= landing.MAX_ROWS_PER_FILE
    reasons = {(r.topic, r.reason) for r in spark.read.parquet(f"{out}/refused").collect()}
    assert reasons == {
        ("status-updates", "not_object"), ("status-updates", "malformed_json"), ("status-updates", "null_value"),
        ("status-updates", "invalid_utf8"), ("crew-roster", "untracked_topic"),
    }
    assert spark.read.parquet(f"{out}/refused").count() == 7
    run()
    assert spark.read.parquet(f"{out}/landed").count() == 4002


def test_silver_from_topic_equals_batch_silver(spark, small_dir):
    got = spark_rows(jobs.stream_silver_check_in(spark, small_dir))
    landed = landing.kept_messages(spark.read.parquet(f"{small_dir}/topic_messages.parquet"))
    fields = landing.payload_fields(landed.where(F.col("topic") == landing.CHECK_IN_TOPIC), silver_fields())
    want = spark_rows(silver.silver_check_in(fields))
    assert got == want and sum(got.values()) > 0


def silver_fields():
    from skyledger.sources.feeds import CHECK_IN_SOURCE_FIELDS

    return CHECK_IN_SOURCE_FIELDS


def test_streaming_checkin_counts_equal_batch(spark, small_dir):
    got = spark_rows(jobs.streaming_checkin_counts(spark, small_dir))
    ci = silver.silver_check_in(spark.read.parquet(f"{small_dir}/raw_check_in.parquet"))
    want = spark_rows(
        ci.groupBy("flight_id").agg(
            F.count(F.lit(1)).alias("check_ins"), F.count_distinct("booking_id").alias("bookings"),
            F.max("check_in_date").alias("last_check_in"),
        )
    )
    assert got == want


def test_streaming_latest_status_equal_batch(spark, small_dir):
    got = {r.flight_id: (r.update_time, r.status) for r in jobs.streaming_latest_status(spark, small_dir).collect()}
    updates = silver.silver_updates(spark.read.parquet(f"{small_dir}/raw_updates.parquet"))
    want = {r.flight_id: (r.update_time, r.status) for r in latest_status(updates).collect()}
    assert got == want
