"""Refunds, rebooking, price corrections and JSON fields on hand-made rows, and reports that summarise gold bookings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.json import json_scalar_text, parse_wrapped, payload_of
from skyledger.plans import quality
from skyledger.plans.views import WarehouseViews

T = dt.datetime
UPDATES = [
    ("gone", "CANCELLED", T(2026, 1, 2), T(2026, 1, 1)), ("gone", "DELAYED", T(2026, 1, 2), T(2025, 12, 31)),
    ("back", "CANCELLED", T(2026, 1, 2), T(2026, 1, 1)), ("back", "BOARDING", T(2026, 1, 2), T(2026, 1, 2)),
]
UPDATE_TYPES = "flight_id string, status string, new_departure_date timestamp_ntz, update_time timestamp_ntz"


def test_booking_price_corrections(spark):
    rows = [
        ("BK-1", "99.50", "2026-01-01"), ("1", " 99.5 ", "2026-01-03"), ("bk1", "80", "2026-01-10"), ("bk1", "80", "2026-01-10"),
        ("1", "99.50", "2026-01-10"), ("1", "n/a", "2026-01-11"), ("1", "5", None), ("2", "7", "2026-01-01"),
    ]
    got = quality.booking_price_corrections(spark.createDataFrame(rows, "booking_id string, price string, date string")).collect()
    assert sorted((r.booking_id, r.corrected_on.day, str(r.old_price), str(r.new_price), r.days_between) for r in got) == [
        (1, 10, "80.00", "99.50", 0), (1, 10, "99.50", "80.00", 7),
    ]


def test_json_fields_keep_their_text(spark):
    texts = ['{"a": 1.50}', '{"a": true}', '{"a": "1.50 "}', '{"a": {"b": 1}}', '{"a": null}', '{"b": 1}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, j string").orderBy("i")
    got = rows.select(json_scalar_text(payload_of(parse_wrapped("j")), "a", "j").alias("a")).collect()
    assert [r.a for r in got] == ["1.50", "true", "1.50 ", None, None, None]


def test_gold_booking_summaries(spark, odd_dir):
    gold = WarehouseViews(spark, odd_dir).gold_booking.cache()
    preview = jobs.booking_preview(spark, odd_dir)
    assert preview.count() == 10 and preview.exceptAll(gold.select(*preview.columns)).count() == 0
    several = gold.where("booking_id is not null").groupBy("booking_id").count().where("count > 1")
    fanned = jobs.gold_booking_fanout(spark, odd_dir).where("booking_id is not null")
    assert {r.booking_id for r in fanned.collect()} == {r.booking_id for r in several.collect()}
    single = jobs.gold_booking_one_row(spark, odd_dir).where("booking_id is not null").select("booking_id")
    latest = jobs.deduplicate_bookings(spark, odd_dir).where("booking_id is not null").select("booking_id")
    assert latest.count() > 0 and single.exceptAll(latest).count() == latest.exceptAll(single).count() == 0


def test_warehouse_from_topics_resumes(spark, small_dir, scratch_dir):
    from skyledger.plans import silver
    from skyledger.plans.warehouse import ALL_TABLES, Warehouse
    from skyledger.sources.feeds import CHECK_IN_SOURCE_FIELDS
    from skyledger.streaming import landing
    from tests.helpers import spark_rows

    held = []
    for _ in range(2):
        jobs._land(spark, small_dir, scratch_dir)
        wh = Warehouse(spark, small_dir, scratch_dir, landing.landed_feeds(f"{scratch_dir}/landed"))
        wh.refresh()
        held.append({name: spark_rows(wh.read(name)) for name in ALL_TABLES})
    assert held[0] == held[1]
    messages = landing.kept_messages(spark.read.parquet(f"{small_dir}/topic_messages.parquet")).where(F.col("topic") == landing.CHECK_IN_TOPIC)
    expected = silver.silver_check_in(landing.payload_fields(messages, CHECK_IN_SOURCE_FIELDS))
    assert held[0]["silver_check_in"] == spark_rows(expected) and sum(held[0]["silver_check_in"].values()) > 0


def test_landed_payloads_are_parsed_once(spark):
    """However many fields the silver load requires, a payload isn't parsed again for each."""
    from skyledger.plans import silver
    from skyledger.sources.feeds import CHECK_IN_SOURCE_FIELDS
    from skyledger.streaming import landing

    landed = spark.range(1).select(F.col("id").cast("string").alias("payload_json"), F.lit("").alias("ingestion_timestamp"))
    plan = silver.silver_check_in(landing.payload_fields(landed, CHECK_IN_SOURCE_FIELDS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
