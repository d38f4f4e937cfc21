"""Properties of the key and cleaning functions over generated inputs (one DataFrame per example batch)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C

days = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2099, 12, 31))
codes = st.tuples(st.sampled_from(["LY", "QZX", "VLK", "ab"]), st.integers(min_value=0, max_value=9999))


def _variants(prefix: str, number: int) -> list[str]:
    # Flight-number spellings the feeds use for one flight (made up for the test).
    return [f"{prefix}{number}", f" {prefix.lower()}-{number} ", f"{prefix} {number}", f"{prefix}/{number}"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(codes, days), min_size=1, max_size=25))
def test_every_feed_format_gives_the_same_flight_key(spark, flights):
    rows = []
    for (prefix, number), day in flights:
        for spelling in _variants(prefix, number):
            rows.append((
                spelling,
                day.isoformat(),                       # bookings, check-ins, updates (ISO)
                day.strftime("%d-%m-%Y"),              # bookings, day first
                day.strftime("%Y/%m/%d"),              # bookings, year first with slashes
                day.strftime("%d/%m/%Y"),              # schedule, day first
                f"{day.isoformat()}T12:00:00",         # flights, a time
            ))
    df = spark.createDataFrame(rows, "code string, iso string, dmy string, ymd string, sched string, ts string")
    keys = df.select(
        C.flight_key("code", C.trim_ws("iso")).alias("check_in"),
        C.flight_key("code", C.booking_day_text("dmy")).alias("booking_dmy"),
        C.flight_key("code", C.booking_day_text("ymd")).alias("booking_ymd"),
        C.flight_key(C.normalize_code("code"), C.day_text_of(C.schedule_departure("sched", F.lit("14:30")))).alias("schedule"),
        C.flight_key("code", C.timestamp_text_to_day(C.first_non_blank("ts"))).alias("flights"),
        C.normalize_code("code").alias("code1"),
        C.normalize_code(C.normalize_code("code")).alias("code2"),
    ).collect()
    for r in keys:
        assert r.check_in is not None
        assert r.check_in == r.booking_dmy == r.booking_ymd == r.schedule == r.flights
        assert r.code1 == r.code2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6 - 1), min_size=1, max_size=30))
def test_millisecond_rounding_matches_decimal_rounding(spark, micros):
    base = dt.datetime(2026, 3, 5, 10, 0, 0)
    rows = [(f"2026-03-05T10:00:00.{m:06d}",) for m in micros]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(C.iso_timestamp("v")).collect()]
    want = [base + dt.timedelta(microseconds=((m + 500) // 1000) * 1000) for m in micros]
    assert got == want
