"""A hand-computed example across the whole pipeline, on raw feeds written to a fresh folder.

All rows are made up for the test: one flight LY001 on 2026-03-05, four bookings in different id and
day formats, three payments, one rate day, a schedule listed twice, operating figures, two check-ins
and two status updates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from skyledger import jobs
from skyledger.plans import reports
from skyledger.plans.views import WarehouseViews
from skyledger.sources.feeds import RAW_SCHEMAS

FLIGHT = "17ab56d9315cef19a760fb90613e437e"

RAW = {
    "raw_flight_booking": [
        ("2026-02-01", "BK-10001", "U7", "jfk", "ly-001", "2026-03-05", "2", "100.10", "2026-02-01T09:30:00", "2026-02"),
        ("2026-02-01", "10002", "U8", "JFK", "LY001", "2026/03/05", "1", "500.00", "2026-02-01T10:00:00", "2026-02"),
        ("2026-02-02", "10003", "U9", "JFK", "LY 001", "05-03-2026", "3", "200.00", "2026-02-02T08:00:00", "2026-02"),
        ("2026-02-02", "10004", "U9", "JFK", "LY001", "NA", "1", "50.00", "2026-02-02T09:00:00", "2026-02"),
    ],
    "raw_payments": [
        ("P1-10001", "2026-02-01 09:31:00", '{"currency": "USD", "transaction_type": "card", "amount": 50.05}', "2026-02"),
        ("P2-10001", "2026-02-01 09:32:00", '{"currency": "USD", "transaction_type": "card", "amount": "50.05"}', "2026-02"),
        ("P1-10003", "2026-02-02 08:01:00", '{"currency": "EUR", "transaction_type": "card", "amount": 50}', "2026-02"),
    ],
    "raw_coin_change": [("2026-02-01", 0.27, 0.25)],
    "raw_flight_schedule": [
        ("ly001", "05/03/2026", "14:30", "tlv", "jfk", None),
        ("ly001", "05/03/2026", "14:30", "tlv", "jfk", None),
    ],
    "raw_flights": [("2026-03-05", "LY001", "2026-03-05T14:30:00", "180", "9000", "3.25", "8")],
    "raw_check_in": [
        ("2026-03-05", "11:15 AM", "10001", "LY001", "2026-03-05", "2026-03-05 11:16:00.000000"),
        ("2026-03-04", "23:05", "10002", "LY001", "2026-03-05", "2026-03-04 23:06:00.000000"),
    ],
    "raw_updates": [
        ("LY001", "2026-03-05", "delayed", "2026-03-05 15:00:00", "2026-03-05 08:00:00", "2026-03-05 08:01:00.000000"),
        ("LY001", "2026-03-05", " boarding", "2026-03-05T15:00:00", "2026-03-05T13:50:00", "2026-03-05 13:51:00.000000"),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    for name, rows in RAW.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_gold_booking(spark, example_dir):
    rows = {r.booking_id: r for r in jobs.gold_booking_job(spark, example_dir).collect()}
    assert set(rows) == {10001, 10002, 10003}
    b1, b2, b3 = rows[10001], rows[10002], rows[10003]
    assert (b1.original_currency_type, b1.flight_price_ils, b1.num_of_payments) == ("USD", Decimal("370.74"), 2)
    assert (b1.checkin_to_departure_minutes, b1.from_booking_to_check_in_hours, b1.destination) == (195, 769, "JFK")
    assert b1.check_in_date == dt.datetime(2026, 3, 5, 11, 15)
    assert (b2.original_currency_type, b2.flight_price_ils, b2.num_of_payments) == (None, Decimal("500.00"), 0)
    assert (b2.checkin_to_departure_minutes, b2.from_booking_to_check_in_hours) == (925, 757)
    assert (b3.original_currency_type, b3.flight_price_ils, b3.num_of_payments) == ("EUR", Decimal("200.00"), 1)
    assert (b3.checkin_to_departure_minutes, b3.from_booking_to_check_in_hours, b3.destination) == (None, None, "JFK")
    assert {r.flight_id for r in rows.values()} == {FLIGHT}


def test_gold_flights(spark, example_dir):
    rows = jobs.gold_flights_job(spark, example_dir).collect()
    assert len(rows) == 1
    f = rows[0]
    assert (f.flight_id, f.airline_name, f.total_seats, f.status) == (FLIGHT, "UNKNOWN", 6, "BOARDING")
    assert f.departure_date == dt.datetime(2026, 3, 5, 14, 30)


def test_reports(spark, example_dir):
    gold = WarehouseViews(spark, example_dir).gold_booking
    assert [tuple(r) for r in reports.revenue_by_destination(gold).collect()] == [("JFK", Decimal("1070.74"))]
    assert reports.avg_price_ils(gold).first()[0] == Decimal("356.91")
    assert reports.avg_days_before_trip(gold).first()[0] == pytest.approx(31.79)
    assert [tuple(r) for r in reports.payment_distribution(gold).collect()] == [(0, 1), (1, 1), (2, 1)]


def test_legacy_key_splits_revenue(spark, example_dir):
    v = WarehouseViews(spark, example_dir, legacy_key=True)
    keys = {r.booking_id: r.flight_id for r in v.bookings.collect()}
    assert keys[10003] == "c05d94ac0429da67aec41714c5acb85f"
    assert v.flights.first().total_seats == 3
    revenue = {r.destination: r.revenue for r in reports.revenue_by_destination(v.gold_booking).collect()}
    assert revenue == {"JFK": Decimal("870.74"), None: Decimal("200.00")}
