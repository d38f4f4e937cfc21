"""Lazy silver and gold DataFrames derived from one folder of raw feeds.

``WarehouseViews`` wires the pipelines together in dependency order without writing anything, so every
report built on it is one Catalyst plan from the raw scans to the result: filters and column pruning
reach the Parquet readers. ``skyledger.plans.warehouse`` materialises the same tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import gold, silver
from skyledger.sources.feeds import RawFeeds


class WarehouseViews:
    def __init__(self, spark: SparkSession, raw_dir: str, legacy_key: bool = False):
        self.spark = spark
        self.raw = RawFeeds(spark, raw_dir)
        self.legacy_key = legacy_key

    # silver, row-wise
    @cached_property
    def payments(self) -> DataFrame:
        return silver.silver_payments(self.raw.payments)

    @cached_property
    def rates(self) -> DataFrame:
        return silver.silver_coin_change(self.raw.rates)

    @cached_property
    def check_ins(self) -> DataFrame:
        return silver.silver_check_in(self.raw.check_ins)

    @cached_property
    def updates(self) -> DataFrame:
        return silver.silver_updates(self.raw.updates)

    # silver, rebuilt
    @cached_property
    def bookings_detail(self) -> DataFrame:
        """Silver bookings plus the helper columns ``route``, ``departure_day`` and ``arrival``."""
        return silver.bookings_with_currency(self.raw.bookings, self.payments, self.legacy_key)

    @cached_property
    def bookings(self) -> DataFrame:
        return self.bookings_detail.select(*silver.SILVER_BOOKING_COLUMNS)

    @cached_property
    def schedule(self) -> DataFrame:
        return silver.silver_flight_schedule(self.raw.schedule)

    @cached_property
    def flights(self) -> DataFrame:
        return silver.silver_flights(self.raw.flights, self.bookings)

    # gold
    @cached_property
    def gold_flights(self) -> DataFrame:
        return gold.gold_flights(self.schedule, self.flights, self.updates)

    @cached_property
    def gold_booking(self) -> DataFrame:
        return gold.gold_booking(self.bookings_detail, self.check_ins, self.rates, self.payments, self.gold_flights)

    # shared derived inputs of reports
    @cached_property
    def daily_rates(self) -> DataFrame:
        """One rate per (day, currency): the smallest published value, zero included."""
        return self.rates.groupBy("change_date", "currency_type").agg(F.min("coin_value").alias("coin_value"))

    @cached_property
    def scheduled_departure(self) -> DataFrame:
        """Earliest scheduled departure per flight key."""
        return (
            self.schedule.where(F.col("flight_id").isNotNull())
            .groupBy("flight_id")
            .agg(F.min("departure_date").alias("departure"))
        )
