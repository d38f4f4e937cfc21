"""Flight operations reports: fuel, load factor, margin, delays, check-in rates and schedule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C
from skyledger.plans import gold as G
from skyledger.plans import silver as S


def flight_fuel_cost(flights: DataFrame) -> DataFrame:
    """Largest exact fuel cost (litres x price per litre) per flight, with its row count."""
    cost = (F.col("fuel_consumption").cast("decimal(10,0)") * F.col("fuel_price_per_liter")).cast("decimal(21,4)")
    return (
        flights.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.max(cost).alias("fuel_cost"), F.count(F.lit(1)).alias("rows"))
    )


def flight_load_factor(raw_flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booked passengers against aircraft capacity for every flight with operating figures."""
    ops = S.flight_operations(raw_flights).where(F.col("flight_id").isNotNull())
    capacity = ops.groupBy("flight_id").agg(F.max("capacity").alias("capacity"))
    booked = S.booked_seats(bookings)
    return capacity.join(booked, "flight_id", "left").select(
        "flight_id",
        F.col("capacity").cast("int"),
        F.coalesce(F.col("booked"), F.lit(0)).cast("bigint").alias("booked"),
        F.when(F.col("capacity") != 0, F.coalesce(F.col("booked"), F.lit(0)) / F.col("capacity"))
        .cast("double")
        .alias("load_factor"),
    )


def overbooked_flights(load_factor: DataFrame) -> DataFrame:
    return load_factor.where(F.col("capacity").isNotNull() & (F.col("booked") > F.col("capacity"))).select(
        "flight_id", "capacity", "booked", (F.col("booked") - F.col("capacity")).cast("bigint").alias("excess")
    )


def flight_margin(schedule: DataFrame, priced_bookings: DataFrame, fuel_cost: DataFrame) -> DataFrame:
    """Shekel booking revenue minus fuel cost per scheduled flight (fuel cost taken as shekels)."""
    flights = schedule.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
    revenue = priced_bookings.where(F.col("flight_id").isNotNull()).groupBy("flight_id").agg(
        F.sum("price_ils").alias("revenue")
    )
    return (
        flights.join(revenue, "flight_id", "left")
        .join(fuel_cost.select("flight_id", "fuel_cost"), "flight_id", "left")
        .select(
            "flight_id",
            F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.col("fuel_cost").cast("decimal(21,4)"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("fuel_cost")).cast("decimal(31,4)"))
    )


def flight_delay_minutes(departures: DataFrame, updates: DataFrame) -> DataFrame:
    """Announced delay of each scheduled flight from its latest update (greatest update time, then
    greatest new departure, then greatest status)."""
    latest = G.latest_status(updates)
    return departures.join(latest, "flight_id", "inner").select(
        "flight_id",
        F.col("departure").alias("scheduled"),
        "status",
        "new_departure_date",
        C.whole_units_between("MINUTE", "departure", "new_departure_date").alias("delay_minutes"),
    )


def on_time_rate_by_airline(delays: DataFrame, schedule: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    airlines = schedule.where(F.col("flight_id").isNotNull()).select("flight_id", "airline_name").distinct()
    return (
        delays.join(airlines, "flight_id", "inner")
        .groupBy("airline_name")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("delay_minutes") > threshold_minutes, F.lit(1))).alias("delayed"),
        )
        .withColumn("on_time_share", (F.lit(1.0) - F.col("delayed") / F.col("flights")).cast("double"))
    )


def _checked_in_keys(check_ins: DataFrame) -> DataFrame:
    return (
        check_ins.select(C.integer_text(C.trim_ws("booking_id")).alias("booking_key"))
        .where(F.col("booking_key").isNotNull())
        .distinct()
    )


def checkin_rate_per_flight(schedule: DataFrame, bookings: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Share of each scheduled flight's distinct bookings that checked in (on any flight)."""
    scheduled = schedule.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
    pairs = (
        bookings.where(F.col("flight_id").isNotNull())
        .select("flight_id", "booking_id")
        .distinct()
        .join(scheduled, "flight_id", "left_semi")
    )
    keys = _checked_in_keys(check_ins).withColumn("_seen", F.lit(True))
    flagged = pairs.join(keys, F.col("booking_id").cast("bigint") == F.col("booking_key"), "left")
    return (
        flagged.groupBy("flight_id")
        .agg(
            F.count_distinct("booking_id").alias("bookings"),
            F.count_distinct(F.when(F.col("_seen"), F.col("booking_id"))).alias("checked_in"),
        )
        .withColumn("checkin_rate", F.try_divide(F.col("checked_in"), F.col("bookings")).cast("double"))
    )


def no_show_bookings(bookings: DataFrame, departures: DataFrame, check_ins: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Bookings on flights whose earliest departure is before ``as_of`` (default: the latest booking
    time, as a scalar subquery) and whose booking number never checked in."""
    if as_of is None:
        as_of = bookings.select(F.max("booking_date")).scalar()
    pairs = bookings.select("booking_id", "flight_id").distinct()
    gone = pairs.join(departures.where(F.col("departure") < as_of), "flight_id", "inner")
    keys = _checked_in_keys(check_ins)
    return gone.join(keys, F.col("booking_id").cast("bigint") == F.col("booking_key"), "left_anti").select(
        "booking_id", "flight_id", F.col("departure").alias("departure_date")
    )


def status_timeline(updates: DataFrame) -> DataFrame:
    """Ordered status history per flight (by update time, ties by status text)."""
    events = updates.select("flight_id", "update_time", "status").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("update_time", "status")))
    return (
        events.groupBy("flight_id")
        .agg(ordered.alias("_events"), F.min("update_time").alias("first_update"), F.max("update_time").alias("last_update"))
        .select(
            "flight_id",
            F.transform("_events", lambda e: e.getField("status")).alias("statuses"),
            F.size("_events").cast("bigint").alias("updates"),
            "first_update",
            "last_update",
        )
    )


def flights_missing_operations(schedule: DataFrame, flights: DataFrame) -> DataFrame:
    return (
        schedule.select("flight_id", "flight_number", "departure_date")
        .distinct()
        .join(flights.select("flight_id").where(F.col("flight_id").isNotNull()).distinct(), "flight_id", "left_anti")
    )


def schedule_conflicts(schedule: DataFrame) -> DataFrame:
    return (
        schedule.groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("departure_date").alias("departure_times"),
            F.count_distinct("destination_airport").alias("destinations"),
            F.count_distinct("airline_name").alias("airlines"),
        )
        .where(F.col("versions") > 1)
    )


def schedule_destination_backfill(schedule: DataFrame, bookings: DataFrame) -> DataFrame:
    """Schedule rows whose destination is ``UNKNOWN`` replaced by one row per destination the flight's
    bookings name (NULL when it has none); blanks are not ``UNKNOWN``. Duplicates removed."""
    unknown = schedule.where(F.col("destination_airport") == "UNKNOWN")
    known = schedule.where(~(F.col("destination_airport") == "UNKNOWN") | F.col("destination_airport").isNull())
    named = bookings.select("flight_id", F.col("destination").alias("_dest")).distinct()
    filled = unknown.join(named, "flight_id", "left").select(
        "flight_id", "flight_number", "departure_airport", F.col("_dest").alias("destination_airport"),
        "airline_name", "departure_date",
    )
    return known.select(*S.SILVER_SCHEDULE_COLUMNS).unionByName(filled).distinct()


# Statuses that close a flight's status history.
FINAL_STATUSES = ["DEPARTED", "CANCELLED"]


def stale_status_flights(departures: DataFrame, updates: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Flights whose earliest scheduled departure is before ``as_of`` (default: the latest update time,
    as a scalar subquery) but whose latest status is not final, i.e. a closing status event is missing."""
    if as_of is None:
        as_of = updates.select(F.max("update_time")).scalar()
    latest = G.latest_status(updates)
    return (
        departures.where(F.col("departure") < as_of)
        .join(latest, "flight_id", "inner")
        .where(~F.coalesce(F.col("status").isin(*FINAL_STATUSES), F.lit(False)))
        .select("flight_id", F.col("departure").alias("scheduled"), "status", "update_time")
    )


def route_load_factor_trend(raw_flights: DataFrame, bookings_detail: DataFrame) -> DataFrame:
    """Per route and departure week (Monday start): seats offered (summed aircraft capacity of the
    week's flights with operating figures), passengers booked on those flights, and their ratio. Both
    sides are aggregated per flight before they meet, so no booking row is joined."""
    ops = S.flight_operations(raw_flights).where(F.col("flight_id").isNotNull())
    per_flight = ops.groupBy("flight_id").agg(
        F.max("capacity").alias("capacity"),
        F.min("flight_number").alias("flight_number"),
        F.min("departure_timestamp").alias("departure"),
    )
    booked = S.booked_seats(bookings_detail)
    week = F.date_trunc("week", F.col("departure")).cast("date")
    return (
        per_flight.join(booked, "flight_id", "left")
        .where(F.col("departure").isNotNull())
        .groupBy("flight_number", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("capacity").cast("bigint").alias("seats"),
            F.sum(F.coalesce(F.col("booked"), F.lit(0))).cast("bigint").alias("booked"),
        )
        .withColumn("load_factor", F.when(F.col("seats") > 0, F.col("booked") / F.col("seats")).cast("double"))
    )
