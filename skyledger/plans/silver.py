"""Silver pipelines: raw feeds cleaned into typed tables that share a flight key.

Each function takes raw DataFrames and returns a lazy DataFrame with a fixed column list; loading is
separate (see ``skyledger.plans.warehouse``). Row-wise tables (payments, rates, check-ins, updates) are
pure projections and filters, so they can be appended batch by batch or run on a stream. Bookings and
flights embed aggregates of other tables and the schedule removes duplicates, so those are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C
from skyledger.functions.json import is_complete_json, json_scalar_text, parse_wrapped, payload_of
from skyledger.operators.relational import require_fields

SILVER_PAYMENTS_COLUMNS = ["payment_id", "booking_id", "payment_date", "currency", "transaction_type", "amount"]
SILVER_RATES_COLUMNS = ["change_date", "currency_type", "coin_value"]
SILVER_CHECK_IN_COLUMNS = ["flight_id", "booking_id", "check_in_date"]
SILVER_UPDATES_COLUMNS = ["flight_id", "status", "new_departure_date", "update_time"]
SILVER_BOOKING_COLUMNS = [
    "booking_id", "user_id", "flight_id", "destination", "passenger_count", "price", "booking_date",
    "currency_type",
]
SILVER_SCHEDULE_COLUMNS = [
    "flight_id", "flight_number", "departure_airport", "destination_airport", "airline_name", "departure_date",
]
SILVER_FLIGHTS_COLUMNS = [
    "flight_id", "flight_number", "departure_timestamp", "total_seats", "fuel_consumption",
    "fuel_price_per_liter", "crew_members",
]

# Currencies carried by the daily rate feed, with the raw column holding foreign units per shekel.
RATE_COLUMNS = [("USD", "ILS_to_USD"), ("EUR", "ILS_to_EUR")]


# ---------------------------------------------------------------------------------------------- payments

def payment_candidates(raw: DataFrame) -> DataFrame:
    """Rows with an id and a payload, with the payload parsed once (inside a wrapper object that also
    proves nothing follows the JSON value). Both ``silver_payments`` and ``payments_quarantine`` can
    start from these rows, so a load that writes both parses each payload once."""
    return require_fields(raw, ["payment_id", "payment_data"]).withColumn("_wrapped", parse_wrapped("payment_data"))


def _candidates(df: DataFrame) -> DataFrame:
    return df if "_wrapped" in df.columns else payment_candidates(df)


def silver_payments(raw: DataFrame, id_width: int = 5, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed payments: the booking number is the last ``id_width`` characters of the payment id, the
    time is rounded to milliseconds and the JSON payload gives currency, transaction type and amount.
    Rows whose payload is not valid JSON are left out (see ``payments_quarantine``). ``carry`` names raw
    columns (such as ``batch``) to keep after the silver columns. ``raw`` may also be the output of
    ``payment_candidates``."""
    parsed = payload_of(F.col("_wrapped"))
    return (
        _candidates(raw)
        .where(is_complete_json("payment_data", F.col("_wrapped")))
        .select(
            F.col("payment_id"),
            C.int_from_suffix("payment_id", id_width).alias("booking_id"),
            C.iso_timestamp("payment_date").alias("payment_date"),
            json_scalar_text(parsed, "currency", "payment_data").alias("currency"),
            json_scalar_text(parsed, "transaction_type", "payment_data").alias("transaction_type"),
            json_scalar_text(parsed, "amount", "payment_data").try_cast("decimal(10,2)").alias("amount"),
            *[F.col(c) for c in carry],
        )
    )


def payments_quarantine(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw payment rows held back from silver because their payload is not valid JSON."""
    return (
        _candidates(raw)
        .where(~is_complete_json("payment_data", F.col("_wrapped")))
        .select(
            "payment_id", "payment_date", "payment_data", F.lit("malformed_json").alias("reason"),
            *[F.col(c) for c in carry],
        )
    )


# ------------------------------------------------------------------------------------------------- rates

def silver_coin_change(raw: DataFrame) -> DataFrame:
    """One row per day and currency with shekels per foreign unit; NULL rates give no row and days
    published twice keep both rows."""
    pairs = F.array(*[F.struct(F.lit(code).alias("currency_type"), F.col(col).alias("rate")) for code, col in RATE_COLUMNS])
    return (
        require_fields(raw, ["date_used"])
        .select(C.day_to_midnight("date_used").alias("change_date"), F.inline(pairs))
        .where(F.col("rate").isNotNull())
        .select("change_date", "currency_type", C.invert_rate("rate").alias("coin_value"))
    )


# --------------------------------------------------------------------------------------------- check-ins

def silver_check_in(raw: DataFrame) -> DataFrame:
    """Check-ins keyed by flight; the day and clock text become one timestamp. The booking id stays
    text, so ``0042`` and ``42`` remain distinct here."""
    required = ["flight_number", "departure_date", "check_in_date", "check_in_time"]
    return require_fields(raw, required).select(
        C.flight_key("flight_number", C.trim_ws("departure_date")).alias("flight_id"),
        F.col("id").alias("booking_id"),
        C.clock_timestamp("check_in_date", "check_in_time").alias("check_in_date"),
    )


# ----------------------------------------------------------------------------------------------- updates

def silver_updates(raw: DataFrame) -> DataFrame:
    """Status events keyed by flight, with cleaned status text and millisecond times. Events without a
    new departure time are dropped whatever their status."""
    required = ["flight_number", "departure_date", "new_departure_date", "update_time"]
    return require_fields(raw, required).select(
        C.flight_key("flight_number", C.trim_ws("departure_date")).alias("flight_id"),
        C.upper_label("status").alias("status"),
        C.iso_timestamp("new_departure_date").alias("new_departure_date"),
        C.iso_timestamp("update_time").alias("update_time"),
    )


# ---------------------------------------------------------------------------------------------- bookings

def payment_summary(payments: DataFrame) -> DataFrame:
    """Per booking number (``booking_key``, bigint): the paid currency (smallest non-NULL text) and
    the number of payment rows. One aggregation serves both the silver and the gold bookings."""
    return (
        payments.where(F.col("booking_id").isNotNull())
        .groupBy(F.col("booking_id").cast("bigint").alias("booking_key"))
        .agg(F.min("currency").alias("currency_type"), F.count(F.lit(1)).alias("num_of_payments"))
    )


def bookings_in_shape(raw: DataFrame) -> DataFrame:
    """Raw booking rows the silver load keeps: flight number and a departure day in an accepted shape."""
    return require_fields(raw, ["F_N", "D_D"]).where(C.booking_day_shape_ok("D_D"))


def clean_bookings(raw: DataFrame, legacy_key: bool = False) -> DataFrame:
    """Typed booking rows before the currency is attached, with helper columns ``route`` (cleaned
    flight number), ``departure_day`` (date of the flight key's day) and ``arrival`` (landing day text)."""
    day = C.booking_day_text("D_D", legacy_key)
    return bookings_in_shape(raw).select(
        C.int_from_digits("booking_id").alias("booking_id"),
        C.int_from_digits("user_id").alias("user_id"),
        C.flight_key("F_N", day).alias("flight_id"),
        C.upper_label("destination").alias("destination"),
        C.strict_int("passenger_count").alias("passenger_count"),
        C.lenient_decimal("price", 10, 2).alias("price"),
        C.iso_timestamp("booking_date").alias("booking_date"),
        C.normalize_code("F_N").alias("route"),
        C.booking_day_text("D_D").try_cast("date").alias("departure_day"),
        F.col("date").alias("arrival"),
    )


def booking_join_key(booking_id: str, other: str) -> Column:
    """The booking number for joins. Bookings without one get negative numbers, which no payment or check-in has,
    from another column, so that they spread over all tasks instead of meeting in one."""
    return F.coalesce(F.col(booking_id).cast("bigint"), -(F.lit(1 << 40) + F.pmod(F.xxhash64(other), F.lit(1 << 40))))


def bookings_with_currency(raw: DataFrame, payments: DataFrame, legacy_key: bool = False) -> DataFrame:
    """``clean_bookings`` with ``currency_type`` (NULL when unpaid) and ``num_of_payments`` from the
    booking's payments, plus ``booking_key``, the booking number as the bigint join key that the gold
    joins by booking number reuse, so bookings are shuffled by booking number only once."""
    b = clean_bookings(raw, legacy_key)
    b = b.withColumn("booking_key", booking_join_key("booking_id", "booking_date"))
    joined = b.join(payment_summary(payments), "booking_key", "left")
    return joined.withColumn("num_of_payments", F.coalesce(F.col("num_of_payments"), F.lit(0)).cast("bigint"))


def silver_flight_booking(raw: DataFrame, payments: DataFrame, legacy_key: bool = False) -> DataFrame:
    """Silver bookings: digits-only ids, flight key from the cleaned flight number and departure day,
    trimmed labels, lenient numbers, millisecond booking time and the currency paid in."""
    return bookings_with_currency(raw, payments, legacy_key).select(*SILVER_BOOKING_COLUMNS)


# ---------------------------------------------------------------------------------------------- schedule

def silver_flight_schedule(raw: DataFrame) -> DataFrame:
    """Conformed schedule: one departure timestamp, cleaned code and airports, flight key, and
    whole-row duplicates removed (a flight can still keep several differing rows)."""
    departure = C.schedule_departure("departuredate", "departuretime")
    code = C.normalize_code("flightnumber")
    return (
        require_fields(raw, ["flightnumber", "departuredate"])
        .select(
            C.flight_key(code, C.day_text_of(departure)).alias("flight_id"),
            code.alias("flight_number"),
            C.upper_label("departure", "UNKNOWN").alias("departure_airport"),
            C.upper_label("destination", "UNKNOWN").alias("destination_airport"),
            C.upper_label("airline", "UNKNOWN").alias("airline_name"),
            departure.alias("departure_date"),
        )
        .distinct()
    )


# ----------------------------------------------------------------------------------------------- flights

def flight_operations(raw: DataFrame) -> DataFrame:
    """Raw operating-figure rows keyed by flight, before booked seats are attached; ``capacity`` keeps
    the aircraft's seat count for load-factor reports."""
    day = C.timestamp_text_to_day(C.first_non_blank("departure", "date"))
    code = C.normalize_code("number")
    return require_fields(raw, ["number"], any_of=["departure", "date"]).select(
        C.flight_key(code, day).alias("flight_id"),
        code.alias("flight_number"),
        C.day_to_midnight(day).alias("departure_timestamp"),
        C.strict_int("fuel_consumption").alias("fuel_consumption"),
        C.lenient_decimal("fuel_price_per_liter", 10, 4).alias("fuel_price_per_liter"),
        C.strict_int("crew_members").alias("crew_members"),
        C.strict_int("total_seats").alias("capacity"),
    )


def booked_seats(bookings: DataFrame) -> DataFrame:
    """Passengers booked per flight (NULL counts ignored, repeated rows counted)."""
    return (
        bookings.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.sum("passenger_count").alias("booked"))
    )


def silver_flights(raw: DataFrame, bookings: DataFrame) -> DataFrame:
    """Operating figures per flight row with ``total_seats`` = passengers booked on the flight (0 if
    none); the aircraft capacity is not used here."""
    return (
        flight_operations(raw)
        .join(booked_seats(bookings), "flight_id", "left")
        .select(
            "flight_id",
            "flight_number",
            "departure_timestamp",
            F.coalesce(F.col("booked"), F.lit(0)).cast("bigint").alias("total_seats"),
            "fuel_consumption",
            "fuel_price_per_liter",
            "crew_members",
        )
    )
