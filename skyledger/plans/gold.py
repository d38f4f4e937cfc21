"""Gold pipelines: the current state of every scheduled flight and booking facts in shekels.

Both are lazy DataFrame functions of silver DataFrames. The two joins keyed by booking number share one shuffle
of the bookings (same key expression), over which bookings without a number are spread evenly. Which side
to broadcast is left to the planner and to adaptive execution, which know the sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C
from skyledger.operators.relational import latest_per_key
from skyledger.plans.silver import booking_join_key

GOLD_FLIGHTS_COLUMNS = [
    "flight_id", "flight_number", "departure_date", "departure_airport", "destination_airport", "airline_name",
    "total_seats", "fuel_consumption", "fuel_price_per_liter", "crew_members", "status", "update_time",
    "new_departure_date",
]
GOLD_BOOKING_COLUMNS = [
    "booking_id", "user_id", "flight_id", "passenger_count", "original_currency_type", "booking_date",
    "check_in_date", "flight_price_ils", "num_of_payments", "checkin_to_departure_minutes",
    "from_booking_to_check_in_hours", "destination",
]



def latest_status(updates: DataFrame) -> DataFrame:
    """Each flight's most recent status event (greatest update time; ties by later new departure, then
    greater status text)."""
    return latest_per_key(
        updates.where(F.col("flight_id").isNotNull()),
        ["flight_id"],
        ["update_time", "new_departure_date", "status"],
        payload=[],
    )


def gold_flights(schedule: DataFrame, flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Every silver schedule row with its operating figures (one row per matching flights row, NULLs
    when none) and its latest status. Flights absent from the schedule do not appear."""
    ops = flights.select(
        "flight_id", "total_seats", "fuel_consumption", "fuel_price_per_liter", "crew_members"
    )
    return (
        schedule.join(ops, "flight_id", "left")
        .join(latest_status(updates), "flight_id", "left")
        .select(*GOLD_FLIGHTS_COLUMNS)
    )


def check_in_pairs(check_ins: DataFrame) -> DataFrame:
    """Distinct (id text, check-in time) pairs with ``booking_key``, the id read as an integer. Ids that
    are not integers can match no booking and are left out here (``check_in_quarantine`` keeps them),
    so they never pile up in one partition. Repeated rows are combined before any shuffle."""
    return (
        check_ins.select(
            C.integer_text(C.trim_ws("booking_id")).alias("booking_key"),
            F.col("booking_id").alias("check_in_id"),
            "check_in_date",
        )
        .where(F.col("booking_key").isNotNull())
        .distinct()
    )


def check_in_quarantine(check_ins: DataFrame) -> DataFrame:
    """Check-in rows whose booking id is not an integer; they can never join a booking."""
    return check_ins.where(C.integer_text(C.trim_ws("booking_id")).isNull()).withColumn(
        "reason", F.lit("booking_id_not_integer")
    )


def payment_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per booking number, keyed by ``booking_key`` (bigint)."""
    return (
        payments.where(F.col("booking_id").isNotNull())
        .groupBy(F.col("booking_id").cast("bigint").alias("booking_key"))
        .agg(F.count(F.lit(1)).alias("num_of_payments"))
    )


def rates_for_join(rates: DataFrame) -> DataFrame:
    return rates.select(
        F.col("currency_type").alias("rate_currency"), F.col("change_date").alias("rate_day"), "coin_value"
    )


def gold_booking(
    bookings: DataFrame,
    check_ins: DataFrame,
    rates: DataFrame,
    payments: DataFrame,
    flights: DataFrame,
    flight_columns: Sequence[str] = (),
) -> DataFrame:
    """Booking facts: price in shekels at the booking day's rate (1 when there is none), payment count,
    each distinct check-in, lead times and the scheduled destination. Several check-ins, rate rows or
    flight rows fan a booking out over several rows, exactly as the merge keys allow. ``bookings`` may
    already carry ``booking_key`` and ``num_of_payments`` (as ``bookings_with_currency`` gives them);
    otherwise they are derived here from ``payments``. ``flight_columns`` names further columns of ``flights`` to add."""
    b = bookings if "booking_key" in bookings.columns else bookings.withColumn(
        "booking_key", booking_join_key("booking_id", "booking_date")
    )
    b = b.withColumn("booking_day", F.col("booking_date").cast("date").cast("timestamp_ntz"))
    if "num_of_payments" not in b.columns:
        b = b.join(payment_counts(payments), "booking_key", "left")
    fl = flights.select(
        "flight_id",
        F.col("departure_date").alias("scheduled_departure"),
        F.col("destination_airport").alias("flight_destination"),
        *flight_columns,
    )
    r = rates_for_join(rates)
    joined = (
        b.join(check_in_pairs(check_ins).drop("check_in_id"), "booking_key", "left")
        .join(
            r,
            (F.col("currency_type") == F.col("rate_currency")) & (F.col("booking_day") == F.col("rate_day")),
            "left",
        )
        .join(fl, "flight_id", "left")
    )
    return joined.select(
        "booking_id",
        "user_id",
        "flight_id",
        "passenger_count",
        F.col("currency_type").alias("original_currency_type"),
        "booking_date",
        "check_in_date",
        C.convert_amount("price", "coin_value").alias("flight_price_ils"),
        F.coalesce(F.col("num_of_payments"), F.lit(0)).cast("bigint").alias("num_of_payments"),
        C.whole_units_between("MINUTE", "check_in_date", "scheduled_departure").alias("checkin_to_departure_minutes"),
        C.whole_units_between("HOUR", "booking_date", "check_in_date").alias("from_booking_to_check_in_hours"),
        F.col("flight_destination").alias("destination"),
        *flight_columns,
    )
