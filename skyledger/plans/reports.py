"""Revenue and booking reports.

Reports over gold bookings count every gold row (a booking fanned out over several check-ins or rate
rows counts each time). Reports over silver bookings count each booking row once and convert its price
with ``with_converted_price``. Top-N reports sort with a limit, which Spark runs as a per-partition
top-N followed by a merge of N rows per partition, never a global sort of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C


def _money(c: Column, precision: int = 28) -> Column:
    return c.cast(f"decimal({precision},2)")


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``rank``; the window only sees those rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ------------------------------------------------------------------------------------ over gold bookings

def booking_preview(gold: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` gold booking rows, for a quick look."""
    return gold.limit(n)


def revenue_by_destination(gold: DataFrame) -> DataFrame:
    """Shekel revenue per destination, highest first; the NULL destination is its own group."""
    return (
        gold.groupBy("destination")
        .agg(_money(F.sum("flight_price_ils")).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("destination"))
    )


def revenue_known_destinations(gold: DataFrame) -> DataFrame:
    """``revenue_by_destination`` without NULL destinations or revenues, for charting."""
    return revenue_by_destination(gold).where(F.col("destination").isNotNull() & F.col("revenue").isNotNull())


def avg_price_ils(gold: DataFrame) -> DataFrame:
    return gold.agg(F.round(F.avg("flight_price_ils"), 2).cast("decimal(18,2)").alias("avg_price_ils"))


def avg_days_before_trip(gold: DataFrame) -> DataFrame:
    """Mean booking-to-check-in lead in days (whole hours / 24), over rows with a check-in."""
    return gold.agg(
        F.round(F.avg("from_booking_to_check_in_hours") / F.lit(24.0), 2).cast("double").alias("avg_days_before_trip")
    )


def payment_distribution(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("num_of_payments")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy(F.asc_nulls_last("num_of_payments"))
    )


# ---------------------------------------------------------------------------------- over silver bookings

def revenue_by_airline(priced_bookings: DataFrame, schedule: DataFrame) -> DataFrame:
    """Bookings, passengers and shekel revenue per airline of the booked flight (NULL when the flight is
    not scheduled; a flight listed under two airlines counts for both)."""
    airlines = schedule.where(F.col("flight_id").isNotNull()).select("flight_id", "airline_name").distinct()
    return (
        priced_bookings.join(airlines, "flight_id", "left")
        .groupBy("airline_name")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            _money(F.sum("price_ils")).alias("revenue"),
        )
    )


def revenue_by_month(priced_bookings: DataFrame) -> DataFrame:
    return (
        priced_bookings.where(F.col("booking_date").isNotNull())
        .groupBy(F.date_format("booking_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            _money(F.sum("price_ils")).alias("revenue"),
        )
    )


def revenue_by_route(priced_bookings: DataFrame) -> DataFrame:
    """Per cleaned flight number: bookings, passengers, revenue and average converted price."""
    return (
        priced_bookings.groupBy(F.col("route").alias("flight_number"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            _money(F.sum("price_ils")).alias("revenue"),
            F.count("price_ils").alias("_priced"),
        )
        .select(
            "flight_number",
            "bookings",
            "passengers",
            "revenue",
            F.round(F.try_divide(F.col("revenue"), F.col("_priced")), 2).cast("decimal(18,2)").alias("avg_price"),
        )
    )


def top_destinations_by_passengers(bookings: DataFrame, n: int = 10) -> DataFrame:
    per = (
        bookings.where(F.col("destination").isNotNull() & (F.col("destination") != ""))
        .groupBy("destination")
        .agg(F.sum("passenger_count").cast("bigint").alias("passengers"), F.count(F.lit(1)).alias("bookings"))
    )
    order = [F.desc_nulls_last("passengers"), F.desc("bookings"), F.asc("destination")]
    return _ranked(per, order, n).select(
        F.col("rank").cast("int"), "destination", "passengers", "bookings"
    )


def busiest_departure_days(bookings_detail: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` departure days with most booked passengers (ties: more flights, then earlier day)."""
    per = (
        bookings_detail.where(F.col("departure_day").isNotNull())
        .groupBy(F.col("departure_day").alias("day"))
        .agg(F.sum("passenger_count").cast("bigint").alias("passengers"), F.count_distinct("flight_id").alias("flights"))
    )
    order = [F.desc_nulls_last("passengers"), F.desc("flights"), F.asc("day")]
    return _ranked(per, order, n).select(F.col("rank").cast("int"), "day", "passengers", "flights")


def booking_lead_time_histogram(bookings: DataFrame, departures: DataFrame) -> DataFrame:
    """Bookings per bucket of whole days from booking to the flight's earliest scheduled departure."""
    lead = C.whole_units_between("DAY", "booking_date", "departure")
    bucket = (
        F.when(lead < 0, "<0")
        .when(lead <= 6, "0-6")
        .when(lead <= 13, "7-13")
        .when(lead <= 29, "14-29")
        .when(lead <= 59, "30-59")
        .when(lead <= 89, "60-89")
        .when(lead <= 179, "90-179")
        .otherwise("180+")
    )
    return (
        bookings.where(F.col("booking_date").isNotNull())
        .join(departures, "flight_id", "inner")
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def checkin_hour_histogram(check_ins: DataFrame, departures: DataFrame) -> DataFrame:
    """Check-ins per whole hour before the flight's earliest scheduled departure (negative after it)."""
    return (
        check_ins.join(departures, "flight_id", "inner")
        .groupBy(C.whole_units_between("HOUR", "check_in_date", "departure").alias("hours_before"))
        .agg(F.count(F.lit(1)).alias("check_ins"))
    )


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def _month_text(idx: Column) -> Column:
    return F.date_format(F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1)), "yyyy-MM")


def destination_monthly_trend(bookings_detail: DataFrame) -> DataFrame:
    """Passengers per destination and departure month, with the previous calendar month's figure."""
    per = (
        bookings_detail.where(
            F.col("destination").isNotNull() & (F.col("destination") != "") & F.col("departure_day").isNotNull()
        )
        .groupBy("destination", _month_index(F.col("departure_day")).alias("m"))
        .agg(F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("bigint").alias("passengers"))
    )
    w = Window.partitionBy("destination").orderBy("m")
    prev_m = F.lag("m").over(w)
    prev_p = F.lag("passengers").over(w)
    previous = F.when(prev_m == F.col("m") - 1, prev_p).otherwise(F.lit(0)).cast("bigint")
    return per.select(
        "destination", _month_text(F.col("m")).alias("month"), "passengers", previous.alias("previous")
    ).withColumn("change", (F.col("passengers") - F.col("previous")).cast("bigint"))


def rolling_7day_revenue(priced_bookings: DataFrame) -> DataFrame:
    """Daily shekel revenue per destination with the sum over that day and the six before it."""
    daily = (
        priced_bookings.where(F.col("booking_date").isNotNull())
        .groupBy("destination", F.col("booking_date").cast("date").alias("day"))
        .agg(_money(F.coalesce(F.sum("price_ils"), F.lit(0))).alias("revenue"))
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("destination").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("destination", "day", "revenue", _money(F.sum("revenue").over(w)).alias("rolling_7d"))


def cancelled_flight_revenue(priced_bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Bookings, passengers and revenue on flights ever reported ``CANCELLED``."""
    cancelled = updates.where(F.col("status") == "CANCELLED").select("flight_id").distinct()
    return (
        priced_bookings.join(cancelled, "flight_id", "left_semi")
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            _money(F.sum("price_ils")).alias("revenue"),
        )
    )


def foreign_revenue_exposure(asof_priced: DataFrame) -> DataFrame:
    """Per month and foreign currency: bookings, foreign total, shekel total and unconverted bookings."""
    foreign = F.col("currency_type").isNotNull() & (F.col("currency_type") != "ILS")
    return (
        asof_priced.where(foreign & F.col("booking_date").isNotNull())
        .groupBy(F.date_format("booking_date", "yyyy-MM").alias("month"), "currency_type")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("price").cast("decimal(20,2)").alias("foreign_total"),
            _money(F.sum("price_ils")).alias("ils_total"),
            F.count(F.when(F.col("price_ils").isNull() & F.col("price").isNotNull(), F.lit(1))).alias("unconverted"),
        )
    )


def booking_rate_asof(asof_priced: DataFrame) -> DataFrame:
    return asof_priced.where(F.col("booking_date").isNotNull()).select(
        "booking_id",
        "currency_type",
        "booking_date",
        "rate_day",
        F.col("rate").cast("decimal(10,5)").alias("rate"),
        F.col("price_ils").cast("decimal(18,2)").alias("price_ils"),
    )
