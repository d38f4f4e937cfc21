"""Data-quality checks and the reductions that repair what they find.

Checks count or list rows that break an expectation (keys that match nothing, copies that disagree,
late rows); repairs reduce repeated rows to one per key (latest booking version, latest check-in).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C
from skyledger.plans import silver as S



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


# --------------------------------------------------------------------------------------- key conformance

def flight_key_orphans(schedule: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, rows whose flight key is NULL or not scheduled, and their share."""
    keys = schedule.where(F.col("flight_id").isNotNull()).select("flight_id").distinct().withColumn("_hit", F.lit(True))
    parts = []
    for feed, df in feeds.items():
        parts.append(
            df.select("flight_id")
            .join(keys, "flight_id", "left")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_hit").isNull(), F.lit(1))).alias("orphans"))
            .select(F.lit(feed).alias("feed"), "rows", "orphans")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn(
        "orphan_share", F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("orphans") / F.col("rows")).cast("double")
    )


def bookings_without_payment(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.where(F.col("booking_id").isNotNull()).select("booking_id").distinct()
    return (
        bookings.join(paid, "booking_id", "left_anti")
        .groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("price").cast("decimal(20,2)").alias("price_total"))
    )


def payments_without_booking(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    known = bookings.where(F.col("booking_id").isNotNull()).select("booking_id").distinct()
    return payments.join(known, "booking_id", "left_anti").select("payment_id", "booking_id", "currency", "amount")


def check_ins_without_booking(check_ins: DataFrame, bookings: DataFrame) -> DataFrame:
    known = bookings.where(F.col("booking_id").isNotNull()).select(F.col("booking_id").cast("bigint").alias("_bk")).distinct()
    key = C.integer_text(C.trim_ws("booking_id"))
    return check_ins.join(known, key == F.col("_bk"), "left_anti").select("booking_id", "flight_id", "check_in_date")


def foreign_bookings_missing_rate(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign-currency bookings whose booking day has no rate row ('no_rate') or only zero rates
    ('zero_rate'), per currency text."""
    per_day = rates.groupBy(
        F.col("currency_type").alias("_cur"), F.col("change_date").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("coin_value") == 0, F.lit(1))).alias("_zeros"))
    foreign = bookings.where(F.col("currency_type").isNotNull() & (F.col("currency_type") != "ILS"))
    day = F.col("booking_date").cast("date").cast("timestamp_ntz")
    joined = foreign.join(
        per_day, (F.col("currency_type") == F.col("_cur")) & (day == F.col("_day")), "left"
    )
    problem = F.when(F.col("_n").isNull(), F.lit("no_rate")).when(F.col("_zeros") == F.col("_n"), F.lit("zero_rate"))
    return (
        joined.select("currency_type", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("currency_type", "problem")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


# -------------------------------------------------------------------------------------------- conflicts

def booking_id_conflicts(bookings: DataFrame) -> DataFrame:
    """Booking numbers on several silver rows: copies, distinct versions (NULLs equal) and prices."""
    return (
        bookings.groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in bookings.columns])).alias("versions"),
            F.count_distinct("price").alias("prices"),
        )
        .where(F.col("copies") > 1)
    )


def payment_reconciliation(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid amount per booking against its latest booked price, in the booking's own currency."""
    latest = bookings.groupBy("booking_id").agg(F.max(F.struct("booking_date", "price")).getField("price").alias("price"))
    paid = payments.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments")
    )
    joined = latest.join(paid, "booking_id", "left").select(
        "booking_id",
        "price",
        F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
    )
    joined = joined.withColumn("difference", (F.col("paid") - F.col("price")).cast("decimal(21,2)"))
    status = (
        F.when(F.col("payments") == 0, "unpaid")
        .when(F.col("difference").isNull(), "unknown")
        .when(F.col("difference") == 0, "paid")
        .when(F.col("difference") < 0, "under")
        .otherwise("over")
    )
    return joined.withColumn("status", status)


def gold_booking_fanout(
    gold_rows: DataFrame, bookings: DataFrame, check_ins: DataFrame, rates: DataFrame, gold_flights: DataFrame
) -> DataFrame:
    """Bookings held on several gold rows, with the row counts of each input that can fan them out."""
    from skyledger.plans.gold import check_in_pairs

    multi = gold_rows.groupBy("booking_id").agg(F.count(F.lit(1)).alias("gold_rows")).where(
        F.col("booking_id").isNotNull() & (F.col("gold_rows") > 1)
    )
    per_booking = bookings.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("booking_rows"),
        F.min(F.struct("booking_date", "currency_type", "flight_id")).alias("_first"),
    )
    pairs = check_in_pairs(check_ins).groupBy(F.col("booking_key")).agg(F.count(F.lit(1)).alias("check_ins"))
    rate_rows = rates.groupBy(F.col("currency_type").alias("_cur"), F.col("change_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("rate_rows")
    )
    flight_rows = gold_flights.groupBy(F.col("flight_id").alias("_fid")).agg(F.count(F.lit(1)).alias("flight_rows"))
    first = F.col("_first")
    out = (
        multi.join(per_booking, "booking_id", "left")
        .join(pairs, F.col("booking_id").cast("bigint") == F.col("booking_key"), "left")
        .join(
            rate_rows,
            (first.getField("currency_type") == F.col("_cur"))
            & (first.getField("booking_date").cast("date").cast("timestamp_ntz") == F.col("_day")),
            "left",
        )
        .join(flight_rows, first.getField("flight_id") == F.col("_fid"), "left")
    )
    return out.select(
        "booking_id",
        "gold_rows",
        F.coalesce("booking_rows", F.lit(0)).cast("bigint").alias("booking_rows"),
        F.coalesce("check_ins", F.lit(0)).cast("bigint").alias("check_ins"),
        F.coalesce("rate_rows", F.lit(0)).cast("bigint").alias("rate_rows"),
        F.coalesce("flight_rows", F.lit(0)).cast("bigint").alias("flight_rows"),
    )


# ------------------------------------------------------------------------------------------------ repairs

def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def latest_check_in_per_booking(check_ins: DataFrame) -> DataFrame:
    """One check-in per integer booking number: the latest, ties by smallest flight key, with the
    number of distinct check-in times the booking had."""
    keyed = check_ins.withColumn("_bk", C.integer_text(C.trim_ws("booking_id")).try_cast("int")).where(
        C.integer_text(C.trim_ws("booking_id")).isNotNull()
    )
    # min over (-time, flight_id): latest time first, then smallest flight key; NULL times sort last.
    order = F.struct(
        F.coalesce(-_micros(F.col("check_in_date")), F.lit(2**62)).alias("neg_time"),
        F.col("flight_id").alias("flight_id"),
        F.col("check_in_date").alias("check_in_date"),
    )
    return keyed.groupBy("_bk").agg(
        F.min(order).alias("_w"), F.count_distinct("check_in_date").alias("check_ins")
    ).select(
        F.col("_bk").alias("booking_id"),
        F.col("_w").getField("flight_id").alias("flight_id"),
        F.col("_w").getField("check_in_date").alias("check_in_date"),
        "check_ins",
    )


# Raw booking columns in table order; the winning copy of a booking compares arrival day, price text and
# booking time first, then the remaining columns in this order.
RAW_BOOKING_COLUMNS = [
    "date", "booking_id", "user_id", "destination", "F_N", "D_D", "passenger_count", "price", "booking_date", "batch",
]


def latest_booking_versions(raw_bookings: DataFrame) -> DataFrame:
    """One raw row per booking number (digits of the id): the latest arrival day, then the greatest
    price text, then the greatest booking time text, then the greatest remaining texts (NULL last)."""
    first = ["date", "price", "booking_date"]
    order = first + [c for c in RAW_BOOKING_COLUMNS if c not in first]
    packed = F.struct(*[F.col(c) for c in order])
    return (
        raw_bookings.groupBy(C.int_from_digits("booking_id").alias("_bk"))
        .agg(F.max(packed).alias("_w"))
        .select(*[F.col("_w").getField(c).alias(c) for c in RAW_BOOKING_COLUMNS])
    )


def deduplicate_bookings(raw_bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """The latest version of each booking, cleaned as silver bookings."""
    return S.silver_flight_booking(latest_booking_versions(raw_bookings), payments)


# ------------------------------------------------------------------------------------------- raw feeds

def raw_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Total and dropped rows per raw feed, by the required-field rules of each silver load."""
    dropped: dict[str, Column] = {
        "raw_payments": F.col("payment_id").isNull() | F.col("payment_data").isNull(),
        "raw_coin_change": F.col("date_used").isNull(),
        "raw_check_in": ~_all_not_null(["flight_number", "departure_date", "check_in_date", "check_in_time"]),
        "raw_updates": ~_all_not_null(["flight_number", "departure_date", "new_departure_date", "update_time"]),
        "raw_flight_booking": F.col("F_N").isNull()
        | F.col("D_D").isNull()
        | ~F.coalesce(C.booking_day_shape_ok("D_D"), F.lit(False)),
        "raw_flight_schedule": F.col("flightnumber").isNull() | F.col("departuredate").isNull(),
        "raw_flights": F.col("number").isNull() | (F.col("departure").isNull() & F.col("date").isNull()),
    }
    parts = [
        raw[name].agg(
            F.count(F.lit(1)).alias("total_rows"), F.count(F.when(cond, F.lit(1))).alias("dropped_rows")
        ).select(F.lit(name).alias("table_name"), "total_rows", "dropped_rows")
        for name, cond in dropped.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def scan_bronze_batches(raw_bookings: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Row counts per batch of the two batch-partitioned feeds (batch kept as text)."""
    parts = [
        df.groupBy(F.col("batch").cast("string").alias("batch")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "batch", "rows")
        for feed, df in (("bookings", raw_bookings), ("payments", raw_payments))
    ]
    return parts[0].unionByName(parts[1])


def late_arrivals_report(raw_bookings: DataFrame, raw_check_ins: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """How late each feed's kept rows land after the event they record."""

    def measure(feed: str, df: DataFrame, event: Column, arrival: Column) -> DataFrame:
        t = df.select(event.alias("event"), arrival.alias("arrival")).where(F.col("arrival").isNotNull())
        return t.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("arrival") > F.col("event") + F.expr("INTERVAL 24 HOURS"), F.lit(1))).alias("late_rows"),
            F.max(C.whole_units_between("HOUR", "event", "arrival")).alias("max_delay_hours"),
        ).select(F.lit(feed).alias("feed"), "rows", "late_rows", "max_delay_hours")

    def landed(c: str) -> Column:
        return C.trim_ws(c).try_cast("timestamp_ntz")

    bookings = S.bookings_in_shape(raw_bookings)
    check_ins = raw_check_ins.where(_all_not_null(["flight_number", "departure_date", "check_in_date", "check_in_time"]))
    updates = raw_updates.where(_all_not_null(["flight_number", "departure_date", "new_departure_date", "update_time"]))
    return reduce(
        DataFrame.unionByName,
        [
            measure("bookings", bookings, C.iso_timestamp("booking_date"), C.day_to_midnight("date")),
            measure("check_ins", check_ins, C.clock_timestamp("check_in_date", "check_in_time"), landed("ingestion_timestamp")),
            measure("updates", updates, C.iso_timestamp("update_time"), landed("ingestion_timestamp")),
        ],
    )


def high_water_skipped(first_load: DataFrame, increment: DataFrame) -> DataFrame:
    """Rows of an increment that a strict high-water load after ``first_load`` never picks up: booking
    time at or before the first load's latest booking time, or NULL. The mark is a scalar subquery."""
    mark = first_load.select(F.max("booking_date")).scalar()
    return increment.where(F.col("booking_date").isNull() | (F.col("booking_date") <= mark)).select(
        "booking_id", "booking_date", "arrival"
    )


def refund_rate_by_route(payments: DataFrame, bookings_detail: DataFrame) -> DataFrame:
    """Per route (cleaned flight number of the paid booking) and payment month: payments, refunds
    (transaction type ``refund``), the refund share and the refunded amount. A payment counts once for
    each distinct route its booking number carries (NULL when no booking matches), so repeated booking
    rows never multiply payments."""
    routes = (
        bookings_detail.where(F.col("booking_id").isNotNull())
        .select(F.col("booking_id").alias("_bk"), F.col("route").alias("flight_number"))
        .distinct()
    )
    refund = F.col("transaction_type") == "refund"
    return (
        payments.where(F.col("payment_date").isNotNull())
        .join(routes, F.col("booking_id") == F.col("_bk"), "left")
        .groupBy("flight_number", F.date_format("payment_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(refund, F.lit(1))).alias("refunds"),
            F.sum(F.when(refund, F.col("amount"))).cast("decimal(20,2)").alias("refunded_amount"),
        )
        .withColumn("refund_share", (F.col("refunds") / F.col("payments")).cast("double"))
    )


# ------------------------------------------------------------------------------------ price corrections

def booking_price_corrections(deliveries: DataFrame) -> DataFrame:
    """Each change of a booking's price between deliveries: old and new price and the days between.

    Deliveries without a readable booking number, price or day don't count, and equal ones count once.
    """
    prices = deliveries.select(
        C.int_from_digits("booking_id").alias("booking_id"), C.lenient_decimal("price", 10, 2).alias("new_price"),
        C.day_to_midnight("date").cast("date").alias("corrected_on"),
    ).dropna().distinct()
    earlier = Window.partitionBy("booking_id").orderBy("corrected_on", "new_price")
    return (
        prices.withColumn("old_price", F.lag("new_price").over(earlier))
        .withColumn("days_between", F.datediff("corrected_on", F.lag("corrected_on").over(earlier)))
        .where("new_price != old_price")
        .select("booking_id", "corrected_on", "new_price", "old_price", "days_between")
    )
