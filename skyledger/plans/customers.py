"""Customer analytics over silver bookings: spend, profiles, cohorts, repeat routes, estimates, samples.

All per-customer figures are single ``groupBy`` aggregations, which combine map-side; no customer's rows
are ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# log2 of the number of HLL buckets: relative standard error about 0.8%, exact for small groups.
HLL_LG_K = 14


def top_users_by_spend(priced_bookings: DataFrame, n: int = 100) -> DataFrame:
    per = (
        priced_bookings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("price_ils"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
            F.count_distinct("booking_id").alias("bookings"),
        )
    )
    order = [F.desc("spend"), F.desc("bookings"), F.asc("user_id")]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "spend", "bookings"
    )


def user_booking_summary(priced_bookings: DataFrame) -> DataFrame:
    """One profile row per customer; the favourite destination is the most frequent non-empty one
    (ties: smallest text), computed inside the same aggregation."""
    dest = F.when(F.col("destination") != "", F.col("destination"))
    return (
        priced_bookings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("booking_id").alias("bookings"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            F.sum("price_ils").cast("decimal(28,2)").alias("spend"),
            F.min("booking_date").alias("first_booking"),
            F.max("booking_date").alias("last_booking"),
            F.mode(dest, deterministic=True).alias("top_destination"),
        )
    )


def user_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Monthly cohorts by first booking month with the share of each cohort booking k months later."""
    month = F.year("booking_date") * 12 + F.month("booking_date") - 1
    activity = (
        bookings.where(F.col("user_id").isNotNull() & F.col("booking_date").isNotNull())
        .select("user_id", month.alias("m"))
        .distinct()
    )
    first = activity.groupBy("user_id").agg(F.min("m").alias("cohort_m"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        activity.join(first, "user_id")
        .groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort_text = F.date_format(
        F.make_date(F.floor(F.col("cohort_m") / 12).cast("int"), (F.pmod("cohort_m", F.lit(12)) + 1).cast("int"), F.lit(1)),
        "yyyy-MM",
    )
    return active.join(sizes, "cohort_m").select(
        cohort_text.alias("cohort"),
        F.col("month_offset").cast("int"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_route_customers(bookings_detail: DataFrame, min_trips: int = 3) -> DataFrame:
    """Customers with at least ``min_trips`` distinct flights on one route, with their first and last
    departure day on it."""
    trip_day = F.when(F.col("flight_id").isNotNull(), F.col("departure_day"))
    return (
        bookings_detail.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("route").alias("flight_number"))
        .agg(
            F.count_distinct("flight_id").alias("trips"),
            F.min(trip_day).alias("first_day"),
            F.max(trip_day).alias("last_day"),
        )
        .where(F.col("trips") >= min_trips)
    )


def approx_distinct_users_by_destination(bookings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per booking destination from mergeable HLL sketches (exact while a
    group's sketch is still in its exact small-set mode), with the exact booking count."""
    return (
        bookings.where(F.col("user_id").isNotNull())
        .groupBy("destination")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("users_estimate"),
            F.count(F.lit(1)).alias("bookings"),
        )
    )


def stratified_booking_sample(bookings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of booking rows, decided per row by a seeded hash of the row's values: the same
    seed gives the same sample whatever the partitioning, and every destination stratum is sampled at
    the same rate. Needs no shuffle."""
    resolution = 1_000_000
    h = F.pmod(F.xxhash64(*[F.col(c) for c in bookings.columns], F.lit(seed)), F.lit(resolution))
    return bookings.where(h < F.lit(int(fraction * resolution)))
