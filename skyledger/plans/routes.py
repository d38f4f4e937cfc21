"""Per-route price statistics: outliers, quantile estimates and heavy routes.

A route (cleaned flight number) can carry a large share of all bookings, so no per-route work is done
by a window or a shuffle keyed only by route: statistics are partial aggregates merged per route, and
the per-route result (one row per route) is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def unit_prices(priced_bookings: DataFrame) -> DataFrame:
    """Converted price per passenger for rows with a price and at least one passenger."""
    return priced_bookings.where(F.col("price_ils").isNotNull() & (F.col("passenger_count") > 0)).select(
        "booking_id",
        F.col("route").alias("flight_number"),
        (F.col("price_ils").cast("double") / F.col("passenger_count")).alias("unit_price"),
    )


def price_outliers_by_route(priced_bookings: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Bookings whose unit price lies more than ``z_limit`` population standard deviations from their
    route's mean unit price."""
    units = unit_prices(priced_bookings)
    stats = units.groupBy("flight_number").agg(F.avg("unit_price").alias("_m"), F.stddev_pop("unit_price").alias("_s"))
    z = (F.col("unit_price") - F.col("_m")) / F.col("_s")
    return (
        units.join(stats, "flight_number")
        .where((F.col("_s") > 0) & (F.abs(F.col("unit_price") - F.col("_m")) > F.lit(z_limit) * F.col("_s")))
        .select("booking_id", "flight_number", "unit_price", z.alias("z"))
    )


def approx_price_quantiles_by_route(priced_bookings: DataFrame) -> DataFrame:
    """Per route: unit-price count and estimated 50th, 90th and 99th percentiles (mergeable sketch)."""
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        unit_prices(priced_bookings)
        .groupBy("flight_number")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("flight_number", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def heavy_routes(bookings_detail: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all booking rows, with counts combined
    map-side per route and the total as a scalar subquery."""
    per = bookings_detail.groupBy(F.col("route").alias("flight_number")).agg(F.count(F.lit(1)).alias("bookings_estimate"))
    total = bookings_detail.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("bookings_estimate") >= F.lit(share) * total)
