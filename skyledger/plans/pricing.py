"""Shekel prices of bookings: the same-day rate rule and the as-of rule.

Rate tables hold one row per day and currency, so they are bounded by the calendar rather than by
booking volume; adaptive execution broadcasts them once their size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import cleaning as C



def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per (day, currency): the smallest value published that day, zero included."""
    return rates.groupBy("change_date", "currency_type").agg(F.min("coin_value").alias("coin_value"))


def with_converted_price(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``price_ils``: price times the booking day's rate for its currency (the smallest when the
    day has several, 1 when it has none), rounded half up to 2 places."""
    r = daily_rates(rates).select(
            F.col("change_date").alias("_rate_day"),
            F.col("currency_type").alias("_rate_currency"),
            F.col("coin_value").alias("_rate"),
        )
    day = F.col("booking_date").cast("date").cast("timestamp_ntz")
    joined = bookings.join(
        r, (F.col("currency_type") == F.col("_rate_currency")) & (day == F.col("_rate_day")), "left"
    )
    return joined.withColumn("price_ils", C.convert_amount("price", "_rate")).drop("_rate_day", "_rate_currency", "_rate")


def asof_rate_table(rates: DataFrame) -> DataFrame:
    """For every currency and every calendar day between its first and last usable rate: the latest day
    on or before it with a rate above zero, and the smallest such rate on that day. Bounded by the
    calendar, so it is small whatever the booking volume."""
    usable = (
        rates.where((F.col("coin_value") > 0) & F.col("change_date").isNotNull())
        .groupBy("currency_type", F.col("change_date").cast("date").alias("rate_date"))
        .agg(F.min("coin_value").alias("rate"))
    )
    spans = usable.groupBy("currency_type").agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
    calendar = spans.select(
        "currency_type", "last", F.explode(F.sequence("first", "last")).alias("day")
    )
    w = Window.partitionBy("currency_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(
        usable.withColumnRenamed("rate_date", "day").withColumn("rate_day", F.col("day")),
        ["currency_type", "day"],
        "left",
    )
    return filled.select(
        "currency_type",
        "day",
        "last",
        F.last("rate_day", ignorenulls=True).over(w).alias("rate_day"),
        F.last("rate", ignorenulls=True).over(w).alias("rate"),
    )


def with_asof_price(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``rate_day``, ``rate`` and ``price_ils`` by the as-of rule: the latest usable rate of the
    booking's exact currency text on or before its booking day. Shekel and NULL currencies keep the
    price; a foreign booking with no earlier rate gets NULL."""
    table = asof_rate_table(rates)
    spans = table.groupBy("currency_type").agg(F.max("last").alias("_last")).withColumnRenamed("currency_type", "_cur")
    foreign = F.col("currency_type").isNotNull() & (F.col("currency_type") != F.lit("ILS"))
    b = bookings.withColumn("_day", F.col("booking_date").cast("date"))
    b = b.join(spans, foreign & (F.col("currency_type") == F.col("_cur")), "left").withColumn(
        "_key_day", F.least(F.col("_day"), F.col("_last"))
    )
    t = table.select(
        F.col("currency_type").alias("_t_cur"),
        F.col("day").alias("_t_day"),
        F.col("rate_day").cast("timestamp_ntz").alias("rate_day"),
        F.col("rate"),
    )
    joined = b.join(t, (F.col("currency_type") == F.col("_t_cur")) & (F.col("_key_day") == F.col("_t_day")), "left")
    price_ils = F.when(~foreign, F.col("price").cast("decimal(18,2)")).when(
        F.col("rate").isNotNull(), F.round(F.col("price") * F.col("rate"), 2).cast("decimal(18,2)")
    )
    return joined.withColumn("price_ils", price_ils).drop("_day", "_cur", "_last", "_key_day", "_t_cur", "_t_day")
