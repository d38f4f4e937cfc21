"""Exchange-rate reports: day-over-day changes, missing days and the payment currency mix.

Rate tables are bounded by the calendar (a row per day and currency), so windows partitioned by
currency stay small whatever the booking volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.pricing import daily_rates
from skyledger.plans.silver import RATE_COLUMNS


def daily_rate_changes(rates: DataFrame) -> DataFrame:
    """Per currency and day (smallest value of the day, zero rates excluded): the value, the value on
    the currency's previous day and the percentage change."""
    days = daily_rates(rates).where((F.col("coin_value") != 0) & F.col("change_date").isNotNull())
    w = Window.partitionBy("currency_type").orderBy("change_date")
    prev = F.lag("coin_value").over(w)
    return days.select(
        "currency_type",
        "change_date",
        "coin_value",
        prev.alias("previous_value"),
    ).withColumn(
        "change_pct",
        ((F.col("coin_value") - F.col("previous_value")).cast("double") / F.col("previous_value").cast("double") * 100.0),
    )


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Calendar days between the first and last rate day (both currencies) on which a currency has no
    rate above zero."""
    span = rates.where(F.col("change_date").isNotNull()).agg(
        F.min("change_date").cast("date").alias("first"), F.max("change_date").cast("date").alias("last")
    )
    currencies = F.array(*[F.lit(code) for code, _ in RATE_COLUMNS])
    calendar = span.select(F.explode(currencies).alias("currency_type"), F.explode(F.sequence("first", "last")).alias("day"))
    usable = (
        rates.where(F.col("coin_value") > 0)
        .select("currency_type", F.col("change_date").cast("date").alias("day"))
        .distinct()
    )
    return calendar.join(usable, ["currency_type", "day"], "left_anti")


def currency_mix_by_month(payments: DataFrame) -> DataFrame:
    """Payments per month and cleaned currency: count, refunds and summed amount (refunds negative)."""
    from skyledger.functions.cleaning import upper_label

    return (
        payments.where(F.col("payment_date").isNotNull())
        .groupBy(F.date_format("payment_date", "yyyy-MM").alias("month"), upper_label("currency").alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("transaction_type") == "refund", F.lit(1))).alias("refunds"),
            F.sum("amount").cast("decimal(20,2)").alias("amount"),
        )
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments per month and transaction type: count, summed amount and the share of all payments of
    that month, to watch how customers pay over time."""
    per = (
        payments.where(F.col("payment_date").isNotNull())
        .groupBy(F.date_format("payment_date", "yyyy-MM").alias("month"), "transaction_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("amount"))
    )
    month_total = F.sum("payments").over(Window.partitionBy("month"))
    return per.withColumn("share", (F.col("payments") / month_total).cast("double"))


def rate_source_disagreement(rates: DataFrame) -> DataFrame:
    """Days on which a currency was published more than once with differing shekel values: copies,
    smallest and largest value, and the spread between them (largest minus smallest)."""
    return (
        rates.where(F.col("change_date").isNotNull())
        .groupBy("currency_type", "change_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("coin_value").alias("min_value"),
            F.max("coin_value").alias("max_value"),
        )
        .where((F.col("copies") > 1) & (F.col("min_value") != F.col("max_value")))
        .withColumn("spread", (F.col("max_value") - F.col("min_value")).cast("decimal(10,5)"))
    )
