"""Predictive models trained and scored with Spark ML: check-in propensity, delay risk, demand.

Features are built with DataFrame expressions and fitted with distributed Spark ML estimators
(logistic regression over one-hot encoded categories); the demand forecast is a per-route least-squares
trend computed from sums in one aggregation. Each function returns scored rows, never a model object,
and an ``as_of`` time separates history (training) from the open rows that are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.context import checkpoint_root
from skyledger.functions import cleaning as C


def category(c: Column | str) -> Column:
    """A categorical feature value; NULL and blank text become ``(none)`` (encoders reject empty names)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit("(none)")).otherwise(col)


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    )
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=25, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def checkin_features(priced: DataFrame, departures: DataFrame, check_ins: DataFrame) -> DataFrame:
    """One row per booking row with a scheduled flight: route, currency, weekday, hour, lead days,
    passengers, log price, and ``label`` (1 when the booking number ever checked in)."""
    keys = (
        check_ins.select(C.integer_text(C.trim_ws("booking_id")).alias("_bk"))
        .where(F.col("_bk").isNotNull())
        .distinct()
        .withColumn("_seen", F.lit(1.0))
    )
    joined = priced.join(departures, "flight_id", "inner").join(keys, F.col("booking_id").cast("bigint") == F.col("_bk"), "left")
    return joined.select(
        "booking_id",
        "flight_id",
        "departure",
        category("route").alias("route"),
        category("currency_type").alias("currency"),
        F.dayofweek("departure").cast("string").alias("weekday"),
        F.hour("departure").cast("double").alias("hour"),
        C.whole_units_between("DAY", "booking_date", "departure").cast("double").alias("lead_days"),
        F.coalesce(F.col("passenger_count"), F.lit(1)).cast("double").alias("passengers"),
        F.log1p(F.greatest(F.coalesce(F.col("price_ils").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.coalesce(F.col("_seen"), F.lit(0.0)).alias("label"),
    ).fillna(0.0, subset=["lead_days"])


def materialise(features: DataFrame) -> DataFrame:
    """Features written once to the shared checkpoint folder: model fitting makes many passes over its
    input (index, encode, one aggregation per optimiser iteration) and must not replan the whole
    feature pipeline from the raw feeds for each."""
    checkpoint_root(features.sparkSession)
    return features.checkpoint()


def _score(train: DataFrame, score: DataFrame, categorical: list[str], numeric: list[str], keys: list[str]) -> DataFrame:
    model = _classifier(categorical, numeric, "label").fit(train)
    out = model.transform(score)
    return out.select(*keys, vector_to_array("probability").getItem(1).alias("probability"))


def checkin_propensity(features: DataFrame, as_of: Column) -> DataFrame:
    """Train on bookings whose flight departed before ``as_of``; score bookings on later flights."""
    cats, nums = ["route", "currency", "weekday"], ["hour", "lead_days", "passengers", "log_price"]
    features = materialise(features)
    train = features.where(F.col("departure") < as_of)
    open_rows = features.where(F.col("departure") >= as_of)
    scored = _score(train, open_rows, cats, nums, ["booking_id", "flight_id", "departure"])
    return scored.withColumnRenamed("probability", "checkin_probability")


def delay_features(schedule: DataFrame, delays: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    """One row per scheduled flight: route, airline, weekday, hour, and ``label`` (1 when its latest
    update announces a delay over the threshold; NULL when it has no update)."""
    flights = schedule.where(F.col("flight_id").isNotNull()).groupBy("flight_id").agg(
        F.min("departure_date").alias("departure"),
        F.min("flight_number").alias("route"),
        F.min("departure_airport").alias("origin"),
        F.min("airline_name").alias("airline"),
    )
    labelled = flights.join(delays.select("flight_id", "delay_minutes"), "flight_id", "left")
    return labelled.select(
        "flight_id",
        "departure",
        category("route").alias("route"),
        category("origin").alias("origin"),
        category("airline").alias("airline"),
        F.dayofweek("departure").cast("string").alias("weekday"),
        F.hour("departure").cast("double").alias("hour"),
        F.when(F.col("delay_minutes").isNotNull(), (F.col("delay_minutes") > threshold_minutes).cast("double")).alias("label"),
    )


def delay_risk(features: DataFrame, as_of: Column) -> DataFrame:
    """Train on flights with a status update that departed before ``as_of``; score flights departing later."""
    cats, nums = ["route", "origin", "airline", "weekday"], ["hour"]
    features = materialise(features)
    train = features.where(F.col("label").isNotNull() & (F.col("departure") < as_of))
    upcoming = features.where(F.col("departure") >= as_of)
    scored = _score(train, upcoming, cats, nums, ["flight_id", "departure", "route", "airline"])
    return scored.withColumnRenamed("probability", "delay_probability")


def weekly_passengers(bookings_detail: DataFrame) -> DataFrame:
    """Passengers booked per route and booking week (weeks start on Monday). Booking weeks, unlike
    departure weeks, are complete up to the latest booking, so the series is not cut off at its end."""
    week = F.date_trunc("week", F.col("booking_date")).cast("date")
    return (
        bookings_detail.where(F.col("booking_date").isNotNull())
        .groupBy("route", week.alias("week"))
        .agg(F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("double").alias("passengers"))
    )


def demand_forecast(weekly: DataFrame, last_week: Column, horizon: int = 8, history_weeks: int = 26) -> DataFrame:
    """Per route, a least-squares line through weekly passengers of the ``history_weeks`` weeks up to
    ``last_week`` (weeks without bookings count as 0, so a route without recent bookings is
    forecast at 0), extended ``horizon`` weeks ahead and floored at 0.
    The line comes from five sums per route, so the whole fit is one aggregation."""
    t = (F.datediff(F.col("week"), last_week) / 7).cast("double")
    recent = (t <= 0) & (t > -history_weeks)
    hist = weekly.select("route", t.alias("t"), F.when(recent, F.col("passengers")).otherwise(0.0).alias("passengers"))
    n = float(history_weeks)
    # Sums over the full window, zero weeks included: sum t and sum t^2 over t = -(n-1)..0.
    sum_t = -sum(range(history_weeks))
    sum_tt = sum(i * i for i in range(history_weeks))
    fit = hist.groupBy("route").agg(F.sum("passengers").alias("sy"), F.sum(F.col("t") * F.col("passengers")).alias("sty"))
    slope = (F.lit(n) * F.col("sty") - F.lit(float(sum_t)) * F.col("sy")) / F.lit(n * sum_tt - sum_t * sum_t)
    intercept = (F.col("sy") - slope * F.lit(float(sum_t))) / F.lit(n)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead")
    return fit.select("route", slope.alias("slope"), intercept.alias("intercept"), ahead).select(
        F.col("route").alias("flight_number"),
        F.date_add(last_week, F.col("weeks_ahead") * 7).alias("week"),
        F.col("weeks_ahead").cast("int"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("weeks_ahead")).alias("forecast_passengers"),
    )
