"""Models scored on held-out data, and physical plans checked for the properties that matter at scale:
no Python evaluation, no Cartesian products, broadcast rate tables, filters and columns pushed to scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import models
from skyledger.plans.views import WarehouseViews


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_propensity_scores_are_probabilities(spark, small_dir):
    scored = jobs.checkin_propensity_model(spark, small_dir)
    stats = scored.agg(F.min("checkin_probability"), F.max("checkin_probability"), F.count(F.lit(1))).first()
    assert stats[2] > 0 and 0.0 <= stats[0] <= stats[1] <= 1.0


def test_classifier_learns_a_signal(spark):
    """Made-up rows whose label follows the route and the lead time; held-out rows must rank far better than chance."""
    rows = spark.range(4000).select(
        F.concat(F.lit("R"), F.col("id") % 5).alias("route"), (F.hash("id") % 100).cast("double").alias("lead_days"), F.rand(3).alias("_u"),
    )
    chance = 1 / (1 + F.exp(-(F.when(F.col("route") == "R1", 2.0).otherwise(-1.0) + F.col("lead_days") / 30)))
    rows = rows.withColumn("label", (F.col("_u") < chance).cast("double"))
    train, test = rows.randomSplit([0.7, 0.3], seed=7)
    model = models._classifier(["route"], ["lead_days"], "label").fit(train)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    assert BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test)) >= 0.8


def test_demand_forecast_backtest_beats_zero(spark, mid_dir):
    v = WarehouseViews(spark, mid_dir)
    weekly = models.weekly_passengers(v.bookings_detail)
    last = weekly.agg(F.max("week")).first()[0]
    cut = F.date_sub(F.lit(last), 8 * 7)
    history = weekly.where(F.col("week") <= cut)
    forecast = models.demand_forecast(history, history.select(F.max("week")).scalar())
    actual = weekly.withColumnRenamed("route", "flight_number")
    joined = forecast.join(actual, ["flight_number", "week"], "left").fillna(0.0, subset=["passengers"])
    err = joined.agg(F.avg(F.abs(F.col("forecast_passengers") - F.col("passengers"))), F.avg("passengers")).first()
    assert err[0] is not None and err[0] <= err[1]
    routes = history.select("route").distinct().count()
    assert forecast.count() == 8 * routes > 0


def test_delay_risk_scores(spark, mid_dir):
    scored = jobs.delay_risk_model(spark, mid_dir).cache()
    assert scored.count() > 0
    assert scored.where((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0


def test_gold_booking_plan(spark, mid_dir):
    gold = WarehouseViews(spark, mid_dir).gold_booking
    gold.collect()
    plan = _plan(gold)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_report_plans_push_filters_and_prune_columns(spark, mid_dir):
    df = jobs.revenue_by_month(spark, mid_dir)
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(F_N), IsNotNull(D_D)" in plan
    scan = [line for line in plan.splitlines() if "raw_flight_booking" in line and "ReadSchema" in line][0]
    assert "user_id" not in scan and "destination" not in scan


def test_no_python_in_any_report_plan(spark, small_dir):
    for name in ["revenue_by_route", "user_booking_summary", "price_outliers_by_route", "booking_rate_asof",
                 "flight_margin", "payment_reconciliation", "deduplicate_bookings", "rolling_7day_revenue"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
