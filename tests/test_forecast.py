"""Forecasts recover known signals, respect floors and intervals, and agree across call paths."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callcast.operators import forecast, forecast_models
from callcast.operators.forecast import forecast_additive, forecast_horizon, forecast_interval, forecast_series
from callcast.plans import folder
from callcast.plans.forecast_sql import forecast_sql

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)  # a Monday
HOURS = 24 * 28


def signal(h: int) -> float:
    """A trend plus a daily cycle plus a weekend bump (made-up demand)."""
    hour_of_day = h % 24
    weekend = 1.5 if (h // 24) % 7 >= 5 else 0.0
    return 4.0 + 0.002 * h + 2.0 * math.sin(2 * math.pi * hour_of_day / 24) + weekend


@pytest.fixture(scope="module")
def gold(spark):
    rows = []
    for key in (("D1", "P1"), ("D2", "P3")):
        for h in range(HOURS):
            rows.append((key[0], key[1], START + dt.timedelta(hours=h), round(signal(h) + (0.5 if key[0] == "D2" else 0))))
    return spark.createDataFrame(rows, "council_district string, priority string, called_at_hour timestamp, call_count long")


def test_horizon_is_a_date_seven_days_on(spark, gold):
    last = START + dt.timedelta(hours=HOURS - 1)
    assert forecast_horizon(gold).first()[0] == (last.date() + dt.timedelta(days=7))
    fc = forecast_series(gold)
    assert fc.count() == 2 * 24 * 6  # a last hour of 23:00 leaves six whole days
    first = fc.agg(F.min("called_at_hour")).first()[0].replace(tzinfo=dt.timezone.utc)
    assert first == START + dt.timedelta(hours=HOURS)


def test_linear_weekly_recovers_a_weekly_signal(spark, gold):
    fc = forecast_series(gold).where("council_district = 'D1'").collect()
    errors = []
    for r in fc:
        h = round((r.called_at_hour.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600)
        errors.append(abs(r.call_count_forecast - signal(h)))
    assert sum(errors) / len(errors) < 0.6


def test_additive_model_recovers_the_signal(spark, gold):
    fc = forecast_additive(gold).where("council_district = 'D1'").collect()
    assert len(fc) == 24 * 6
    errors = []
    for r in fc:
        h = round((r.called_at_hour.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600)
        errors.append(abs(r.call_count_forecast - signal(h)))
    assert sum(errors) / len(errors) < 0.8


def test_floor_and_interval_order(spark):
    rows = [("D1", "P5", START + dt.timedelta(hours=h), 3 if h < 100 else 0) for h in range(300)]
    gold = spark.createDataFrame(rows, "council_district string, priority string, called_at_hour timestamp, call_count long")
    out = forecast_interval(gold).collect()
    assert out and all(r.call_count_forecast >= 0 for r in out)
    assert all(r.call_count_forecast_lower <= r.call_count_forecast <= r.call_count_forecast_upper for r in out)
    unfloored = forecast_series(gold, floor=None).agg(F.min("call_count_forecast")).first()[0]
    assert unfloored < 0


def test_single_row_series_uses_its_mean(spark):
    gold = spark.createDataFrame([("D1", "P1", START, 4)], "council_district string, priority string, called_at_hour timestamp, call_count long")
    out = forecast_interval(gold).collect()
    assert {r.call_count_forecast for r in out} == {4.0}
    assert all(r.call_count_forecast_lower == r.call_count_forecast_upper == 4.0 for r in out)


def test_partitioning_does_not_change_the_forecast(spark, gold):
    a = sorted(forecast_series(gold).collect())
    b = sorted(forecast_series(gold.repartition(7, "called_at_hour")).collect())
    assert a == b


def test_sql_table_function_agrees_with_the_dataframe_forecast(spark, gold):
    native = {(r[0], r[1], r[2]): r[3] for r in forecast_series(gold).collect()}
    called = {(r[0], r[1], r[2]): r[3] for r in forecast_sql(spark, gold).collect()}
    assert native.keys() == called.keys()
    assert max(abs(native[k] - called[k]) for k in native) <= 0.0100001
    with_interval = forecast_sql(spark, gold, parameters={"global_floor": 0, "prediction_interval_width": 0.9})
    assert "call_count_forecast_upper" in with_interval.columns


def test_backtest_scores_both_models_on_the_held_out_week(spark, gold):
    from callcast.operators.forecast import forecast_accuracy

    rows = forecast_accuracy(gold, holdout_days=7).collect()
    assert sorted((r.council_district, r.model) for r in rows) == [
        ("D1", "additive"), ("D1", "linear_weekly"), ("D2", "additive"), ("D2", "linear_weekly")]
    assert all(r.hours == 24 * 7 for r in rows)
    assert all(r.mae < 1.0 for r in rows)
    held_out = gold.where(F.col("called_at_hour") >= START + dt.timedelta(hours=HOURS - 168))
    d1_total = held_out.where("council_district = 'D1'").agg(F.sum("call_count")).first()[0]
    assert all(r.actual_total == d1_total for r in rows if r.council_district == "D1")


def test_additive_forecast_isn_t_bent_by_a_year_without_calls():
    """A service with 50 days of made-up calls, after a year in which only mistyped dates lie."""
    t = np.arange(24 * 415, dtype=float)
    y = np.where(t < 24 * 365, 0.0, 6.0 + 3.0 * np.sin(2 * np.pi * t / 24))
    y[[5, 900, 4000]] = 1.0
    ahead = t[-1] + 1 + np.arange(24 * 7)
    assert forecast_models.level_changes(t, y) == [24.0 * 365]
    assert forecast_models.level_changes(t[-24 * 50 :], y[-24 * 50 :]) == []
    assert abs(forecast_models.fit_additive(t, y)(ahead).sum() / (6.0 * len(ahead)) - 1) < 0.02


def test_additive_forecast_of_the_held_out_week(spark, data_root):
    scores = forecast.forecast_accuracy(folder.stored_gold(spark, f"{data_root}/sf0.1")).where("model = 'additive'")
    actual, predicted = scores.agg(F.sum("actual_total"), F.sum("forecast_total")).first()
    assert abs(predicted / actual - 1) < 0.05
