"""Hourly forecasts per series: horizon, native model, interval and additive model.

``forecast_series`` is written with Spark aggregates and joins only: a line per
series (``regr_slope``/``regr_intercept``), the mean residual per series and
hour-of-week slot, and the future hours of each series joined to both. Every
aggregate is partial-then-final over the gold rows; the per-series and per-slot
tables are small (series, series x 168), and adaptive execution broadcasts them
when they are.

``forecast_additive`` fits a trend-plus-seasonality model per series with
``applyInPandas``; a group is one series' hourly history.

The horizon is a date: the UTC date of the latest gold hour plus ``days``, whose
midnight is excluded. Each series starts one hour after its own last hour.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import floor_at
from ..functions.time import EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK, SECONDS_PER_HOUR, utc_date, utc_midnight
from ..schemas import COUNT_COLUMN, FORECAST_COLUMN, HOUR_COLUMN, SERIES_KEYS
from .forecast_models import MODELS, future_hours, normal_quantile
from .series import explode_hours

# Two-sided standard normal quantile for a 90 percent interval.
Z_90 = 1.6448536


def forecast_horizon(gold: DataFrame, days: int = 7, hour: str = HOUR_COLUMN) -> DataFrame:
    """One row: ``horizon`` = UTC date of the latest hour plus ``days`` (its midnight is excluded)."""
    return gold.agg(F.date_add(utc_date(F.max(hour)), days).alias("horizon"))


def horizon_end(gold: DataFrame, days: int = 7, hour: str = HOUR_COLUMN) -> Column:
    """The horizon's midnight as a timestamp, as a scalar subquery over ``gold``."""
    return forecast_horizon(gold, days, hour).select(utc_midnight(F.col("horizon"))).scalar()


def _t(hour: str) -> Column:
    return F.unix_seconds(F.col(hour)).cast("double") / SECONDS_PER_HOUR


def _slot(hour: str) -> Column:
    h = F.floor(F.unix_seconds(F.col(hour)) / SECONDS_PER_HOUR)
    return F.pmod(h + EPOCH_HOUR_OF_WEEK, F.lit(HOURS_PER_WEEK)).cast("int")


def _line(t: Column) -> Column:
    return F.col("_intercept") + F.col("_slope") * t


def series_lines(
    gold: DataFrame, keys: Sequence[str], hour: str, value: str
) -> DataFrame:
    """Per series: least-squares slope and intercept of value on hours, and its last hour.

    A series whose rows share one hour (slope undefined) gets slope 0 and its mean.
    """
    y = F.col(value).cast("double")
    t = _t(hour)
    return gold.groupBy(*keys).agg(
        F.coalesce(F.regr_slope(y, t), F.lit(0.0)).alias("_slope"),
        F.coalesce(F.regr_intercept(y, t), F.avg(y)).alias("_intercept"),
        F.max(hour).alias("_last_hour"),
    )


def _residuals(gold: DataFrame, lines: DataFrame, keys: Sequence[str], hour: str, value: str) -> DataFrame:
    return gold.join(lines, list(keys)).select(
        *keys,
        _slot(hour).alias("_slot"),
        (F.col(value).cast("double") - _line(_t(hour))).alias("_resid"),
    )


def slot_terms(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean residual per series and hour-of-week slot."""
    return residuals.groupBy(*keys, "_slot").agg(F.avg("_resid").alias("_season"))


def _raw_forecast(
    gold: DataFrame, days: int, keys: Sequence[str], hour: str, value: str, with_spread: bool
) -> DataFrame:
    keys = list(keys)
    lines = series_lines(gold, keys, hour, value)
    resid = _residuals(gold, lines, keys, hour, value)
    season = slot_terms(resid, keys)
    end = horizon_end(gold, days, hour)
    first = F.timestamp_seconds(F.unix_seconds(F.col("_last_hour")) + SECONDS_PER_HOUR)
    last = F.timestamp_seconds(F.unix_seconds(end) - SECONDS_PER_HOUR)
    future = explode_hours(lines, first, last, hour, spread=False)
    out = (
        future.withColumn("_slot", _slot(hour))
        .join(season, [*keys, "_slot"], "left")
        .withColumn("_raw", _line(_t(hour)) + F.coalesce(F.col("_season"), F.lit(0.0)))
    )
    if with_spread:
        spread = (
            resid.join(season, [*keys, "_slot"])
            .groupBy(*keys)
            .agg(F.stddev_samp(F.col("_resid") - F.col("_season")).alias("_s"))
        )
        out = out.join(spread, keys, "left")
    return out


def _rounded(x: Column, floor: float | None) -> Column:
    return F.round(floor_at(x, floor), 2)


def forecast_series(
    gold: DataFrame,
    days: int = 7,
    floor: float | None = 0.0,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
    value: str = COUNT_COLUMN,
) -> DataFrame:
    """Forecast every series hourly from its last hour to the horizon.

    forecast = line + mean residual of the hour-of-week slot (0 for unseen slots),
    floored at ``floor`` (None for no floor) and rounded half up to two decimals.
    """
    raw = _raw_forecast(gold, days, keys, hour, value, with_spread=False)
    return raw.select(*keys, hour, _rounded(F.col("_raw"), floor).alias(f"{value}_forecast"))


def forecast_interval(
    gold: DataFrame,
    width: float = 0.9,
    days: int = 7,
    floor: float | None = 0.0,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
    value: str = COUNT_COLUMN,
) -> DataFrame:
    """``forecast_series`` plus ``_lower`` and ``_upper`` bounds.

    The bounds are raw -/+ z s, where s is the sample standard deviation of the
    series' residuals after line and slot terms, and z the normal quantile of the
    width (1.6448536 for 0.9); floored and rounded like the forecast. When s is
    undefined both bounds equal the forecast.
    """
    z = Z_90 if width == 0.9 else normal_quantile(0.5 + width / 2.0)
    raw = _raw_forecast(gold, days, keys, hour, value, with_spread=True)
    name = f"{value}_forecast"
    point = _rounded(F.col("_raw"), floor)
    s = F.col("_s")
    lower = F.when(s.isNull(), point).otherwise(_rounded(F.col("_raw") - F.lit(z) * s, floor))
    upper = F.when(s.isNull(), point).otherwise(_rounded(F.col("_raw") + F.lit(z) * s, floor))
    return raw.select(
        *keys, hour, point.alias(name), lower.alias(f"{name}_lower"), upper.alias(f"{name}_upper")
    )


def _fit_group(model: str, keys: list[str], hour: str, value: str, out_name: str):
    fit = MODELS[model]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t = pdf["_t"].to_numpy(dtype=float)
        y = pdf[value].to_numpy(dtype=float)
        tf = future_hours(float(t.max()), float(pdf["_end"].iloc[0]))
        pred = fit(t, y)(tf) if len(tf) else np.array([])
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * len(tf) for k in keys})
        out[hour] = pd.to_datetime(tf * 3600.0, unit="s", utc=True)
        out[out_name] = pred
        return out

    return run


def forecast_additive(
    gold: DataFrame,
    days: int = 7,
    floor: float | None = 0.0,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
    value: str = COUNT_COLUMN,
    model: str = "additive",
) -> DataFrame:
    """Forecast each series with a per-series NumPy model, fitted where its rows live.

    Same output layout as ``forecast_series``. The grouped function receives one
    series (its hourly history) and returns its future hours.
    """
    keys = list(keys)
    name = f"{value}_forecast"
    end_hours = F.unix_seconds(horizon_end(gold, days, hour)).cast("double") / SECONDS_PER_HOUR
    prepared = gold.select(
        *keys, _t(hour).alias("_t"), F.col(value).cast("double").alias(value), end_hours.alias("_end")
    )
    key_fields = [prepared.schema[k] for k in keys]
    schema = T.StructType(
        [*key_fields, T.StructField(hour, T.TimestampType()), T.StructField(name, T.DoubleType())]
    )
    fitted = prepared.groupBy(*keys).applyInPandas(_fit_group(model, keys, hour, value, name), schema)
    return fitted.select(*keys, hour, _rounded(F.col(name), floor).alias(name))


def forecast_accuracy(
    gold: DataFrame,
    holdout_days: int = 7,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
    value: str = COUNT_COLUMN,
) -> DataFrame:
    """Backtest both models: fit on gold before the last ``holdout_days`` days, score on them.

    The held-out hours are the last ``holdout_days * 24`` hours of the global range.
    Each model forecasts far enough to cover them; forecasts and actuals are joined
    on key and hour. One row per series and model: the hours scored, the mean
    absolute error, and the actual and forecast totals over those hours.
    """
    keys = list(keys)
    latest = gold.select(F.max(hour)).scalar()
    cut = F.timestamp_seconds(F.unix_seconds(latest) - (holdout_days * 24 - 1) * SECONDS_PER_HOUR)
    train = gold.where(F.col(hour) < cut)
    test = gold.where(F.col(hour) >= cut).select(*keys, hour, F.col(value).cast("double").alias("_actual"))
    name = f"{value}_forecast"
    days = holdout_days + 1
    models = {
        "linear_weekly": forecast_series(train, days, 0.0, keys, hour, value),
        "additive": forecast_additive(train, days, 0.0, keys, hour, value),
    }
    scored = None
    for model, fc in models.items():
        rows = (
            test.join(fc.select(*keys, hour, F.col(name).alias("_forecast")), [*keys, hour])
            .groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("hours"),
                F.avg(F.abs(F.col("_forecast") - F.col("_actual"))).alias("mae"),
                F.sum("_actual").alias("actual_total"),
                F.sum("_forecast").alias("forecast_total"),
            )
            .select(*keys, F.lit(model).alias("model"), "hours", "mae", "actual_total", "forecast_total")
        )
        scored = rows if scored is None else scored.unionByName(rows)
    return scored


def stored_forecast_errors(gold: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stored forecasts against the calls that came in, per series of dense ``gold``.

    Counts from the first forecast hour on are compared where a forecast isn't null
    (``hours``, ``calls``, ``forecast_calls``, ``mae``); ``uncovered_calls`` came in at other
    hours. Forecasts for hours or series that gold lacks count nowhere.
    """
    start = forecasts.select(F.min(HOUR_COLUMN)).scalar()
    cells = gold.where(F.col(HOUR_COLUMN) >= start).join(
        forecasts.select(*SERIES_KEYS, HOUR_COLUMN, FORECAST_COLUMN), [*SERIES_KEYS, HOUR_COLUMN], "left"
    )
    covered = F.col(FORECAST_COLUMN).isNotNull()
    calls = F.col(COUNT_COLUMN)
    return cells.groupBy(*SERIES_KEYS).agg(
        F.count_if(covered).alias("hours"),
        F.sum(F.when(covered, calls).otherwise(0)).alias("calls"),
        F.sum(FORECAST_COLUMN).alias("forecast_calls"),
        F.avg(F.abs(calls - F.col(FORECAST_COLUMN))).alias("mae"),
        F.sum(F.when(covered, 0).otherwise(calls)).alias("uncovered_calls"),
    )


def surge_hours(gold: DataFrame, forecast: DataFrame) -> DataFrame:
    """Hours with more calls than the upper bound of a ``forecast_interval`` made before them.

    ``gold`` holds the hours that have calls. Hours and series without a forecast give no row.
    """
    upper = f"{FORECAST_COLUMN}_upper"
    matched = gold.join(forecast, [*SERIES_KEYS, HOUR_COLUMN]).where(F.col(COUNT_COLUMN) > F.col(upper))
    return matched.select(*SERIES_KEYS, HOUR_COLUMN, COUNT_COLUMN, FORECAST_COLUMN, upper)
