"""The series forecast as a SQL table function.

``register_forecast_function`` registers a Python table function that SQL calls
with a table argument partitioned by the series keys, named parameters, a
horizon that may be a scalar subquery, and a JSON parameter string::

    SELECT * FROM forecast_hourly(
        TABLE(gold) PARTITION BY (council_district, priority) ORDER BY called_at_hour,
        horizon => (SELECT date_add(to_date(max(called_at_hour)), 7) FROM gold),
        time_col => 'called_at_hour',
        value_col => 'call_count',
        group_col => array('council_district', 'priority'),
        parameters => '{"global_floor": 0}')

Spark shuffles the table by the partition keys; each partition (one series) is
fed in Arrow batches to one function instance, which fits the series in NumPy
when the partition ends. The output columns are the group columns, the time
column and ``<value_col>_forecast`` (plus ``_lower`` and ``_upper`` when it is
registered for a ``prediction_interval_width``).

The default model (``"model": "linear_weekly"``) computes the same numbers as
``forecast_series``; ``"additive"`` uses the trend-plus-seasonality fit.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
import pyarrow as pa
from pyspark.sql.functions import arrow_udtf

from ..operators.forecast_models import MODELS, future_hours, normal_quantile, round_half_up

FUNCTION_NAME = "forecast_hourly"

# The query this module runs: the forecast of a stored gold view, called with a
# table argument, named parameters and a subquery horizon.
FORECAST_QUERY = """
WITH gold AS (SELECT * FROM {gold_view})
SELECT * FROM {function}(
    TABLE(gold) PARTITION BY (council_district, priority) ORDER BY called_at_hour,
    horizon => (SELECT date_add(date_from_unix_date(CAST(floor(unix_seconds(max(called_at_hour)) / 86400) AS INT)), {days}) FROM gold),
    time_col => 'called_at_hour',
    value_col => 'call_count',
    group_col => array('council_district', 'priority'),
    parameters => '{parameters}')
"""


def _scalar(value):
    """An argument of an Arrow table function arrives as a one-value array."""
    if isinstance(value, (pa.Array, pa.ChunkedArray)):
        return value[0].as_py() if len(value) else None
    return value


def _to_epoch_hours(value) -> float:
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.timestamp() / 3600.0
    if isinstance(value, dt.date):
        midnight = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
        return midnight.timestamp() / 3600.0
    raise TypeError(f"horizon must be a date or timestamp, not {type(value).__name__}")


def _micros(column: pa.Array) -> np.ndarray:
    """Epoch microseconds of an Arrow timestamp column, whatever its unit and zone."""
    return column.cast(pa.timestamp("us")).cast(pa.int64()).to_numpy(zero_copy_only=False)


def _handler(groups: list[str], hour: str, out_name: str, interval: bool):
    """The table-function class for one output layout."""

    class ForecastHourly:
        """One series per partition in (in Arrow batches), its future hours out."""

        def __init__(self) -> None:
            self.t: list[np.ndarray] = []
            self.y: list[np.ndarray] = []
            self.group: list | None = None
            self.args: tuple | None = None

        def eval(self, input, horizon, time_col, value_col, group_col, parameters=None):
            if self.args is None:
                self.args = (_scalar(horizon), _scalar(time_col), _scalar(value_col), _scalar(parameters))
                names = _scalar(group_col) or groups
                if sorted(names) != sorted(groups):
                    raise ValueError(f"group_col must name {', '.join(groups)}, not {', '.join(names)}")
                self.group = [input.column(g)[0].as_py() for g in groups]
            _, tcol, vcol, _ = self.args
            ts = input.column(tcol)
            vals = input.column(vcol)
            keep = np.logical_and(~np.asarray(ts.is_null()), ~np.asarray(vals.is_null()))
            self.t.append(_micros(ts)[keep] / 3.6e9)
            self.y.append(vals.cast(pa.float64()).to_numpy(zero_copy_only=False)[keep])
            return iter(())

        def terminate(self):
            if self.args is None:
                return
            t = np.concatenate(self.t) if self.t else np.array([])
            y = np.concatenate(self.y) if self.y else np.array([])
            if not len(t):
                return
            horizon, _, _, parameters = self.args
            params = json.loads(parameters) if parameters else {}
            floor = params.get("global_floor")
            width = params.get("prediction_interval_width")
            model = params.get("model", "linear_weekly")
            tf = future_hours(float(t.max()), _to_epoch_hours(horizon))
            if not len(tf):
                return
            fit = MODELS[model](t, y)
            raw = fit(tf)

            def finish(v: float) -> float:
                return round_half_up(max(v, float(floor)) if floor is not None else v, 2)

            point = [finish(float(v)) for v in raw]
            cols = {g: [v] * len(tf) for g, v in zip(groups, self.group)}
            cols[hour] = pa.array((tf * 3.6e9).astype(np.int64), type=pa.timestamp("us", tz="UTC"))
            cols[out_name] = point
            if interval:
                resid = y - fit(t)
                spread = float(np.std(resid, ddof=1)) if len(resid) > 1 else None
                z = normal_quantile(0.5 + float(width if width is not None else 0.9) / 2.0)
                if spread is None:
                    cols[f"{out_name}_lower"] = point
                    cols[f"{out_name}_upper"] = point
                else:
                    cols[f"{out_name}_lower"] = [finish(float(v) - z * spread) for v in raw]
                    cols[f"{out_name}_upper"] = [finish(float(v) + z * spread) for v in raw]
            yield pa.table(cols)

    return ForecastHourly


def register_forecast_function(
    spark: SparkSession,
    name: str = FUNCTION_NAME,
    groups: tuple[str, ...] = ("council_district", "priority"),
    hour: str = "called_at_hour",
    value: str = "call_count",
    interval: bool = False,
) -> None:
    """Register the forecast table function under ``name`` for SQL.

    The output layout is fixed here: the ``groups`` columns as text, ``hour`` and
    ``<value>_forecast`` (plus ``_lower`` and ``_upper`` with ``interval``). The
    function is Arrow-native: each series arrives in column batches.
    """
    out_name = f"{value}_forecast"
    fields = [T.StructField(g, T.StringType()) for g in groups] + [
        T.StructField(hour, T.TimestampType()),
        T.StructField(out_name, T.DoubleType()),
    ]
    if interval:
        fields += [T.StructField(f"{out_name}_lower", T.DoubleType()), T.StructField(f"{out_name}_upper", T.DoubleType())]
    handler = _handler(list(groups), hour, out_name, interval)
    spark.udtf.register(name, arrow_udtf(handler, returnType=T.StructType(fields)))


def forecast_sql(
    spark: SparkSession,
    gold: DataFrame,
    days: int = 7,
    parameters: dict | None = None,
    view: str = "forecast_input_gold",
) -> DataFrame:
    """Run ``FORECAST_QUERY`` over ``gold`` (registered as a temporary view)."""
    params_dict = {"global_floor": 0} if parameters is None else parameters
    register_forecast_function(spark, interval=params_dict.get("prediction_interval_width") is not None)
    gold.createOrReplaceTempView(view)
    params = json.dumps(params_dict)
    return spark.sql(FORECAST_QUERY.format(gold_view=view, function=FUNCTION_NAME, days=int(days), parameters=params))
