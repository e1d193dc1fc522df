"""Dashboard figures over gold and the stored forecast.

The dashboard reads two months of gold and the forecast hours after the last
actual, relabels them, and computes week-over-week cards, per-district totals,
rounded time buckets, per-priority totals and shares. Here each figure is a lazy
DataFrame; only the final, small results are collected by whoever displays them.

Scalars that every row is compared with (the latest hour of a selection) are
scalar subqueries: Spark computes them once and broadcasts the value, so no
action runs while a plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import (
    AGGREGATED_LABEL,
    HIGH_PRIORITIES,
    district_color,
    district_display,
    priority_display,
    priority_name,
)
from ..functions.numeric import percent_change, percent_of
from ..functions.time import add_days, round_to_bucket, utc_date, utc_midnight, utc_text
from ..schemas import COUNT_COLUMN, FORECAST_COLUMN, HOUR_COLUMN

ALL_DISTRICTS: list[str] = [f"District {i}" for i in range(1, 8)]
DEFAULT_DISTRICTS: list[str] = ["District 1"]
DEFAULT_PRIORITIES: list[int] = [1, 2, 3, 4, 5]
DEFAULT_BUCKET_HOURS = 6
BUCKET_WIDTHS: tuple[int, ...] = (1, 3, 6, 12)


# ----------------------------------------------------------------- reading gold


def trailing_months(gold: DataFrame, months: int = 2, hour: str = HOUR_COLUMN) -> DataFrame:
    """Rows from 00:00 UTC of (the latest hour's UTC date moved back ``months`` months)."""
    latest = gold.select(F.max(hour)).scalar()
    start = utc_midnight(F.add_months(utc_date(latest), -months))
    return gold.where(F.col(hour) >= start)


def forecast_after_actuals(
    forecasts: DataFrame, gold: DataFrame, hour: str = HOUR_COLUMN
) -> DataFrame:
    """Forecast rows strictly after the latest actual hour over all series."""
    latest = gold.select(F.max(hour)).scalar()
    return forecasts.where(F.col(hour) > latest)


def display_labels(df: DataFrame, measure: str, hour: str = HOUR_COLUMN) -> DataFrame:
    """``District n``, integer ``Priority`` (null when not a digit), ``Call_Hour``, ``Incidents``."""
    return df.select(
        district_display(F.col("council_district")).alias("District"),
        priority_display(F.col("priority")).alias("Priority"),
        F.col(hour).alias("Call_Hour"),
        F.col(measure).alias("Incidents"),
    )


def dashboard_actuals(gold: DataFrame, months: int = 2) -> DataFrame:
    """Two calendar months of gold with display labels."""
    return display_labels(trailing_months(gold, months), COUNT_COLUMN)


def dashboard_forecasts(forecasts: DataFrame, gold: DataFrame) -> DataFrame:
    """Stored forecasts after the actuals, with display labels; null forecasts kept."""
    return display_labels(forecast_after_actuals(forecasts, gold), FORECAST_COLUMN)


# ------------------------------------------------------------------- selection


def _in(col: Column, values: Sequence) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return col.isin(values)


def select_series(
    rows: DataFrame,
    districts: Sequence[str] = DEFAULT_DISTRICTS,
    priorities: Sequence[int] = DEFAULT_PRIORITIES,
) -> DataFrame:
    """Rows of the chosen districts and priorities; exact matching, empty lists give no rows."""
    return rows.where(_in(F.col("District"), districts) & _in(F.col("Priority"), priorities))


def _latest(rows: DataFrame) -> Column:
    return rows.select(F.max("Call_Hour")).scalar()


def trailing_weeks(selected: DataFrame, equal_weeks: bool = False) -> DataFrame:
    """Rows of the last two weeks before the selection's latest hour L, flagged ``this_week``.

    This week is (L - 7d, L]; the prior week is [L - 14d, L - 7d], one hour longer,
    unless ``equal_weeks`` makes it (L - 14d, L - 7d].
    """
    latest = _latest(selected)
    start = add_days(latest, -14)
    keep = F.col("Call_Hour") > start if equal_weeks else F.col("Call_Hour") >= start
    return selected.where(keep).withColumn("this_week", F.col("Call_Hour") > add_days(latest, -7))


def high_priority_flag(priority: Column, high: Sequence[int] = HIGH_PRIORITIES) -> Column:
    """1 for a high priority, else 0 (a null priority gives 0)."""
    return F.when(_in(priority, high), 1).otherwise(0)


def flag_high_priority(rows: DataFrame, high: Sequence[int] = HIGH_PRIORITIES) -> DataFrame:
    """Each row plus ``high_priority``: 1 when its Priority is high, else 0."""
    return rows.withColumn("high_priority", high_priority_flag(F.col("Priority"), high))


# ----------------------------------------------------------------------- cards


def week_over_week(weeks: DataFrame) -> DataFrame:
    """One row: incidents this week and the week before, and the percent change."""
    this = F.coalesce(F.sum(F.when(F.col("this_week"), F.col("Incidents"))), F.lit(0)).cast("long")
    prior = F.coalesce(F.sum(F.when(~F.col("this_week"), F.col("Incidents"))), F.lit(0)).cast("long")
    agg = weeks.agg(this.alias("this_week_incidents"), prior.alias("prior_week_incidents"))
    return agg.withColumn(
        "change_pct", percent_change(F.col("this_week_incidents"), F.col("prior_week_incidents"))
    )


def high_priority_week_over_week(weeks: DataFrame, high: Sequence[int] = HIGH_PRIORITIES) -> DataFrame:
    """One row: high-priority cells (hours with calls) and calls, this week and prior, with changes.

    A cell is a row of priority 4 or 5 with Incidents above 0; counting cells is the
    dashboard's figure, the sum of their Incidents is the number of calls.
    """
    hot = _in(F.col("Priority"), high) & (F.col("Incidents") > 0)
    tw = F.col("this_week")
    agg = weeks.agg(
        F.count_if(hot & tw).alias("this_week_cells"),
        F.count_if(hot & ~tw).alias("prior_week_cells"),
        F.coalesce(F.sum(F.when(hot & tw, F.col("Incidents"))), F.lit(0)).cast("long").alias("this_week_calls"),
        F.coalesce(F.sum(F.when(hot & ~tw, F.col("Incidents"))), F.lit(0)).cast("long").alias("prior_week_calls"),
    )
    return agg.select(
        "this_week_cells",
        "prior_week_cells",
        percent_change(F.col("this_week_cells"), F.col("prior_week_cells")).alias("cells_change_pct"),
        "this_week_calls",
        "prior_week_calls",
        percent_change(F.col("this_week_calls"), F.col("prior_week_calls")).alias("calls_change_pct"),
    )


def _delta_text(pct: Column) -> Column:
    return F.when(pct.isNotNull(), F.format_string("%.1f%%", pct))


def stats_cards(weeks: DataFrame, high: Sequence[int] = HIGH_PRIORITIES) -> DataFrame:
    """The two cards as display text: value with thousands separators, delta like ``-0.6%``."""
    inc = week_over_week(weeks).select(
        F.lit("incidents").alias("card"),
        F.format_string("%,d", F.col("this_week_incidents")).alias("value"),
        _delta_text(F.col("change_pct")).alias("delta"),
    )
    hp = high_priority_week_over_week(weeks, high).select(
        F.lit("high_priority").alias("card"),
        F.format_string("%,d", F.col("this_week_cells")).alias("value"),
        _delta_text(F.col("cells_change_pct")).alias("delta"),
    )
    return inc.unionByName(hp)


def district_last_week(selected: DataFrame, high: Sequence[int] = HIGH_PRIORITIES) -> DataFrame:
    """Per district: incidents and high-priority rows over hours after (latest - 7 days)."""
    latest = _latest(selected)
    return (
        selected.where(F.col("Call_Hour") > add_days(latest, -7))
        .groupBy("District")
        .agg(
            F.sum("Incidents").cast("long").alias("incidents"),
            F.count_if(_in(F.col("Priority"), high)).alias("high_priority_cells"),
        )
    )


def attach_district_totals(
    selected: DataFrame, totals: DataFrame, colors: dict[str, str] | None = None
) -> DataFrame:
    """Each actual row with its district's last-week totals and map colour.

    Districts without a totals row drop. ``totals`` has one row per district, a
    small table; the join leaves the choice of strategy to adaptive execution.
    """
    t = totals.select(
        "District",
        F.col("incidents").alias("incidents_last_7_days"),
        F.col("high_priority_cells").alias("high_priority_last_7_days"),
    )
    return selected.join(t, "District").select(
        *selected.columns,
        "incidents_last_7_days",
        "high_priority_last_7_days",
        district_color(F.col("District"), colors).alias("district_color"),
    )


# --------------------------------------------------------------------- buckets


def _check_width(width_hours: int) -> int:
    if width_hours not in BUCKET_WIDTHS:
        raise ValueError(f"bucket width must be one of {BUCKET_WIDTHS} hours, not {width_hours}")
    return width_hours


def _measure_sum(nulls_as_zero: bool) -> Column:
    m = F.coalesce(F.col("Incidents"), F.lit(0)) if nulls_as_zero else F.col("Incidents")
    return F.sum(m)


def bucket_by_district(
    rows: DataFrame, width_hours: int = DEFAULT_BUCKET_HOURS, nulls_as_zero: bool = False
) -> DataFrame:
    """Sum per District and nearest ``width_hours`` bucket (ties to the even multiple)."""
    w = _check_width(width_hours)
    return rows.groupBy("District", round_to_bucket("Call_Hour", w).alias("Call_Hour")).agg(
        _measure_sum(nulls_as_zero).alias("Incidents")
    )


def bucket_all_districts(
    rows: DataFrame, width_hours: int = DEFAULT_BUCKET_HOURS, nulls_as_zero: bool = False
) -> DataFrame:
    """Sum over all rows per bucket, labelled ``Aggregated Districts``."""
    w = _check_width(width_hours)
    return (
        rows.groupBy(round_to_bucket("Call_Hour", w).alias("Call_Hour"))
        .agg(_measure_sum(nulls_as_zero).alias("Incidents"))
        .select(F.lit(AGGREGATED_LABEL).alias("District"), "Call_Hour", "Incidents")
    )


def bucket_forecast_by_district(rows: DataFrame, width_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """``bucket_by_district`` of forecasts, nulls counted as 0."""
    return bucket_by_district(rows, width_hours, nulls_as_zero=True)


def bucket_forecast_all_districts(rows: DataFrame, width_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """``bucket_all_districts`` of forecasts, nulls counted as 0."""
    return bucket_all_districts(rows, width_hours, nulls_as_zero=True)


# ------------------------------------------------------------ priority shares


def priority_totals(rows: DataFrame, nulls_as_zero: bool = False) -> DataFrame:
    """Incidents per hour and priority, summed over the selected districts."""
    return rows.groupBy("Call_Hour", "Priority").agg(_measure_sum(nulls_as_zero).alias("Incidents"))


def priority_share(totals: DataFrame) -> DataFrame:
    """Each row plus ``pct_total``: its share of the hour's total, in percent, two decimals
    with halves to even; null when the hour's total is 0."""
    hour_total = F.sum("Incidents").over(Window.partitionBy("Call_Hour"))
    return totals.withColumn("pct_total", percent_of(F.col("Incidents"), hour_total, 2))


def forecast_priority_share(forecast_rows: DataFrame) -> DataFrame:
    """Forecast totals per hour and priority (nulls as 0) with their hourly shares."""
    return priority_share(priority_totals(forecast_rows, nulls_as_zero=True))


def share_labels(shares: DataFrame) -> DataFrame:
    """Area-chart labels: UTC hour text, ``Priority n``, upper-case measure names."""
    return shares.select(
        utc_text(F.col("Call_Hour")).alias("CALL_HOUR"),
        priority_name(F.col("Priority")).alias("PRIORITY"),
        F.col("Incidents").alias("INCIDENTS"),
        "pct_total",
    )


def forecast_for_shown_series(forecast_rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Forecasts of the selection whose District has at least one selected actual row.

    ``forecast_rows`` should already be restricted to the selection; the semi join
    keeps only districts present among the actuals.
    """
    shown = selected.select("District").distinct()
    return forecast_rows.join(shown, "District", "left_semi")


def forecast_tail_by_priority(actual_totals: DataFrame, forecast_shares: DataFrame) -> DataFrame:
    """Per priority with actuals, the forecast rows at or after its last actual hour."""
    last = actual_totals.groupBy("Priority").agg(F.max("Call_Hour").alias("_last"))
    f = forecast_shares.alias("f")
    return (
        f.join(last.alias("l"), F.col("f.Priority") == F.col("l.Priority"))
        .where(F.col("f.Call_Hour") >= F.col("l._last"))
        .select(*[F.col(f"f.{c}") for c in forecast_shares.columns])
    )


def area_chart_data(actual_labels: DataFrame, forecast_tail: DataFrame) -> DataFrame:
    """Actual and forecast priority shares as one labelled table for the area chart."""
    actual = actual_labels.select(
        F.lit("actual").alias("kind"),
        "CALL_HOUR",
        "PRIORITY",
        F.col("INCIDENTS").cast("double").alias("INCIDENTS"),
        "pct_total",
    )
    forecast = share_labels(forecast_tail).select(
        F.lit("forecast").alias("kind"),
        "CALL_HOUR",
        "PRIORITY",
        F.col("INCIDENTS").cast("double").alias("INCIDENTS"),
        "pct_total",
    )
    return actual.unionByName(forecast)


def line_chart_data(
    selected: DataFrame,
    forecast_rows: DataFrame,
    width_hours: int = DEFAULT_BUCKET_HOURS,
    aggregate_districts: bool = False,
) -> DataFrame:
    """Bucketed actuals and forecasts per district (or aggregated), for the line chart.

    Forecasts are kept for districts with at least one actual row; their nulls count
    as 0. Incidents are doubles in both kinds.
    """
    shown = forecast_for_shown_series(forecast_rows, selected)
    if aggregate_districts:
        actual = bucket_all_districts(selected, width_hours)
        forecast = bucket_forecast_all_districts(shown, width_hours)
    else:
        actual = bucket_by_district(selected, width_hours)
        forecast = bucket_forecast_by_district(shown, width_hours)

    def tag(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), "District", "Call_Hour", F.col("Incidents").cast("double").alias("Incidents")
        )

    return tag(actual, "actual").unionByName(tag(forecast, "forecast"))
