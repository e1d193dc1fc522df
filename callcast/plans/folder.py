"""Jobs over a folder of stored tables, one per operator, each ``(spark, folder)``.

The folder holds the stored tables as Parquet (``call_records`` for bronze,
``call_pages`` for page responses, ``call_forecasts`` for the stored forecast,
``district_bounds`` for shapes). Each job reads what it needs and returns the
operator's DataFrame over the whole tables.

Run dates are parameters. Their defaults are those of the stored snapshot: the day after
its last load for gold, and the day of the newest page load for jobs that ingest it.

Calls are counted by hour once per job and stored in the session's shared folder, because
gold needs the counts several times. Jobs that write tables do so in a fresh folder there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backfill, clean, forecast, geo, gold_update, ingest, reports, series
from ..schemas import SERIES_KEYS
from ..sources import boundaries, live, pages
from ..sources.catalog import create_schema, publish_table, switch_table
from ..sources.tables import append_rows as append_table, read_table_if_exists, table_path
from ..sources.tables import new_run_folder, overwrite_table, read_table, stable
from ..streaming import refresh as streams
from ..streaming.gold import sum_parts
from ..streaming.silver import stream_clean as run_stream_clean
from . import forecast_sql as sql_forecast, publish
from .refresh import Workspace, read_silver, refresh_tables as run_refresh
from .refresh import row_counts as stage_counts

BRONZE = "call_records"
PAGES = "call_pages"
FORECASTS = "call_forecasts"
BOUNDS = "district_bounds"
BACKFILL = "backfill_pages"

RUN_DATE = "2026-05-28"
LAST_LOAD_DATE = "2026-05-27"
NEXT_RUN_DATE = "2026-05-30"


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_calls(_bronze(spark, folder))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per series and hour over all of silver, computed once and stored."""
    return stable(series.hourly_counts(_silver(spark, folder)))


def latest_load_date(pages_df: DataFrame) -> Column:
    """UTC date of the newest load's first request, as a date (scalar subquery)."""
    return ingest.stamp_load_day(pages_df).select(F.max("load_date")).scalar()


# ------------------------------------------------------------- silver and gold


def clean_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Batch silver over all of bronze."""
    return _silver(spark, folder)


def valid_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with a priority in the text range '1'..'5'."""
    return clean.valid_priority(_bronze(spark, folder))


def valid_district(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with a council district number in 1..7."""
    return clean.valid_district(_bronze(spark, folder))


def code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows with their district and priority codes."""
    valid = clean.valid_district(clean.valid_priority(_bronze(spark, folder)))
    return clean.code_labels(valid).select("incident_id", "council_district", "priority")


def event_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Call instant, UTC date and UTC hour of every bronze row."""
    return clean.event_time_columns(_bronze(spark, folder)).select(
        "incident_id", "called_at", "called_at_timestamp", "called_at_date", "called_at_hour"
    )


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per district, priority and hour over all of silver."""
    return series.hourly_counts(_silver(spark, folder))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """District and priority pairs present in silver."""
    return series.distinct_keys(_silver(spark, folder))


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last hour over all of silver."""
    return series.time_bounds(_silver(spark, folder))


def grid_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of the range for each observed pair."""
    counts = _counts(spark, folder)
    return series.hour_grid(series.distinct_keys(counts), counts)


def grid_product(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of the range for every district and priority label."""
    counts = _counts(spark, folder)
    return series.hour_grid(series.key_product(counts, SERIES_KEYS), counts)


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts attached to the full hour grid of observed pairs, zeros included, no date cut."""
    return series.dense_counts(_counts(spark, folder), as_of=None)


def gold_sparse(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """Production gold: non-empty hours before ``as_of``."""
    return series.gold_sparse(_silver(spark, folder), as_of)


def gold_dense(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """Gap-filled gold over observed pairs, before ``as_of``."""
    return series.dense_counts(_counts(spark, folder), as_of)


def gold_dense_product(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """Gap-filled gold over every district and priority combination, before ``as_of``."""
    return series.dense_counts(_counts(spark, folder), as_of, product=True)


def closed_days(spark: SparkSession, folder: str, today: str = LAST_LOAD_DATE) -> DataFrame:
    """Hourly counts without the hours of ``today`` and later."""
    return series.closed_days(series.hourly_counts(_silver(spark, folder)), today)


def ordered_series(spark: SparkSession, folder: str) -> DataFrame:
    """Production gold sorted by district, priority and hour."""
    return series.ordered_series(gold_sparse(spark, folder))


def row_counts(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """Rows at each stage from bronze to dense gold."""
    return stage_counts(_bronze(spark, folder), as_of)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bronze table, read by name from the folder."""
    return _bronze(spark, folder)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze appended to a new table in a fresh folder (created on first write), read back."""
    target = f"{new_run_folder(spark, 'append')}/bronze"
    append_table(_bronze(spark, folder), target)
    return spark.read.parquet(target)


def materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Production gold stored as the current version of a named table, read back by name."""
    return switch_table(gold_sparse(spark, folder), f"{_new_schema(spark, 'materialize')}.gold")


def _new_schema(spark: SparkSession, name: str) -> str:
    """A schema of this run's own, with its tables in the shared folder."""
    root = new_run_folder(spark, name)
    schema = root.rpartition("/")[2].replace("-", "_")
    create_schema(spark, schema, root)
    return schema


# ------------------------------------------------------------------- forecasts


def stored_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Dense gold computed once and checkpointed in the shared folder.

    The forecasts read gold several times (line fit, slot terms, spread, horizon);
    reading a materialized gold, as the daily refresh does with its gold table,
    keeps bronze to one scan.
    """
    return stable(gold_dense(spark, folder))


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast end date over dense gold."""
    return forecast.forecast_horizon(gold_dense(spark, folder))


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day hourly forecast of every series of dense gold."""
    return forecast.forecast_series(stored_gold(spark, folder))


def forecast_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast with a 90 percent prediction interval."""
    return forecast.forecast_interval(stored_gold(spark, folder), width=0.9)


def forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of a trend-plus-seasonality model per series."""
    return forecast.forecast_additive(stored_gold(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of both forecast models over the last week of dense gold."""
    return forecast.forecast_accuracy(stored_gold(spark, folder))


def forecast_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast called from SQL as a table function over dense gold."""
    return sql_forecast.forecast_sql(spark, stored_gold(spark, folder))


# ------------------------------------------------------------------------ pages


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGES)


def read_source(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded backfill loads asked for page by page through the data source; every page asked for."""
    return live.read_whole_loads(spark, live.recorded_loads(read_table(spark, folder, BACKFILL)), pause=0).pages


def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every load, one readable response per offset."""
    return pages.paged_scan(_pages(spark, folder))


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every readable response, one row each."""
    return pages.flatten_features(_pages(spark, folder))


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable requests with the reason, written to a quarantine table and read back."""
    out = f"{new_run_folder(spark, 'quarantine')}/quarantine"
    append_table(pages.quarantine_pages(_pages(spark, folder)), out, skip_empty=False)
    return spark.read.parquet(out)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages stacked by attribute name."""
    return pages.union_batches(_pages(spark, folder))


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per load."""
    return ingest.dedupe_records(pages.paged_scan(_pages(spark, folder)))


def new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Paged records whose incident id is not stored in bronze."""
    return ingest.new_records(pages.paged_scan(_pages(spark, folder)), _bronze(spark, folder))


def stamp_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load date and day stamp of every load."""
    return ingest.stamp_load_day(_pages(spark, folder)).select("pull_id", "load_date", "day")


def resume_date(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """The date the next load re-reads from. Without a bronze table or stored calls it counts
    back from the run date ``as_of``, by default the first one after the stored snapshot."""
    return ingest.resume_date(spark, read_table_if_exists(spark, table_path(folder, BRONZE)), as_of)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First run: create bronze in a fresh folder from every load of the page responses."""
    ws = Workspace(new_run_folder(spark, "initial-load"))
    return ingest.initial_load(_pages(spark, folder), ws.bronze).rows


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the page loads add to stored bronze, appended in a fresh folder beside it."""
    target = Workspace(new_run_folder(spark, "incremental-ingest")).bronze
    return ingest.incremental_ingest(_pages(spark, folder), target, archive=_bronze(spark, folder)).rows


def backfill_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Older loads stored where complete, with a report of every load."""
    target = Workspace(new_run_folder(spark, "backfill")).bronze
    return backfill.backfill_loads(read_table(spark, folder, BACKFILL), target, archive=_bronze(spark, folder))


def update_gold(spark: SparkSession, folder: str, as_of: str = NEXT_RUN_DATE) -> DataFrame:
    """Hourly counts of stored bronze brought up to date with the page loads; the changed cells."""
    ws = Workspace(new_run_folder(spark, "update-gold"))
    gold_update.start_gold(hourly_counts(spark, folder), ws.gold)
    return gold_update.update_gold(_pages(spark, folder), ws.bronze, ws.gold, as_of, archive=_bronze(spark, folder))


def surge_hours(spark: SparkSession, folder: str, as_of: str = RUN_DATE, now: str = NEXT_RUN_DATE) -> DataFrame:
    """Hours since the forecast of ``as_of`` in which the loads brought more calls than it allows."""
    stored = _counts(spark, folder)
    expected = forecast.forecast_interval(stable(series.dense_counts(stored, as_of)), width=0.9)
    new = ingest.records_to_append(_pages(spark, folder), _bronze(spark, folder))
    counts = stored.unionByName(series.hourly_counts(clean.clean_calls(new)))
    return forecast.surge_hours(series.before(sum_parts(counts), now), expected)


def revised_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Newest versions of stored calls that the source has changed, kept in a table of their own."""
    out = f"{new_run_folder(spark, 'revised')}/calls"
    overwrite_table(ingest.revised_calls(_pages(spark, folder), _bronze(spark, folder)), out)
    return spark.read.parquet(out)


def recover_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls without a usable district that their location places in one."""
    return geo.recover_districts(_bronze(spark, folder), _bounds(spark, folder))


def rejected_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that silver leaves out, written to a quarantine table and counted per day and reason."""
    out = f"{new_run_folder(spark, 'rejected')}/quarantine"
    bronze = _bronze(spark, folder)
    overwrite_table(clean.rejected_calls(bronze), out)
    return clean.rejected_per_day(bronze, spark.read.parquet(out))


def publish_tables(spark: SparkSession, folder: str, schema: str = "call_series", as_of: str = RUN_DATE) -> DataFrame:
    """All stages published under qualified names; rows and hours of each table as read back."""
    location = new_run_folder(spark, "published")
    return stable(publish.published_ranges(publish.publish_tables(_bronze(spark, folder), schema, as_of, location)))


def stored_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The stored forecast held against the calls that came in, per series."""
    return forecast.stored_forecast_errors(gold_dense(spark, folder), read_table(spark, folder, FORECASTS))


def _stream_source(folder: str, table: str = BRONZE) -> str:
    """A table as a stream source. File streams take folders or patterns, so that a pattern
    with one match covers a table stored as a single file as well as a folder of part files."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Silver streamed from the stored bronze file into a fresh folder, read back."""
    ws = Workspace(new_run_folder(spark, "stream-clean"))
    run_stream_clean(spark, _stream_source(folder), ws.silver, ws.silver_checkpoint)
    return read_silver(spark, ws.silver)


def stream_refresh(spark: SparkSession, folder: str, as_of: str = NEXT_RUN_DATE) -> DataFrame:
    """Stored bronze published in a new schema and kept current from the page responses; its gold."""
    schema = _new_schema(spark, "stream-refresh")
    publish_table(_bronze(spark, folder), f"{schema}.bronze")
    streams.stream_refresh(spark, _stream_source(folder, PAGES), schema, new_run_folder(spark, "stream-state"))
    return streams.current_gold(spark, schema, as_of)


def refresh_tables(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """Silver, gold and forecast refreshed from stored bronze in a fresh folder; the forecast."""
    ws = Workspace(new_run_folder(spark, "refresh"))
    return run_refresh(spark, _stream_source(folder), ws, as_of).forecast


# -------------------------------------------------------------------- dashboard


def _sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Production gold computed once and stored, as the dashboard reads it."""
    return stable(gold_sparse(spark, folder))


def _actuals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_actuals(_sparse(spark, folder))


def _forecasts(spark: SparkSession, folder: str, gold: DataFrame | None = None) -> DataFrame:
    gold = _sparse(spark, folder) if gold is None else gold
    return reports.dashboard_forecasts(read_table(spark, folder, FORECASTS), gold)


def _selected(spark: SparkSession, folder: str, districts=reports.DEFAULT_DISTRICTS) -> DataFrame:
    return reports.select_series(_actuals(spark, folder), districts)


def trailing_months(spark: SparkSession, folder: str) -> DataFrame:
    """The last two calendar months of stored gold."""
    return reports.trailing_months(_sparse(spark, folder))


def forecast_after_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts after the latest actual hour."""
    return reports.forecast_after_actuals(read_table(spark, folder, FORECASTS), gold_sparse(spark, folder))


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """All of production gold with the dashboard's district and priority labels."""
    return reports.display_labels(gold_sparse(spark, folder), "call_count")


def dashboard_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Two months of gold with display labels."""
    return _actuals(spark, folder)


def dashboard_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts after the actuals with display labels."""
    return _forecasts(spark, folder)


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Actuals of the default selection (District 1, priorities 1 to 5)."""
    return _selected(spark, folder)


def trailing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The last two weeks of the default selection, flagged by week."""
    return reports.trailing_weeks(_selected(spark, folder))


def flag_high_priority(spark: SparkSession, folder: str) -> DataFrame:
    """The default selection with the high-priority flag."""
    return reports.flag_high_priority(_selected(spark, folder))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Last week's incidents and the change from the week before."""
    return reports.week_over_week(reports.trailing_weeks(_selected(spark, folder)))


def high_priority_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Last week's high-priority cells and calls with their changes."""
    return reports.high_priority_week_over_week(reports.trailing_weeks(_selected(spark, folder)))


def stats_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The two dashboard cards as display text."""
    return reports.stats_cards(reports.trailing_weeks(_selected(spark, folder)))


def district_last_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, last week's incidents and high-priority cells."""
    return reports.district_last_week(_selected(spark, folder, reports.ALL_DISTRICTS))


def attach_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual rows of all districts with their district's last-week totals and colour."""
    selected = _selected(spark, folder, reports.ALL_DISTRICTS)
    return reports.attach_district_totals(selected, reports.district_last_week(selected))


def bucket_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour buckets of the default selection per district."""
    return reports.bucket_by_district(_selected(spark, folder))


def bucket_all_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour buckets over all seven districts."""
    return reports.bucket_all_districts(_selected(spark, folder, reports.ALL_DISTRICTS))


def bucket_forecast_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour buckets of District 1's forecasts."""
    return reports.bucket_forecast_by_district(reports.select_series(_forecasts(spark, folder)))


def bucket_forecast_all_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour buckets of all districts' forecasts of priorities 1 to 5."""
    rows = _forecasts(spark, folder).where(F.col("Priority").isin(reports.DEFAULT_PRIORITIES))
    return reports.bucket_forecast_all_districts(rows)


def priority_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly incidents per priority over all seven districts."""
    return reports.priority_totals(_selected(spark, folder, reports.ALL_DISTRICTS))


def priority_share(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly priority totals with their shares of the hour."""
    return reports.priority_share(priority_totals(spark, folder))


def forecast_priority_share(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly forecast totals per priority over all seven districts, with shares."""
    rows = reports.select_series(_forecasts(spark, folder), reports.ALL_DISTRICTS)
    return reports.forecast_priority_share(rows)


def share_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Priority shares labelled for the area chart."""
    return reports.share_labels(priority_share(spark, folder))


def forecast_for_shown_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of Districts 1 and 4 where those districts have actuals."""
    chosen = ["District 1", "District 4"]
    selected = _selected(spark, folder, chosen)
    return reports.forecast_for_shown_series(reports.select_series(_forecasts(spark, folder), chosen), selected)


def forecast_tail_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast shares from each priority's last actual hour on."""
    return reports.forecast_tail_by_priority(priority_totals(spark, folder), forecast_priority_share(spark, folder))


def area_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Area chart rows for actuals and forecasts."""
    gold = _sparse(spark, folder)
    actuals = reports.select_series(reports.dashboard_actuals(gold), reports.ALL_DISTRICTS)
    totals = reports.priority_totals(actuals)
    forecasts = reports.select_series(_forecasts(spark, folder, gold), reports.ALL_DISTRICTS)
    tail = reports.forecast_tail_by_priority(totals, reports.forecast_priority_share(forecasts))
    return reports.area_chart_data(reports.share_labels(reports.priority_share(totals)), tail)


def line_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Line chart rows: six-hour buckets of District 1's actuals and forecasts."""
    gold = _sparse(spark, folder)
    actuals = reports.select_series(reports.dashboard_actuals(gold), reports.DEFAULT_DISTRICTS)
    return reports.line_chart_data(actuals, reports.select_series(_forecasts(spark, folder, gold)))


# -------------------------------------------------------------------------- map


def _bounds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOUNDS)


def boundary_scan(spark: SparkSession, folder: str) -> DataFrame:
    """District shapes with their District property."""
    return boundaries.boundary_scan(_bounds(spark, folder))


def reproject_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """District shapes in longitude and latitude degrees."""
    return geo.reproject_boundaries(_bounds(spark, folder))


def boundary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes matched to last-week district totals."""
    return geo.boundary_totals(reproject_boundaries(spark, folder), district_last_week(spark, folder))


def district_map_features(spark: SparkSession, folder: str) -> DataFrame:
    """One GeoJSON feature per district with totals and colour."""
    return geo.district_map_features(boundary_totals(spark, folder))

