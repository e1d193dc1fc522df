"""Expected results of the jobs, stated in DuckDB SQL over the stored tables.

Each constant states what one job returns when the tables are registered as
views under their names (``call_records``, ``call_pages``, ``call_forecasts``,
``district_bounds``). Tests run both engines and compare. The statements are
written from the definitions, independently of the Spark code, and share a few
common table expressions: silver, hourly counts, the run date and dense gold.

Conventions of the translation: timestamps are naive UTC (``make_timestamp``
of microseconds); SQL ``round`` of a double is taken on its shortest decimal
text, as Spark does; NumPy rounding is ``round_even``.
"""

from __future__ import annotations

def _silver(bronze: str = "call_records") -> str:
    return f"""
    SELECT incident_id, called_at,
           'P' || priority AS priority,
           'D' || CAST(CAST(trunc(council_district) AS BIGINT) AS VARCHAR) AS council_district,
           day, call_code, call_description, category, officer_initiated, zip_code,
           neighborhood, block_address, longitude, latitude, intake_minutes,
           dispatch_minutes, travel_minutes, total_response_minutes,
           make_timestamp(called_at * 1000) AS called_at_timestamp,
           CAST(make_timestamp(called_at * 1000) AS DATE) AS called_at_date,
           date_trunc('hour', make_timestamp(called_at * 1000)) AS called_at_hour
    FROM {bronze}
    WHERE priority BETWEEN '1' AND '5'
      AND council_district BETWEEN 1.0 AND 7.0 AND NOT isnan(council_district)"""


def _gold_ctes(bronze: str, as_of: str, product: bool = False) -> str:
    """CTEs silver, counts, bounds, keys, dense and sparse for a bronze relation and run date."""
    keys = (
        "SELECT d.council_district, p.priority FROM (SELECT DISTINCT council_district FROM silver) d, "
        "(SELECT DISTINCT priority FROM silver) p"
        if product
        else "SELECT DISTINCT council_district, priority FROM silver"
    )
    return f"""
    silver AS ({_silver(bronze)}),
    counts AS (SELECT council_district, priority, called_at_hour, count(*) AS call_count
               FROM silver GROUP BY ALL),
    run AS (SELECT CAST(CAST({as_of} AS DATE) AS TIMESTAMP) AS cut),
    bounds AS (SELECT min(called_at_hour) AS lo, max(called_at_hour) AS hi FROM silver),
    keys AS ({keys}),
    grid AS (SELECT k.council_district, k.priority, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS called_at_hour
             FROM keys k, bounds b),
    dense AS (SELECT g.council_district, g.priority, g.called_at_hour, coalesce(c.call_count, 0) AS call_count
              FROM grid g LEFT JOIN counts c USING (council_district, priority, called_at_hour)
              WHERE g.called_at_hour < (SELECT cut FROM run)),
    sparse AS (SELECT * FROM counts WHERE called_at_hour < (SELECT cut FROM run))"""


STORED_AS_OF = "'2026-05-28'"
_GOLD = _gold_ctes("call_records", STORED_AS_OF)

# ------------------------------------------------------------------ silver

VALID_PRIORITY_SQL = "SELECT * FROM call_records WHERE priority BETWEEN '1' AND '5'"

VALID_DISTRICT_SQL = (
    "SELECT * FROM call_records WHERE council_district BETWEEN 1.0 AND 7.0 AND NOT isnan(council_district)"
)

CLEAN_CALLS_SQL = _silver()

CODE_LABELS_SQL = f"SELECT incident_id, council_district, priority FROM ({_silver()})"

EVENT_TIME_COLUMNS_SQL = """
SELECT incident_id, called_at,
       make_timestamp(called_at * 1000) AS called_at_timestamp,
       CAST(make_timestamp(called_at * 1000) AS DATE) AS called_at_date,
       date_trunc('hour', make_timestamp(called_at * 1000)) AS called_at_hour
FROM call_records"""

# -------------------------------------------------------------------- gold

HOURLY_COUNTS_SQL = f"WITH {_GOLD} SELECT * FROM counts"

DISTINCT_KEYS_SQL = f"WITH {_GOLD} SELECT DISTINCT council_district, priority FROM silver"

TIME_BOUNDS_SQL = f"WITH {_GOLD} SELECT lo AS min_hour, hi AS max_hour FROM bounds"

GRID_OBSERVED_SQL = f"WITH {_GOLD} SELECT * FROM grid"

GRID_PRODUCT_SQL = f"WITH {_gold_ctes('call_records', STORED_AS_OF, product=True)} SELECT * FROM grid"

GOLD_SPARSE_SQL = f"WITH {_GOLD} SELECT * FROM sparse"

GOLD_DENSE_SQL = f"WITH {_GOLD} SELECT * FROM dense"

GOLD_DENSE_PRODUCT_SQL = f"WITH {_gold_ctes('call_records', STORED_AS_OF, product=True)} SELECT * FROM dense"

CLOSED_DAYS_SQL = f"""WITH {_GOLD}
SELECT * FROM counts
WHERE called_at_hour < CAST(CAST({STORED_AS_OF} AS DATE) - 1 AS TIMESTAMP)"""

ORDERED_SERIES_SQL = f"WITH {_GOLD} SELECT * FROM sparse ORDER BY council_district, priority, called_at_hour"

ROW_COUNTS_SQL = f"""WITH {_GOLD}
SELECT 'bronze' AS stage, count(*) AS rows FROM call_records
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold_sparse', count(*) FROM sparse
UNION ALL SELECT 'gold_dense', count(*) FROM dense"""

# --------------------------------------------------------------- forecasts


def _round2(x: str) -> str:
    """SQL ``round(x, 2)`` of a double, half up on its shortest decimal text."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE)"


def _forecast_ctes(gold: str) -> str:
    """CTEs over a gold relation: lines, residuals, slot terms, spread and future hours."""
    return f"""
    g AS (SELECT council_district, priority, called_at_hour, CAST(call_count AS DOUBLE) AS y,
                 epoch(called_at_hour) / 3600.0 AS t,
                 CAST((floor(epoch(called_at_hour) / 3600) + 72) % 168 AS INTEGER) AS slot
          FROM {gold}),
    lines AS (SELECT council_district, priority,
                     CASE WHEN count(DISTINCT t) > 1 THEN regr_slope(y, t) ELSE 0 END AS slope,
                     CASE WHEN count(DISTINCT t) > 1 THEN regr_intercept(y, t) ELSE avg(y) END AS intercept,
                     max(called_at_hour) AS last_hour
              FROM g GROUP BY ALL),
    resid AS (SELECT g.council_district, g.priority, g.slot, g.y - (l.intercept + l.slope * g.t) AS r
              FROM g JOIN lines l USING (council_district, priority)),
    season AS (SELECT council_district, priority, slot, avg(r) AS s FROM resid GROUP BY ALL),
    spread AS (SELECT r.council_district, r.priority, stddev_samp(r.r - s.s) AS sd
               FROM resid r JOIN season s USING (council_district, priority, slot) GROUP BY ALL),
    horizon AS (SELECT CAST(CAST(max(called_at_hour) AS DATE) + 7 AS TIMESTAMP) AS end_hour FROM g),
    future AS (SELECT l.council_district, l.priority, l.slope, l.intercept,
                      unnest(generate_series(l.last_hour + INTERVAL 1 HOUR,
                                             (SELECT end_hour FROM horizon) - INTERVAL 1 HOUR,
                                             INTERVAL 1 HOUR)) AS called_at_hour
               FROM lines l),
    raw AS (SELECT f.council_district, f.priority, f.called_at_hour,
                   f.intercept + f.slope * (epoch(f.called_at_hour) / 3600.0) + coalesce(s.s, 0) AS raw,
                   sp.sd
            FROM future f
            LEFT JOIN season s ON s.council_district = f.council_district AND s.priority = f.priority
                 AND s.slot = CAST((floor(epoch(f.called_at_hour) / 3600) + 72) % 168 AS INTEGER)
            LEFT JOIN spread sp ON sp.council_district = f.council_district AND sp.priority = f.priority)"""


FORECAST_HORIZON_SQL = f"WITH {_GOLD} SELECT CAST(max(called_at_hour) AS DATE) + 7 AS horizon FROM dense"

FORECAST_SERIES_SQL = f"""WITH {_GOLD}, {_forecast_ctes('dense')}
SELECT council_district, priority, called_at_hour, {_round2('greatest(raw, 0)')} AS call_count_forecast
FROM raw"""

FORECAST_INTERVAL_SQL = f"""WITH {_GOLD}, {_forecast_ctes('dense')}
SELECT council_district, priority, called_at_hour,
       {_round2('greatest(raw, 0)')} AS call_count_forecast,
       CASE WHEN sd IS NULL OR isnan(sd) THEN {_round2('greatest(raw, 0)')}
            ELSE {_round2('greatest(raw - 1.6448536 * sd, 0)')} END AS call_count_forecast_lower,
       CASE WHEN sd IS NULL OR isnan(sd) THEN {_round2('greatest(raw, 0)')}
            ELSE {_round2('greatest(raw + 1.6448536 * sd, 0)')} END AS call_count_forecast_upper
FROM raw"""

# ------------------------------------------------------------------ ingest


def _records(pages: str, keep: str) -> str:
    """One row per feature of the readable requests of ``pages`` with ``keep`` columns."""
    return f"""
    SELECT {keep},
           json_extract_string(f, '$.attributes.incident_id') AS incident_id,
           CAST(json_extract(f, '$.attributes.called_at') AS BIGINT) AS called_at,
           json_extract_string(f, '$.attributes.priority') AS priority,
           CAST(json_extract(f, '$.attributes.council_district') AS DOUBLE) AS council_district,
           json_extract_string(f, '$.attributes.call_code') AS call_code,
           json_extract_string(f, '$.attributes.call_description') AS call_description,
           json_extract_string(f, '$.attributes.category') AS category,
           json_extract_string(f, '$.attributes.officer_initiated') AS officer_initiated,
           json_extract_string(f, '$.attributes.zip_code') AS zip_code,
           json_extract_string(f, '$.attributes.neighborhood') AS neighborhood,
           json_extract_string(f, '$.attributes.block_address') AS block_address,
           CAST(json_extract(f, '$.attributes.longitude') AS DOUBLE) AS longitude,
           CAST(json_extract(f, '$.attributes.latitude') AS DOUBLE) AS latitude,
           CAST(json_extract(f, '$.attributes.intake_minutes') AS DOUBLE) AS intake_minutes,
           CAST(json_extract(f, '$.attributes.dispatch_minutes') AS DOUBLE) AS dispatch_minutes,
           CAST(json_extract(f, '$.attributes.travel_minutes') AS DOUBLE) AS travel_minutes,
           CAST(json_extract(f, '$.attributes.total_response_minutes') AS DOUBLE) AS total_response_minutes
    FROM (SELECT *, unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS f FROM {pages})"""


_READABLE = (
    "SELECT * FROM call_pages WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) "
    "AND json_type(json_extract(body, '$.features')) = 'ARRAY'"
)

_RECORD_COLUMNS = (
    "incident_id, called_at, priority, council_district, call_code, call_description, category, "
    "officer_initiated, zip_code, neighborhood, block_address, longitude, latitude, intake_minutes, "
    "dispatch_minutes, travel_minutes, total_response_minutes"
)

_SCAN_CTES = f"""
    readable AS ({_READABLE}),
    chosen AS (SELECT * FROM (
                   SELECT *, row_number() OVER (PARTITION BY pull_id, result_offset
                                                ORDER BY requested_at DESC, page_id DESC) AS rn
                   FROM readable
                   WHERE result_offset >= 0 AND result_offset % 2000 = 0
                     AND result_offset < reported_count + 2000)
               WHERE rn = 1),
    scan AS ({_records('chosen', 'pull_id, result_offset')}),
    loads AS (SELECT pull_id, min(requested_at) AS started,
                     CAST(timezone('UTC', min(requested_at)) AS DATE) AS load_date
              FROM call_pages GROUP BY pull_id),
    distinct_records AS (SELECT DISTINCT pull_id, {_RECORD_COLUMNS} FROM scan),
    unseen AS (SELECT d.* FROM distinct_records d
               WHERE NOT EXISTS (SELECT 1 FROM {{stored}} b WHERE b.incident_id = d.incident_id)),
    ranked AS (SELECT u.*, l.started, strftime(l.load_date + 1, '%Y-%m-%d') AS day,
                      min(l.started) OVER (PARTITION BY u.incident_id) AS first_start
               FROM unseen u JOIN loads l USING (pull_id)),
    appended AS (SELECT incident_id, called_at, priority, council_district, day, call_code,
                        call_description, category, officer_initiated, zip_code, neighborhood,
                        block_address, longitude, latitude, intake_minutes, dispatch_minutes,
                        travel_minutes, total_response_minutes
                 FROM ranked WHERE started = first_start)"""

FLATTEN_FEATURES_SQL = _records(f"({_READABLE})", "page_id")

PAGED_SCAN_SQL = f"WITH {_SCAN_CTES.format(stored='call_records')} SELECT * FROM scan"

QUARANTINE_PAGES_SQL = """
SELECT page_id, pull_id, result_offset, http_status,
       CASE WHEN http_status <> 200 THEN 'status'
            WHEN body IS NULL THEN 'no_body'
            ELSE 'malformed' END AS reason
FROM call_pages
WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR coalesce(json_type(json_extract(body, '$.features')), '') <> 'ARRAY'"""

DEDUPE_RECORDS_SQL = f"WITH {_SCAN_CTES.format(stored='call_records')} SELECT * FROM distinct_records"

NEW_RECORDS_SQL = f"""WITH {_SCAN_CTES.format(stored='call_records')}
SELECT s.* FROM scan s WHERE NOT EXISTS (SELECT 1 FROM call_records b WHERE b.incident_id = s.incident_id)"""

STAMP_LOAD_DAY_SQL = f"""WITH {_SCAN_CTES.format(stored='call_records')}
SELECT pull_id, load_date, strftime(load_date + 1, '%Y-%m-%d') AS day FROM loads"""

RESUME_DATE_SQL = """
SELECT strftime(CAST(make_timestamp(max(called_at) * 1000) AS DATE) - 1, '%Y-%m-%d') AS since_date
FROM call_records"""

INCREMENTAL_INGEST_SQL = f"WITH {_SCAN_CTES.format(stored='call_records')} SELECT * FROM appended"

INITIAL_LOAD_SQL = (
    f"WITH empty_bronze AS (SELECT * FROM call_records WHERE false), "
    f"{_SCAN_CTES.format(stored='empty_bronze')} SELECT * FROM appended"
)

_DAILY_BRONZE = f"""
    appended_rows AS (WITH {_SCAN_CTES.format(stored='call_records')} SELECT * FROM appended),
    bronze_after AS (SELECT * FROM call_records UNION ALL SELECT * FROM appended_rows),
    last_load AS (SELECT max(CAST(timezone('UTC', requested_at) AS DATE)) AS d FROM call_pages)"""

DAILY_REFRESH_JOB_SQL = f"""WITH {_DAILY_BRONZE},
{_gold_ctes('bronze_after', '(SELECT d FROM last_load)')}, {_forecast_ctes('dense')}
SELECT council_district, priority, called_at_hour, {_round2('greatest(raw, 0)')} AS call_count_forecast
FROM raw"""

REFRESH_TABLES_SQL = FORECAST_SERIES_SQL

# ---------------------------------------------------------------- dashboard

_DASH = f"""{_GOLD},
    latest AS (SELECT max(called_at_hour) AS m FROM sparse),
    months AS (SELECT * FROM sparse
               WHERE called_at_hour >= CAST(CAST((SELECT m FROM latest) AS DATE) - INTERVAL 2 MONTH AS DATE)),
    actuals AS (SELECT 'District ' || right(council_district, 1) AS District,
                       TRY_CAST(right(priority, 1) AS INTEGER) AS Priority,
                       called_at_hour AS Call_Hour, call_count AS Incidents FROM months),
    stored_forecasts AS (SELECT council_district, priority, CAST(timezone('UTC', called_at_hour) AS TIMESTAMP) AS called_at_hour,
                                call_count_forecast FROM call_forecasts),
    after_actuals AS (SELECT * FROM stored_forecasts WHERE called_at_hour > (SELECT m FROM latest)),
    forecasts AS (SELECT 'District ' || right(council_district, 1) AS District,
                         TRY_CAST(right(priority, 1) AS INTEGER) AS Priority,
                         called_at_hour AS Call_Hour, call_count_forecast AS Incidents FROM after_actuals),
    sel AS (SELECT * FROM actuals WHERE District IN ('District 1') AND Priority IN (1, 2, 3, 4, 5)),
    sel_all AS (SELECT * FROM actuals WHERE District IN ('District 1', 'District 2', 'District 3',
                'District 4', 'District 5', 'District 6', 'District 7') AND Priority IN (1, 2, 3, 4, 5)),
    weeks AS (SELECT *, Call_Hour > (SELECT max(Call_Hour) FROM sel) - INTERVAL 7 DAY AS this_week
              FROM sel WHERE Call_Hour >= (SELECT max(Call_Hour) FROM sel) - INTERVAL 14 DAY),
    wow AS (SELECT CAST(coalesce(sum(Incidents) FILTER (WHERE this_week), 0) AS BIGINT) AS this_week_incidents,
                   CAST(coalesce(sum(Incidents) FILTER (WHERE NOT this_week), 0) AS BIGINT) AS prior_week_incidents
            FROM weeks),
    hp AS (SELECT count(*) FILTER (WHERE this_week AND Priority IN (4, 5) AND Incidents > 0) AS this_week_cells,
                  count(*) FILTER (WHERE NOT this_week AND Priority IN (4, 5) AND Incidents > 0) AS prior_week_cells,
                  CAST(coalesce(sum(Incidents) FILTER (WHERE this_week AND Priority IN (4, 5) AND Incidents > 0), 0) AS BIGINT) AS this_week_calls,
                  CAST(coalesce(sum(Incidents) FILTER (WHERE NOT this_week AND Priority IN (4, 5) AND Incidents > 0), 0) AS BIGINT) AS prior_week_calls
           FROM weeks),
    last_week AS (SELECT District, CAST(sum(Incidents) AS BIGINT) AS incidents,
                         count(*) FILTER (WHERE Priority IN (4, 5)) AS high_priority_cells
                  FROM sel_all WHERE Call_Hour > (SELECT max(Call_Hour) FROM sel_all) - INTERVAL 7 DAY
                  GROUP BY District),
    totals AS (SELECT Call_Hour, Priority, CAST(sum(Incidents) AS BIGINT) AS Incidents FROM sel_all GROUP BY ALL),
    shares AS (SELECT *, round_even(Incidents / nullif(sum(Incidents) OVER (PARTITION BY Call_Hour), 0) * 100, 2) AS pct_total
               FROM totals),
    f_totals AS (SELECT Call_Hour, Priority, sum(coalesce(Incidents, 0)) AS Incidents
                 FROM forecasts WHERE District IN ('District 1', 'District 2', 'District 3', 'District 4',
                 'District 5', 'District 6', 'District 7') AND Priority IN (1, 2, 3, 4, 5) GROUP BY ALL),
    f_shares AS (SELECT *, round_even(Incidents / nullif(sum(Incidents) OVER (PARTITION BY Call_Hour), 0) * 100, 2) AS pct_total
                 FROM f_totals),
    f_tail AS (SELECT f.* FROM f_shares f JOIN (SELECT Priority, max(Call_Hour) AS last FROM totals GROUP BY Priority) t
               ON f.Priority = t.Priority WHERE f.Call_Hour >= t.last),
    colors AS (SELECT * FROM (VALUES ('District 1', '#636EFA'), ('District 2', '#EF553B'),
               ('District 3', '#00CC96'), ('District 4', '#AB63FA'), ('District 5', '#FFA15A'),
               ('District 6', '#19D3F3'), ('District 7', '#FF6692'), ('Aggregated Districts', '#636EFA'))
               c(District, color))"""


def _bucket(col: str, hours: int = 6) -> str:
    w = hours * 3600
    return f"make_timestamp(CAST(round_even(epoch({col}) / {w}.0, 0) * {w} AS BIGINT) * 1000000)"


def _pct_change(this: str, prior: str) -> str:
    return f"round_even((CAST({this} AS DOUBLE) / nullif(CAST({prior} AS DOUBLE), 0) - 1) * 100, 1)"


TRAILING_MONTHS_SQL = f"WITH {_DASH} SELECT * FROM months"

FORECAST_AFTER_ACTUALS_SQL = f"WITH {_DASH} SELECT * FROM after_actuals"

DASHBOARD_ACTUALS_SQL = f"WITH {_DASH} SELECT * FROM actuals"

DASHBOARD_FORECASTS_SQL = f"WITH {_DASH} SELECT * FROM forecasts"

SELECT_SERIES_SQL = f"WITH {_DASH} SELECT * FROM sel"

TRAILING_WEEKS_SQL = f"WITH {_DASH} SELECT * FROM weeks"

FLAG_HIGH_PRIORITY_SQL = (
    f"WITH {_DASH} SELECT *, CASE WHEN Priority IN (4, 5) THEN 1 ELSE 0 END AS high_priority FROM sel"
)

WEEK_OVER_WEEK_SQL = f"""WITH {_DASH}
SELECT this_week_incidents, prior_week_incidents,
       {_pct_change('this_week_incidents', 'prior_week_incidents')} AS change_pct
FROM wow"""

HIGH_PRIORITY_WEEK_OVER_WEEK_SQL = f"""WITH {_DASH}
SELECT this_week_cells, prior_week_cells, {_pct_change('this_week_cells', 'prior_week_cells')} AS cells_change_pct,
       this_week_calls, prior_week_calls, {_pct_change('this_week_calls', 'prior_week_calls')} AS calls_change_pct
FROM hp"""

STATS_CARDS_SQL = f"""WITH {_DASH}
SELECT 'incidents' AS card, format('{{:,}}', this_week_incidents) AS value,
       printf('%.1f%%', {_pct_change('this_week_incidents', 'prior_week_incidents')}) AS delta
FROM wow
UNION ALL
SELECT 'high_priority', format('{{:,}}', this_week_cells),
       printf('%.1f%%', {_pct_change('this_week_cells', 'prior_week_cells')})
FROM hp"""

DISTRICT_LAST_WEEK_SQL = f"WITH {_DASH} SELECT * FROM last_week"

ATTACH_DISTRICT_TOTALS_SQL = f"""WITH {_DASH}
SELECT s.District, s.Priority, s.Call_Hour, s.Incidents, w.incidents AS incidents_last_7_days,
       w.high_priority_cells AS high_priority_last_7_days, c.color AS district_color
FROM sel_all s JOIN last_week w USING (District) LEFT JOIN colors c USING (District)"""

BUCKET_BY_DISTRICT_SQL = f"""WITH {_DASH}
SELECT District, {_bucket('Call_Hour')} AS Call_Hour, CAST(sum(Incidents) AS BIGINT) AS Incidents
FROM sel GROUP BY 1, 2"""

BUCKET_ALL_DISTRICTS_SQL = f"""WITH {_DASH}
SELECT 'Aggregated Districts' AS District, {_bucket('Call_Hour')} AS Call_Hour, CAST(sum(Incidents) AS BIGINT) AS Incidents
FROM sel_all GROUP BY 2"""

BUCKET_FORECAST_BY_DISTRICT_SQL = f"""WITH {_DASH}
SELECT District, {_bucket('Call_Hour')} AS Call_Hour, sum(coalesce(Incidents, 0)) AS Incidents
FROM forecasts WHERE District IN ('District 1') AND Priority IN (1, 2, 3, 4, 5) GROUP BY 1, 2"""

BUCKET_FORECAST_ALL_DISTRICTS_SQL = f"""WITH {_DASH}
SELECT 'Aggregated Districts' AS District, {_bucket('Call_Hour')} AS Call_Hour, sum(coalesce(Incidents, 0)) AS Incidents
FROM forecasts WHERE Priority IN (1, 2, 3, 4, 5) GROUP BY 2"""

PRIORITY_TOTALS_SQL = f"WITH {_DASH} SELECT * FROM totals"

PRIORITY_SHARE_SQL = f"WITH {_DASH} SELECT * FROM shares"

FORECAST_PRIORITY_SHARE_SQL = f"WITH {_DASH} SELECT * FROM f_shares"

SHARE_LABELS_SQL = f"""WITH {_DASH}
SELECT strftime(Call_Hour, '%Y-%m-%d %H:%M:%S') AS CALL_HOUR, 'Priority ' || Priority AS PRIORITY,
       Incidents AS INCIDENTS, pct_total FROM shares"""

FORECAST_FOR_SHOWN_SERIES_SQL = f"""WITH {_DASH}
SELECT * FROM forecasts
WHERE District IN ('District 1', 'District 4') AND Priority IN (1, 2, 3, 4, 5)
  AND District IN (SELECT District FROM actuals
                   WHERE District IN ('District 1', 'District 4') AND Priority IN (1, 2, 3, 4, 5))"""

FORECAST_TAIL_BY_PRIORITY_SQL = f"WITH {_DASH} SELECT * FROM f_tail"

AREA_CHART_DATA_SQL = f"""WITH {_DASH}
SELECT 'actual' AS kind, strftime(Call_Hour, '%Y-%m-%d %H:%M:%S') AS CALL_HOUR, 'Priority ' || Priority AS PRIORITY,
       CAST(Incidents AS DOUBLE) AS INCIDENTS, pct_total FROM shares
UNION ALL
SELECT 'forecast', strftime(Call_Hour, '%Y-%m-%d %H:%M:%S'), 'Priority ' || Priority,
       CAST(Incidents AS DOUBLE), pct_total FROM f_tail"""

LINE_CHART_DATA_SQL = f"""WITH {_DASH}
SELECT 'actual' AS kind, District, {_bucket('Call_Hour')} AS Call_Hour, CAST(sum(Incidents) AS DOUBLE) AS Incidents
FROM sel GROUP BY 1, 2, 3
UNION ALL
SELECT 'forecast', District, {_bucket('Call_Hour')}, sum(coalesce(Incidents, 0))
FROM forecasts
WHERE District IN ('District 1') AND Priority IN (1, 2, 3, 4, 5) AND District IN (SELECT District FROM sel)
GROUP BY 1, 2, 3"""

# --------------------------------------------------------------------- map

_EARTH_RADIUS = "6378137.0"

BOUNDARY_SCAN_SQL = "SELECT objectid, properties.District AS District, geometry FROM district_bounds"

REPROJECT_BOUNDARIES_SQL = f"""
SELECT objectid, properties.District AS District,
       {{'type': geometry.type,
        'coordinates': list_transform(geometry.coordinates, lambda ring: list_transform(ring, lambda p:
            [degrees(p[1] / {_EARTH_RADIUS}), degrees(2 * atan(exp(p[2] / {_EARTH_RADIUS})) - pi() / 2)]))}} AS geometry
FROM district_bounds WHERE geometry IS NOT NULL"""

BOUNDARY_TOTALS_SQL = f"""WITH {_DASH}, shapes AS ({REPROJECT_BOUNDARIES_SQL})
SELECT 'District ' || substr(s.District, 2, 1) AS District, s.objectid, w.incidents, w.high_priority_cells, s.geometry
FROM shapes s JOIN last_week w ON w.District = 'District ' || substr(s.District, 2, 1)
WHERE s.District IS NOT NULL"""

# The streamed jobs end with the same rows as their batch forms.
STREAM_CLEAN_SQL = CLEAN_CALLS_SQL

STREAM_INGEST_PAGES_SQL = INCREMENTAL_INGEST_SQL

UNION_BATCHES_SQL = f"""
WITH feats AS ({_records(f"({_READABLE})", "page_id, f")})
SELECT page_id, {_RECORD_COLUMNS}, json_extract_string(f, '$.attributes.source_note') AS source_note
FROM feats"""

# ------------------------------------------------------- tables and labels

TABLE_SCAN_SQL = "SELECT * FROM call_records"

APPEND_ROWS_SQL = "SELECT * FROM call_records"

MATERIALIZE_SQL = GOLD_SPARSE_SQL

GAP_FILL_SQL = f"""WITH {_GOLD}
SELECT g.council_district, g.priority, g.called_at_hour, coalesce(c.call_count, 0) AS call_count
FROM grid g LEFT JOIN counts c USING (council_district, priority, called_at_hour)"""

DISPLAY_LABELS_SQL = f"""WITH {_GOLD}
SELECT 'District ' || right(council_district, 1) AS District, TRY_CAST(right(priority, 1) AS INTEGER) AS Priority,
       called_at_hour AS Call_Hour, call_count AS Incidents
FROM sparse"""

# ------------------------------------------- backfill, publishing, checks

_BACKFILL_CTES = (
    _SCAN_CTES.format(stored="call_records")
    .replace("FROM call_pages", "FROM backfill_pages")
    .replace("unseen AS (SELECT d.* FROM distinct_records d\n               WHERE", "unseen AS (SELECT d.* FROM distinct_records d\n               WHERE d.pull_id NOT IN (SELECT pull_id FROM gaps) AND")
    .replace("    distinct_records AS", """    gaps AS (SELECT pull_id, list(due ORDER BY due) AS missing_offsets
             FROM (SELECT pull_id, unnest(range(0, max(reported_count), 2000)) AS due FROM backfill_pages GROUP BY pull_id) d
             WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.pull_id = d.pull_id AND c.result_offset = d.due)
             GROUP BY pull_id),
    distinct_records AS""")
    .replace("FROM ranked WHERE started = first_start", ", pull_id FROM ranked WHERE started = first_start")
)

BACKFILL_LOADS_SQL = f"""WITH {_BACKFILL_CTES},
read AS (SELECT pull_id, count(*) AS n FROM scan GROUP BY pull_id),
added AS (SELECT pull_id, count(*) AS n FROM appended GROUP BY pull_id)
SELECT l.pull_id,
       CASE WHEN g.pull_id IS NOT NULL THEN 'incomplete' WHEN r.n IS NULL THEN 'empty' ELSE 'complete' END AS status,
       coalesce(g.missing_offsets, []) AS missing_offsets,
       coalesce(r.n, 0) AS records_read, coalesce(a.n, 0) AS records_appended
FROM loads l LEFT JOIN gaps g USING (pull_id) LEFT JOIN read r USING (pull_id) LEFT JOIN added a USING (pull_id)"""

UPDATE_GOLD_SQL = f"""WITH {_SCAN_CTES.format(stored='call_records')},
stored AS (SELECT council_district, priority, called_at_hour, count(*) AS n FROM ({_silver()}) GROUP BY ALL),
added AS (SELECT council_district, priority, called_at_hour, count(*) AS n FROM ({_silver('appended')}) GROUP BY ALL)
SELECT a.council_district, a.priority, a.called_at_hour, coalesce(s.n, 0) AS old_count, coalesce(s.n, 0) + a.n AS new_count
FROM added a LEFT JOIN stored s USING (council_district, priority, called_at_hour)
WHERE a.called_at_hour < TIMESTAMP '2026-05-30 00:00:00'"""

REJECTED_CALLS_SQL = """
WITH judged AS (
    SELECT day, coalesce(priority BETWEEN '1' AND '5', false) AS p,
           coalesce(council_district BETWEEN 1 AND 7 AND NOT isnan(council_district), false) AS d
    FROM call_records),
loaded AS (SELECT day, count(*) AS loaded FROM call_records GROUP BY day)
SELECT j.day, CASE WHEN p THEN 'district' WHEN d THEN 'priority' ELSE 'both' END AS reason,
       count(*) AS rejected, any_value(l.loaded) AS loaded
FROM judged j JOIN loaded l ON l.day IS NOT DISTINCT FROM j.day
WHERE NOT (p AND d) GROUP BY 1, 2"""

STORED_FORECAST_ERRORS_SQL = f"""WITH {_GOLD}
SELECT council_district, priority, count(f.call_count_forecast) AS hours,
       CAST(coalesce(sum(d.call_count) FILTER (f.call_count_forecast IS NOT NULL), 0) AS BIGINT) AS calls,
       sum(f.call_count_forecast) AS forecast_calls, avg(abs(d.call_count - f.call_count_forecast)) AS mae,
       CAST(coalesce(sum(d.call_count) FILTER (f.call_count_forecast IS NULL), 0) AS BIGINT) AS uncovered_calls
FROM dense d LEFT JOIN (SELECT council_district, priority, CAST(timezone('UTC', called_at_hour) AS TIMESTAMP) AS called_at_hour,
                               call_count_forecast FROM call_forecasts) f USING (council_district, priority, called_at_hour)
WHERE d.called_at_hour >= (SELECT min(CAST(timezone('UTC', called_at_hour) AS TIMESTAMP)) FROM call_forecasts)
GROUP BY ALL"""

PUBLISH_TABLES_SQL = f"""
SELECT 'bronze' AS stage, count(*) AS rows, date_trunc('hour', make_timestamp(min(called_at) * 1000)) AS first_hour,
       date_trunc('hour', make_timestamp(max(called_at) * 1000)) AS last_hour FROM call_records
UNION ALL SELECT 'silver', count(*), min(called_at_hour), max(called_at_hour) FROM ({_silver()})
UNION ALL SELECT 'gold', count(*), min(called_at_hour), max(called_at_hour) FROM ({GOLD_DENSE_SQL})
UNION ALL SELECT 'forecast', count(*), min(called_at_hour), max(called_at_hour) FROM ({FORECAST_SERIES_SQL})"""

# ------------------------------------------- the source itself, alerts, corrections

READ_SOURCE_SQL = """
WITH due AS (SELECT pull_id, max(reported_count) AS total, unnest(range(0, max(reported_count) + 2000, 2000)) AS result_offset
             FROM backfill_pages GROUP BY pull_id),
answers AS (SELECT pull_id, result_offset,
                   row_number() OVER (PARTITION BY pull_id, result_offset ORDER BY requested_at, page_id) AS attempt,
                   CASE WHEN http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.features')) = 'ARRAY'
                        THEN json_array_length(body, '$.features') END AS records
            FROM backfill_pages),
asked AS (SELECT d.*, coalesce(min(a.attempt) FILTER (a.records IS NOT NULL), max(a.attempt), 0) AS attempts,
                 min_by(a.records, a.attempt) FILTER (a.records IS NOT NULL) AS records
          FROM due d LEFT JOIN answers a USING (pull_id, result_offset) GROUP BY ALL)
SELECT pull_id, result_offset, attempts, records,
       bool_and(result_offset >= total OR coalesce(records, -1) >= least(2000, total - result_offset)) OVER (PARTITION BY pull_id) AS delivered
FROM asked"""

STREAM_REFRESH_SQL = f"""WITH {_DAILY_BRONZE}, {_gold_ctes("bronze_after", "'2026-05-30'")}
SELECT * FROM sparse"""

SURGE_HOURS_SQL = f"""WITH {_DAILY_BRONZE}, {_gold_ctes("bronze_after", "'2026-05-30'")}
SELECT council_district, priority, called_at_hour, s.call_count, f.call_count_forecast, f.call_count_forecast_upper
FROM sparse s JOIN ({FORECAST_INTERVAL_SQL}) f USING (council_district, priority, called_at_hour)
WHERE s.call_count > f.call_count_forecast_upper"""

_VALUES = ", ".join(
    f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if name in ("council_district", "longitude", "latitude") or name.endswith("_minutes") else name
    for name in _RECORD_COLUMNS.split(", ")
)

REVISED_CALLS_SQL = f"""WITH {_SCAN_CTES.format(stored='call_records').replace("$.features') AS JSON[])) AS f FROM chosen", "$.features') AS JSON[])) AS f, generate_subscripts(CAST(json_extract(body, '$.features') AS JSON[]), 1) AS place FROM chosen").replace("SELECT pull_id, result_offset,", "SELECT pull_id, result_offset, place,")},
newest AS (SELECT s.*, strftime(l.load_date + 1, '%Y-%m-%d') AS day
           FROM scan s JOIN loads l USING (pull_id) WHERE incident_id IN (SELECT incident_id FROM call_records)
           QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY l.started DESC, pull_id DESC, result_offset DESC, place DESC) = 1),
changed AS (SELECT {_VALUES} FROM newest EXCEPT SELECT {_VALUES} FROM call_records)
SELECT incident_id, called_at, priority, council_district, day, call_code, call_description, category, officer_initiated, zip_code,
       neighborhood, block_address, longitude, latitude, intake_minutes, dispatch_minutes, travel_minutes, total_response_minutes
FROM newest WHERE incident_id IN (SELECT incident_id FROM changed)"""

RECOVER_DISTRICTS_SQL = f"""
WITH rings AS (SELECT objectid, properties.District AS district, unnest(geometry.coordinates) AS ring
               FROM district_bounds WHERE geometry IS NOT NULL AND properties.District IS NOT NULL),
edges AS (SELECT objectid, district, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
lost AS (SELECT row_number() OVER () AS n, *, radians(longitude) * {_EARTH_RADIUS} AS x,
                ln(tan(radians(latitude) / 2 + pi() / 4)) * {_EARTH_RADIUS} AS y
         FROM call_records
         WHERE priority BETWEEN '1' AND '5' AND NOT coalesce(council_district BETWEEN 1 AND 7 AND NOT isnan(council_district), false)
           AND NOT isnan(longitude) AND NOT isnan(latitude)),
held AS (SELECT n, objectid, district FROM lost JOIN edges
           ON (a[2] > y) <> (b[2] > y) AND x < (b[1] - a[1]) * (y - a[2]) / (b[2] - a[2]) + a[1]
         GROUP BY ALL HAVING count(*) % 2 = 1),
placed AS (SELECT n, min_by(district, objectid) AS district FROM held GROUP BY n)
SELECT incident_id, called_at, 'P' || priority AS priority, p.district AS council_district,
       day, call_code, call_description, category, officer_initiated, zip_code, neighborhood, block_address, longitude, latitude,
       intake_minutes, dispatch_minutes, travel_minutes, total_response_minutes,
       make_timestamp(called_at * 1000) AS called_at_timestamp, CAST(make_timestamp(called_at * 1000) AS DATE) AS called_at_date,
       date_trunc('hour', make_timestamp(called_at * 1000)) AS called_at_hour
FROM lost JOIN placed p USING (n)"""
