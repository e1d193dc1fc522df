"""Small hand-built cases for the rules that are easy to get wrong.

All call records, page bodies and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.functions.numeric import percent_change, round_half_even
from callcast.functions.time import round_to_bucket
from callcast.operators import clean, reports, series
from callcast.operators.ingest import resume_date
from callcast.schemas import BRONZE_SCHEMA

UTC = dt.timezone.utc


def bronze_rows(spark, rows):
    """Bronze rows from (incident_id, called_at, priority, council_district) tuples."""
    full = [
        {"incident_id": i, "called_at": c, "priority": p, "council_district": d, "day": "2026-05-02"}
        for i, c, p, d in rows
    ]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def ms(y, m, d, h=0, minute=0):
    return int(dt.datetime(y, m, d, h, minute, tzinfo=UTC).timestamp() * 1000)


def test_priority_is_a_text_range(spark):
    texts = ["1", "5", "10", "2A", "3.0", "", " 2", "5 ", "0", "6", "X", "４", None]
    df = bronze_rows(spark, [(str(i), ms(2026, 5, 1), p, 3.0) for i, p in enumerate(texts)])
    kept = {r.priority for r in clean.valid_priority(df).collect()}
    assert kept == {"1", "5", "10", "2A", "3.0"}


def test_district_range_and_integer_part(spark):
    values = [1.0, 7.0, 4.5, 6.9, 0.0, 7.5, 8.0, float("nan"), None]
    df = bronze_rows(spark, [(str(i), ms(2026, 5, 1), "2", v) for i, v in enumerate(values)])
    labels = sorted(r.council_district for r in clean.code_labels(clean.valid_district(df)).collect())
    assert labels == ["D1", "D4", "D6", "D7"]


def test_event_time_is_utc_and_keeps_null_calls(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = bronze_rows(spark, [("a", ms(2026, 3, 8, 6, 59), "1", 1.0), ("b", None, "1", 1.0)])
        out = {r.incident_id: r for r in clean.clean_calls(df).collect()}
        assert out["a"].called_at_date == dt.date(2026, 3, 8)
        assert out["b"].called_at_hour is None and out["b"].called_at_timestamp is None
        hour = clean.clean_calls(df).where("incident_id = 'a'").select(F.unix_seconds("called_at_hour")).first()[0]
        assert hour == ms(2026, 3, 8, 6) // 1000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dense_gold_fills_zeros_and_keeps_totals(spark):
    rows = [("a", ms(2026, 5, 1, 0, 5), "1", 1.0), ("b", ms(2026, 5, 1, 3, 5), "1", 1.0),
            ("c", ms(2026, 5, 1, 3, 6), "2", 2.0), ("c", ms(2026, 5, 1, 3, 6), "2", 2.0)]
    silver = clean.clean_calls(bronze_rows(spark, rows))
    dense = series.gold_dense(silver, "2026-05-02")
    sparse = series.gold_sparse(silver, "2026-05-02")
    assert dense.count() == 2 * 4
    assert dense.agg(F.sum("call_count")).first()[0] == 4
    assert sorted(dense.where("call_count > 0").collect()) == sorted(sparse.collect())
    product = series.gold_dense_product(silver, "2026-05-02")
    assert product.count() == 4 * 4


def test_closed_days_drop_today(spark):
    rows = [("a", ms(2026, 5, 1, 23, 59), "1", 1.0), ("b", ms(2026, 5, 2, 0, 0), "1", 1.0)]
    counts = series.hourly_counts(clean.clean_calls(bronze_rows(spark, rows)))
    assert series.closed_days(counts, "2026-05-02").count() == 1


@pytest.mark.parametrize(
    "hour, bucket",
    [(3, (1, 0)), (9, (1, 12)), (15, (1, 12)), (21, (2, 0)), (4, (1, 6)), (2, (1, 0))],
)
def test_six_hour_buckets_round_half_to_even(spark, hour, bucket):
    ts = dt.datetime(2026, 5, 1, hour, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "Call_Hour timestamp")
    got = df.select(round_to_bucket("Call_Hour", 6).alias("b")).first()["b"]
    want = dt.datetime(2026, 5, bucket[0], bucket[1], tzinfo=UTC)
    assert got.replace(tzinfo=UTC) == want


def test_bucket_totals_are_kept(spark):
    start = dt.datetime(2026, 5, 1, tzinfo=UTC)
    rows = [("District 1", 1, start + dt.timedelta(hours=h), h) for h in range(50)]
    df = spark.createDataFrame(rows, "District string, Priority int, Call_Hour timestamp, Incidents long")
    for w in (1, 3, 6, 12):
        assert reports.bucket_by_district(df, w).agg(F.sum("Incidents")).first()[0] == sum(range(50))
    with pytest.raises(ValueError):
        reports.bucket_by_district(df, 2)


def test_weeks_span_168_and_169_hours(spark):
    start = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = [("District 1", 1, start + dt.timedelta(hours=h), 1) for h in range(24 * 20)]
    df = spark.createDataFrame(rows, "District string, Priority int, Call_Hour timestamp, Incidents long")
    weeks = reports.trailing_weeks(df)
    assert weeks.where("this_week").count() == 168
    assert weeks.where("not this_week").count() == 169
    equal = reports.trailing_weeks(df, equal_weeks=True)
    assert equal.where("not this_week").count() == 168


def test_change_is_null_without_a_prior_week(spark):
    df = spark.createDataFrame([(5, 0), (3, 4)], "a long, b long")
    got = [r[0] for r in df.select(percent_change(F.col("a"), F.col("b"))).collect()]
    assert got == [None, -25.0]


def test_numpy_and_sql_rounding_differ_on_halves(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,)], "x double")
    even = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    up = [r[0] for r in df.select(F.round("x", 2)).collect()]
    assert even == [float(np.round(v, 2)) for v in (0.125, 2.675, 1.015)] == [0.12, 2.68, 1.01]
    assert up == [0.13, 2.68, 1.02]


def test_cards_text(spark):
    start = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = [("District 1", 4 if h % 2 else 1, start + dt.timedelta(hours=h), 1000 if h > 300 else 1) for h in range(337)]
    df = spark.createDataFrame(rows, "District string, Priority int, Call_Hour timestamp, Incidents long")
    cards = {r.card: r for r in reports.stats_cards(reports.trailing_weeks(df)).collect()}
    assert cards["incidents"].value == f"{sum(r[3] for r in rows if r[2] > rows[-1][2] - dt.timedelta(days=7)):,}"
    assert cards["incidents"].delta.endswith("%") and "." in cards["incidents"].delta
    assert cards["high_priority"].value == "84"
    assert cards["high_priority"].delta == "0.0%"


def test_two_calendar_months_clamp_the_day(spark):
    hours = [dt.datetime(2026, 4, 30, 5, tzinfo=UTC), dt.datetime(2026, 2, 28, 0, tzinfo=UTC),
             dt.datetime(2026, 2, 27, 23, tzinfo=UTC)]
    df = spark.createDataFrame([("D1", "P1", h, 1) for h in hours],
                               "council_district string, priority string, called_at_hour timestamp, call_count long")
    assert reports.trailing_months(df).count() == 2


def test_display_labels_use_the_last_character(spark):
    df = spark.createDataFrame([("D3", "P2", dt.datetime(2026, 5, 1), 1), ("D4", "P10", dt.datetime(2026, 5, 1), 1),
                                ("D4", "P2A", dt.datetime(2026, 5, 1), 1)],
                               "council_district string, priority string, called_at_hour timestamp, call_count long")
    got = {(r.District, r.Priority) for r in reports.display_labels(df, "call_count").collect()}
    assert got == {("District 3", 2), ("District 4", 0), ("District 4", None)}
    assert reports.select_series(reports.display_labels(df, "call_count"), [], [1]).count() == 0


def test_shares_add_to_100_and_zero_hours_are_null(spark):
    h1, h2 = dt.datetime(2026, 5, 1, 1), dt.datetime(2026, 5, 1, 2)
    df = spark.createDataFrame([(h1, 1, 1), (h1, 2, 2), (h2, 1, 0), (h2, 2, 0)],
                               "Call_Hour timestamp, Priority int, Incidents long")
    out = reports.priority_share(df).collect()
    assert abs(sum(r.pct_total for r in out if r.Call_Hour == h1) - 100.0) < 0.02
    assert all(r.pct_total is None for r in out if r.Call_Hour == h2)


def test_resume_date_first_run_counts_back_90_days(spark):
    assert resume_date(spark, None, "2026-05-28").first()[0] == "2026-02-27"
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    assert resume_date(spark, empty, "2026-05-28").first()[0] == "2026-02-27"
    one = bronze_rows(spark, [("a", ms(2026, 5, 26, 23, 59), "1", 1.0), ("b", None, "1", 1.0)])
    assert resume_date(spark, one, "2026-05-28").first()[0] == "2026-05-25"


def test_reprojection_known_points(spark):
    from callcast.functions.geo import mercator_to_lonlat

    df = spark.createDataFrame([([0.0, 0.0],), ([20037508.342789, 0.0],)], "p array<double>")
    got = [r[0] for r in df.select(mercator_to_lonlat(F.col("p"))).collect()]
    assert got[0] == [0.0, 0.0]
    assert abs(got[1][0] - 180.0) < 1e-6


def test_map_feature_is_geojson(spark):
    from callcast.operators import geo

    geometry = T.StructType([T.StructField("type", T.StringType()),
                             T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))])
    schema = T.StructType([T.StructField("District", T.StringType()), T.StructField("incidents", T.LongType()),
                           T.StructField("high_priority_cells", T.LongType()), T.StructField("geometry", geometry)])
    df = spark.createDataFrame([("District 2", 10, 3, ("Polygon", [[[1.0, 2.0], [3.0, 4.0]]]))], schema)
    row = geo.district_map_features(df).first()
    feature = json.loads(row.feature)
    assert feature["type"] == "Feature" and feature["id"] == "District 2"
    assert feature["properties"] == {"District": "District 2", "incidents": 10, "high_priority_cells": 3}
    assert feature["geometry"]["coordinates"] == [[[1.0, 2.0], [3.0, 4.0]]]
    assert row.district_color == "#EF553B"
