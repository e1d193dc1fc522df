"""Page responses, incremental ingest and the streams, on small made-up loads.

Every page body, incident id and record here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from callcast.operators import clean
from callcast.operators.ingest import incremental_ingest, initial_load
from callcast.schemas import BRONZE_SCHEMA, PAGES_SCHEMA
from callcast.sources import pages as page_source
from callcast.streaming import pages as page_stream
from callcast.streaming.silver import stream_clean

UTC = dt.timezone.utc


def record(incident_id, called_at=1779837766655, priority="3", district=2.0, **extra):
    attrs = {
        "incident_id": incident_id, "called_at": called_at, "priority": priority, "council_district": district,
        "call_code": "T100", "call_description": "TRAFFIC STOP", "category": "TRAFFIC", "officer_initiated": "Yes",
        "zip_code": "00001", "neighborhood": "Elm Park", "block_address": "100 Main St", "longitude": -71.6,
        "latitude": 44.1, "intake_minutes": 1.0, "dispatch_minutes": 2.0, "travel_minutes": 3.0,
        "total_response_minutes": 6.0,
    }
    attrs.update(extra)
    return attrs


def body(records, full=False):
    out = {"objectIdFieldName": "ObjectId", "features": [{"attributes": r} for r in records]}
    if full:
        out["exceededTransferLimit"] = True
    return json.dumps(out)


def request(page_id, pull_id, seconds, offset, count, status, text):
    at = dt.datetime(2026, 5, 28 + pull_id - 1, 13, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)
    return (page_id, pull_id, at, "2026-05-26", offset, count, status, text)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def two_loads(spark):
    first = [record("1"), record("2"), record("2"), record("3", priority=4)]
    cut = body(first)[:40]
    second = [record("3", priority="5"), record("4"), record("4", priority="1"), record(" 5", zip_code=None)]
    rows = [
        request(1, 1, 0, 0, 4, 500, '{"error":{"code":500}}'),
        request(2, 1, 1, 0, 4, 200, cut),
        request(3, 1, 2, 0, 4, 200, body(first)),
        request(4, 1, 3, 2000, 4, 200, body([])),
        request(5, 2, 0, 0, 4, 504, None),
        request(6, 2, 1, 0, 4, 200, body(second)),
        request(7, 2, 2, 2000, 4, 200, body([])),
    ]
    return pages_frame(spark, rows)


def test_quarantine_reasons_and_flatten_partition_requests(spark):
    pages = two_loads(spark)
    reasons = {r.page_id: r.reason for r in page_source.quarantine_pages(pages).collect()}
    assert reasons == {1: "status", 2: "malformed", 5: "status"}
    flat = page_source.flatten_features(pages)
    assert {r.page_id for r in flat.collect()} == {3, 6}
    assert flat.count() == 8


def test_json_number_priority_becomes_text_and_text_is_kept(spark):
    pages = two_loads(spark)
    scan = {(r.pull_id, r.incident_id, r.priority) for r in page_source.paged_scan(pages).collect()}
    assert (1, "3", "4") in scan
    assert (2, " 5", "3") in scan
    union = page_source.union_batches(
        pages_frame(spark, [request(1, 1, 0, 0, 1, 200, body([record("9", source_note="re-sent")])),
                            request(2, 1, 1, 0, 1, 200, body([{"incident_id": "8"}]))])
    )
    assert "source_note" in union.columns
    rows = {r.incident_id: r for r in union.collect()}
    assert rows["9"].source_note == "re-sent" and rows["8"].zip_code is None


def test_missing_page_fails_the_load(spark):
    rows = [request(1, 1, 0, 0, 2500, 200, body([record("1")], full=True)),
            request(2, 1, 1, 4000, 2500, 200, body([]))]
    with pytest.raises(Exception, match="readable response"):
        page_source.paged_scan(pages_frame(spark, rows)).collect()


def test_latest_readable_response_is_used(spark):
    rows = [request(1, 1, 0, 0, 1, 200, body([record("old")])),
            request(2, 1, 5, 0, 1, 200, body([record("new")])),
            request(3, 1, 9, 0, 1, 200, body([record("bad")])[:30]),
            request(4, 1, 10, 2000, 1, 200, body([]))]
    got = [r.incident_id for r in page_source.paged_scan(pages_frame(spark, rows)).collect()]
    assert got == ["new"]


def test_first_load_wins_and_a_second_run_adds_nothing(spark, scratch):
    pages = two_loads(spark)
    bronze = f"{scratch}/bronze"
    first = initial_load(pages, bronze)
    rows = first.rows.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.incident_id, []).append(r)
    assert sorted(by_id) == [" 5", "1", "2", "3", "4"]
    assert len(by_id["2"]) == 1
    assert by_id["3"][0].priority == "4" and by_id["3"][0].day == "2026-05-29"
    assert len(by_id["4"]) == 2 and by_id["4"][0].day == "2026-05-30"
    assert first.report.rows == len(rows) == 6
    files = sorted(os.listdir(bronze))
    again = incremental_ingest(pages, bronze)
    assert again.report.rows == 0 and not again.report.written
    assert sorted(os.listdir(bronze)) == files
    with pytest.raises(ValueError):
        initial_load(pages, bronze)


def test_stored_ids_are_never_changed(spark, scratch):
    bronze = f"{scratch}/bronze"
    stored = spark.createDataFrame(
        [{"incident_id": "3", "called_at": 1, "priority": "1", "council_district": 1.0, "day": "2026-05-27"}],
        BRONZE_SCHEMA,
    )
    stored.write.parquet(bronze)
    added = incremental_ingest(two_loads(spark), bronze).rows
    assert "3" not in {r.incident_id for r in added.collect()}
    assert spark.read.parquet(bronze).where("incident_id = '3'").count() == 1


def test_page_stream_equals_batch_ingest_under_restarts(spark, scratch):
    pages = two_loads(spark).orderBy("requested_at").collect()
    landing = f"{scratch}/landing"
    bronze = f"{scratch}/bronze"
    state = f"{scratch}/state"
    batches = [pages[:2], pages[2:5], pages[5:]]
    for part in batches:
        spark.createDataFrame(part, PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
        page_stream.stream_ingest_pages(spark, landing, bronze, state, max_files_per_trigger=1)
    streamed = page_stream.appended_rows(spark, state)
    batch = initial_load(two_loads(spark), f"{scratch}/batch_bronze").rows
    assert sorted(streamed.collect()) == sorted(batch.collect())
    page_stream.stream_ingest_pages(spark, landing, bronze, state)
    assert page_stream.appended_rows(spark, state).count() == batch.count()


def test_silver_stream_processes_each_bronze_row_once(spark, scratch):
    bronze = f"{scratch}/bronze"
    silver = f"{scratch}/silver"
    ckpt = f"{scratch}/ckpt"
    part1 = [{"incident_id": str(i), "called_at": 1779837766655 + i, "priority": "2", "council_district": 3.0,
              "day": "2026-05-28"} for i in range(5)]
    part2 = [dict(r, incident_id=f"b{r['incident_id']}") for r in part1] + [dict(part1[0], priority="X")]
    spark.createDataFrame(part1, BRONZE_SCHEMA).write.parquet(bronze)
    assert stream_clean(spark, bronze, silver, ckpt).rows_written == 5
    spark.createDataFrame(part2, BRONZE_SCHEMA).write.mode("append").parquet(bronze)
    assert stream_clean(spark, bronze, silver, ckpt).rows_written == 5
    assert stream_clean(spark, bronze, silver, ckpt).rows_written == 0
    streamed = spark.read.parquet(silver)
    batch = clean.clean_calls(spark.read.schema(BRONZE_SCHEMA).parquet(bronze))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
    assert streamed.where(F.col("incident_id") == "0").count() == 1
