"""Loads with missing or late pages, interrupted runs and odd table layouts.

Every page body, incident id and record here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest

from callcast.functions.time import utc_text
from callcast.operators.ingest import dedupe_records, incremental_ingest, initial_load
from callcast.plans import folder
from callcast.schemas import BRONZE_SCHEMA
from callcast.sources import pages as page_source
from callcast.sources import stores
from callcast.streaming import pages as page_stream

from .test_pages_and_ingest import body, pages_frame, record, request

CALL = {"called_at": 1779837766655, "priority": "2", "council_district": 3.0, "day": "2026-05-28"}


def test_every_reader_of_a_load_with_a_missing_page_fails(spark, scratch):
    pages = pages_frame(spark, [request(1, 1, 0, 0, 2500, 200, body([record("1")])), request(2, 1, 1, 4000, 2500, 200, body([]))])
    scan = page_source.paged_scan(pages)
    for job in (scan.count, dedupe_records(scan).collect, scan.select("incident_id").distinct().collect):
        with pytest.raises(Exception, match="readable response"):
            job()
    bronze = f"{scratch}/bronze"
    spark.createDataFrame([CALL | {"incident_id": "0"}], BRONZE_SCHEMA).write.parquet(bronze)
    with pytest.raises(Exception, match="readable response"):
        incremental_ingest(pages, bronze)
    assert spark.read.parquet(bronze).count() == 1


def test_text_after_the_json_makes_a_body_unreadable(spark):
    good = body([record("1")])
    pages = pages_frame(spark, [request(i, 1, i, 0, 1, 200, text) for i, text in enumerate((good, f"{good} <html>", f"{good}, {good}", f" {good}\n"))])
    assert {r.page_id for r in page_source.flatten_features(pages).collect()} == {0, 3}
    assert {(r.page_id, r.reason) for r in page_source.quarantine_pages(pages).collect()} == {(1, "malformed"), (2, "malformed")}


def test_records_without_an_id_are_stored(spark, scratch):
    pages = pages_frame(spark, [request(1, 1, 0, 0, 2, 200, body([record(None), record("1")])), request(2, 1, 1, 2000, 2, 200, body([]))])
    assert sorted(str(r.incident_id) for r in initial_load(pages, f"{scratch}/bronze").rows.collect()) == ["1", "None"]


def _land(spark, landing, requests):
    pages_frame(spark, requests).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(1.1)


def test_page_stream_waits_for_a_late_last_page(spark, scratch):
    requests = [request(1, 1, 0, 0, 2500, 200, body([record("1")])), request(3, 1, 2, 4000, 2500, 200, body([]))]
    late = request(2, 1, 3, 2000, 2500, 200, body([record("2")]))
    for part, stored in ((requests, 0), ([late], 2)):
        _land(spark, f"{scratch}/landing", part)
        page_stream.stream_ingest_pages(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state")
        assert page_stream.appended_rows(spark, f"{scratch}/state").count() == stored


@pytest.mark.parametrize("written", [False, True])
def test_page_stream_loses_nothing_when_it_stops_between_writes(spark, scratch, monkeypatch, written):
    _land(spark, f"{scratch}/landing", [request(1, 1, 0, 0, 1, 200, body([record("1")])), request(2, 1, 1, 2000, 1, 200, body([]))])
    append = stores.append_rows

    def stop(rows, path):
        if written:
            append(rows, path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(stores, "append_rows", stop)
    with pytest.raises(Exception, match="stopped"):
        page_stream.stream_ingest_pages(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state")
    monkeypatch.setattr(stores, "append_rows", append)
    page_stream.stream_ingest_pages(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state")
    assert page_stream.appended_rows(spark, f"{scratch}/state").count() == 1
    assert spark.read.parquet(f"{scratch}/bronze").count() == 1


def test_silver_stream_reads_a_file_and_a_folder_alike(spark, scratch, data_root):
    spark.read.parquet(f"{data_root}/sf0.001/call_records.parquet").repartition(3).write.parquet(f"{scratch}/call_records.parquet")
    rows = folder.clean_calls(spark, f"{data_root}/sf0.001").count()
    assert rows == folder.stream_clean(spark, f"{data_root}/sf0.001").count() == folder.stream_clean(spark, scratch).count()


def test_resume_date_without_a_bronze_table(spark, scratch):
    assert folder.resume_date(spark, scratch).first()[0] == "2026-02-27"


def test_utc_text_keeps_the_repeated_autumn_hour_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    hours = [dt.datetime(2025, 11, 2, h, tzinfo=dt.timezone.utc) for h in (5, 6)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in spark.createDataFrame([(h,) for h in hours], "t timestamp").select(utc_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-11-02 05:00:00", "2025-11-02 06:00:00"]
