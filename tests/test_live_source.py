"""The data source for live pages, over recorded answers and a made-up connection."""

from __future__ import annotations

import io
import json
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from callcast.schemas import RECORD_COLUMNS
from callcast.sources import live, pages
from callcast.sources.tables import read_table
from callcast.streaming.source import stream_ingest_source


@dataclass(frozen=True)
class Calls:
    """A made-up source with one call an hour from 1970-01-01 on; the first answer to every page is broken."""

    hours: int
    lost: int = -1
    size: int = 10

    def _after(self, since):
        return [h for h in range(self.hours) if h >= 24 * int(since[-2:]) - 24]

    def count(self, since):
        return len(self._after(since))

    def page(self, since, offset, attempt):
        if attempt == 0:
            return 200, '{"features": ['
        if attempt > 2 or offset == self.lost:
            return None
        rows = [{"attributes": {"incident_id": h, "called_at": h * 3_600_000, "priority": "3", "council_district": 2}} for h in self._after(since)]
        return 200, json.dumps({"features": rows[offset : offset + self.size]})


def _read(spark, **options):
    reader = spark.read.format(live.SOURCE).option("page_size", 10).option("pause", 0).option("task_pages", 2)
    return reader.options(**options).load()


def test_every_call_once_with_declared_types(spark):
    live.register_source(spark, {7: Calls(95)})
    rows = _read(spark).collect()
    assert sorted(int(r["incident_id"]) for r in rows) == list(range(95))
    assert {(r["pull_id"], r["priority"], r["council_district"], r["zip_code"]) for r in rows} == {(7, "3", 2.0, None)}
    assert all(r["result_offset"] == int(r["incident_id"]) // 10 * 10 for r in rows)


def test_start_date_as_option_and_as_filter(spark):
    live.register_source(spark, {7: Calls(95)})
    assert _read(spark, since="1970-01-03").count() == 47
    rows = _read(spark).where(F.col("called_at") > 50 * 3_600_000).collect()
    assert sorted(int(r["incident_id"]) for r in rows) == list(range(51, 95))
    assert max(r["result_offset"] for r in rows) == 40  # Of the 47 calls since the third day, not of all 95.


def test_a_missing_page_fails_the_load_but_not_others(spark):
    live.register_source(spark, {1: Calls(95, lost=30)})
    with pytest.raises(Exception, match="offset 30 is missing or short"):
        _read(spark).count()
    read = live.read_whole_loads(spark, {1: Calls(95, lost=30), 2: Calls(20)}, pause=0, page_size=10)
    got = {(r["pull_id"], r["result_offset"]): (r["attempts"], r["records"], r["delivered"]) for r in read.pages.collect()}
    assert got[1, 30] == (1, None, False) and got[1, 0] == (2, 10, False)
    assert {k: v for k, v in got.items() if k[0] == 2} == {(2, 0): (2, 10, True), (2, 10): (2, 10, True), (2, 20): (2, 0, True)}
    assert read.records.groupBy("pull_id").count().collect() == [(2, 20)]


def test_recorded_loads_read_as_stored_pages_do(spark, data_root):
    stored = read_table(spark, f"{data_root}/sf0.001", "call_pages")
    live.register_source(spark, live.recorded_loads(stored))
    read = spark.read.format(live.SOURCE).option("pause", 0).load()
    columns = ["pull_id", "result_offset", *RECORD_COLUMNS]
    expected = pages.paged_scan(stored).select(columns)
    assert read.count() == expected.count() > 0
    assert read.select(columns).exceptAll(expected).count() == 0


def test_http_connection_asks_for_count_and_pages(monkeypatch):
    asked = []

    def answer(address, timeout):
        asked.append(address)
        body = io.BytesIO(b'{"count": 3}' if "CountOnly" in address else b'{"features": []}')
        body.status = 200
        return body

    monkeypatch.setattr(live, "urlopen", answer)
    source = live.HttpConnection("https://calls.example/query?where=called_at>'{since}'")
    assert source.count("2026-05-01") == 3 and source.page("2026-05-01", 2000, 0) == (200, '{"features": []}')
    assert source.page("2026-05-01", 2000, 5) is None
    assert asked == [f"https://calls.example/query?where=called_at>'2026-05-01'{end}" for end in ("&returnCountOnly=true", "&resultOffset=2000")]


def test_daily_loads_as_a_stream_resume_and_store_no_id_twice(spark, scratch):
    def run(hours, today, **broken):
        options = {"page_size": 10, "pause": 0}
        stream_ingest_source(spark, Calls(hours, **broken), f"{scratch}/bronze", f"{scratch}/state", first_date="1970-01-01", today=today, **options)
        rows = spark.read.parquet(f"{scratch}/bronze").select("incident_id", "day").collect()
        assert sorted(int(r.incident_id) for r in rows) == list(range(len(rows)))
        return {day: sum(r.day == day for r in rows) for day in {r.day for r in rows}}

    first = {"1970-01-04": 50}
    assert run(50, "1970-01-03") == first
    assert run(60, "1970-01-03") == first  # The day's load is done.
    with pytest.raises(Exception, match="missing or short"):
        run(80, "1970-01-04", lost=20)
    assert run(80, "1970-01-04") == first | {"1970-01-05": 30}
