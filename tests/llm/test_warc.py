"""Archives of pages: what is written comes back, and damage costs only the records that it hits."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from callcast.llm import warc

PAGES = [(i, f"http://a.example/{i} x\r\ny", f"<p>page {i}</p>" * (i + 1)) for i in range(40)]


def _rows(frame) -> list:
    return sorted(frame.collect(), key=lambda r: (r["file"], r["start"]))


def _archive(spark, scratch, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    return warc.write_archives(pages, scratch, **options)


def test_pages_come_back(spark, scratch):
    rows = [*PAGES, (40, None, None), (41, "u", ""), (42, "u", "same é"), (None, "u", "same é"), (43, "v", "same é"), (43, "v", "same é"), (7, "again", "same é")]
    names = _archive(spark, scratch, rows)
    read = warc.read_archives(spark, scratch, names)
    got = read.select(warc.page_key("record_id").alias("page_id"), "type", warc.page_key("refers_to").alias("refers_to"), "payload_bytes", "payload_digest", "payload", "problem").collect()
    last = {}
    for key, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if key is None else key)
    want = []
    for key, _, html in rows:
        data = (html or "").encode()
        revisit = key is not None and key < last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((key, "revisit" if revisit else "response", last[html or ""] if revisit else None, len(data), digest, None if revisit else data, None))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_short_payloads_are_written_whole(spark, scratch):
    names = _archive(spark, scratch, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], min_bytes=3)
    assert [r["type"] for r in _rows(warc.read_archives(spark, scratch, names))] == ["response", "response", "revisit", "response"]


def test_tasks_begin_another_file_when_one_is_full(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    names = _archive(spark, scratch, PAGES)
    assert len(names) > 3 and warc.read_archives(spark, scratch, names).where("problem is null").count() == len(PAGES)


@pytest.mark.parametrize("packed", [True, False])
def test_records_behind_damage_are_recovered(spark, scratch, packed):
    """The damage is made on purpose: a changed byte, stray bytes, a lost piece and a missing end."""
    name = _archive(spark, scratch, PAGES)[0]
    whole = _rows(warc.read_archives(spark, scratch, [name]))
    with open(os.path.join(scratch, name), "rb") as file:
        data = file.read()
    records = [data[r["start"] : r["end"]] for r in whole]
    records = records if packed else [gzip.decompress(record) for record in records]
    records[5] = records[5][:-9] + bytes([records[5][-9] ^ 0xFF]) + records[5][-8:]
    records[9] = b"stray \x1f\x8b\x08 WARC/1.1 bytes" + records[9]
    records[20] = records[20][:100]
    records[21] = records[21][-30:]
    records[39] = records[39][:-9]
    with open(os.path.join(scratch, "damaged.warc"), "wb") as file:
        file.write(b"".join(records))
    got = _rows(warc.read_archives(spark, scratch, ["damaged.warc"]))
    lost = {5, 20, 21, 39}
    kept = [r for r in got if r["problem"] is None]
    assert [(r["record_id"], r["payload"]) for r in kept] == [(r["record_id"], r["payload"]) for i, r in enumerate(whole) if i not in lost]
    gaps = [r for r in got if r["problem"] is not None]
    assert len(gaps) == 4 and sum(g["end"] - g["start"] for g in gaps) == sum(len(records[i]) for i in lost) + 24
    assert [r["start"] for r in got[1:]] == [r["end"] for r in got[:-1]] and got[-1]["end"] == sum(map(len, records))


def test_no_pages(spark, scratch):
    assert warc.read_archives(spark, scratch, _archive(spark, scratch, [])).count() == 0
