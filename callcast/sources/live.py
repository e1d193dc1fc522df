"""The paged call source as a Spark data source: ask for the count, then for every page.

A connection answers two questions, how many calls follow a date and what stands on a page. It
can be an HTTP service (``HttpConnection``), recorded answers (``recorded_loads``) or any class
with the same methods that can be pickled::

    register_source(spark, {1: HttpConnection("https://.../query?where=called_at>'{since}'&f=json")})
    calls = spark.read.format("paged_calls").option("since", "2026-05-26").load()

The page offsets of all loads are planned from their counts and asked for by parallel tasks,
each pausing between its requests. A filter on ``called_at`` moves the start date.

As a stream, the source gives one load a day. Its offsets hold the date from which the next load
reads again: a day before the load, because calls appear late.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import Protocol
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, Filter, GreaterThan, GreaterThanOrEqual, InputPartition

from ..schemas import RECORD_FIELDS, RECORD_SCHEMA
from .pages import PAGE_SIZE, records_of_pages
from .tables import new_run_folder, open_folder, stable

SOURCE = "paged_calls"
FIRST_DATE = "1970-01-01"

RECORDS_SCHEMA = T.StructType([T.StructField("pull_id", T.LongType()), T.StructField("result_offset", T.LongType()), *RECORD_SCHEMA.fields])
ANSWERS_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("pull_id", "result_offset", "reported_count", "attempts", "records")]
    + [T.StructField("body", T.StringType())]
)


class Connection(Protocol):
    """What the source asks of a connection. Attempts count from 0."""

    def count(self, since: str) -> int:
        """Number of calls after midnight of a date."""

    def page(self, since: str, offset: int, attempt: int) -> tuple[int, str | None] | None:
        """HTTP status and body of the page at an offset, or None to stop asking for it."""


@dataclass(frozen=True)
class HttpConnection:
    """A feature service's query address, with ``{since}`` where the start date belongs."""

    address: str
    attempts: int = 5
    timeout: float = 60.0

    def _get(self, since: str, question: str) -> tuple[int, str | None]:
        try:
            with urlopen(self.address.replace("{since}", quote(since)) + question, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode()
        except HTTPError as error:
            return error.code, None
        except (URLError, TimeoutError, UnicodeDecodeError):
            return 0, None

    def count(self, since: str) -> int:
        for attempt in range(self.attempts):
            status, body = self._get(since, "&returnCountOnly=true")
            if status == 200 and body:
                return int(json.loads(body)["count"])
            time.sleep(2**attempt)
        raise RuntimeError(f"the source gave no count of the calls since {since}")

    def page(self, since: str, offset: int, attempt: int) -> tuple[int, str | None] | None:
        return self._get(since, f"&resultOffset={offset}") if attempt < self.attempts else None


@dataclass(frozen=True)
class RecordedLoad:
    """Replays a load's recorded answers: an offset's nth request gets its nth answer."""

    folder: str
    reported_count: int

    def count(self, since: str) -> int:
        return self.reported_count

    def page(self, since: str, offset: int, attempt: int) -> tuple[int, str | None] | None:
        files, path = open_folder(f"{self.folder}/result_offset={offset}")
        try:
            answers = pq.read_table(path, filesystem=files, columns=["http_status", "body"], filters=[("attempt", "=", attempt)]).to_pylist()
        except FileNotFoundError:
            return None
        return (answers[0]["http_status"], answers[0]["body"]) if answers else None


def recorded_loads(pages: DataFrame) -> dict[int, RecordedLoad]:
    """A connection per load of recorded page responses, by pull_id.

    The answers are written to the shared folder, in a folder per load and offset, so that a
    task reads only what it asks for. Loads are counted in days, so their list is small.
    """
    folder = new_run_folder(pages.sparkSession, "recorded-answers")
    order = Window.partitionBy("pull_id", "result_offset").orderBy("requested_at", "page_id")
    numbered = pages.select("pull_id", "result_offset", "http_status", "body", (F.row_number().over(order) - 1).alias("attempt"))
    numbered.write.partitionBy("pull_id", "result_offset").parquet(folder)
    counts = pages.groupBy("pull_id").agg(F.max("reported_count").alias("count")).collect()
    return {row["pull_id"]: RecordedLoad(f"{folder}/pull_id={row['pull_id']}", row["count"]) for row in counts}


class _Number(str):
    """A JSON number as it was written."""


def _features(answer: tuple[int, str | None]) -> list | None:
    """The features of a good answer: status 200 and a body that is one JSON object holding a features array."""
    status, body = answer
    if status != 200 or body is None:
        return None
    try:
        page = json.loads(body, parse_int=_Number, parse_float=_Number)
    except ValueError:
        return None
    features = page.get("features") if isinstance(page, dict) else None
    return features if isinstance(features, list) else None


def _value(value: object, kind: T.DataType) -> object:
    """An attribute's value in its declared type; null if it has another."""
    if isinstance(kind, T.StringType):
        return value if value is None or type(value) is str else str(value) if isinstance(value, _Number) else json.dumps(value)
    if not isinstance(value, _Number):
        return None
    if isinstance(kind, T.LongType):
        return int(value) if value.lstrip("-").isdecimal() else None
    return float(value)


@dataclass
class _Pages(InputPartition):
    """Offsets of one load that a task asks for, one after another."""

    pull_id: int
    since: str
    count: int
    offsets: range


class _PageReader(DataSourceReader):
    def __init__(self, connections: dict[int, Connection], options: dict[str, str]):
        self.connections = connections
        self.since = options.get("since", FIRST_DATE)
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.task_pages = int(options.get("task_pages", 10))
        self.pause = float(options.get("pause", 0.1))
        self.answers = options.get("rows", "records") == "answers"

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Start at the date of a lower bound on called_at. Spark still applies the filters themselves."""
        for condition in filters:
            if isinstance(condition, (GreaterThan, GreaterThanOrEqual)) and condition.attribute == ("called_at",):
                day = datetime.fromtimestamp(condition.value / 1000, timezone.utc).strftime("%Y-%m-%d")
                self.since = max(self.since, day)
            yield condition

    def partitions(self) -> list[InputPartition]:
        """Offsets of every load, from 0 to one page past its count."""
        parts, step = [], self.page_size * self.task_pages
        for pull_id, connection in self.connections.items():
            count = connection.count(self.since)
            parts += [_Pages(pull_id, self.since, count, range(at, min(at + step, count + self.page_size), self.page_size)) for at in range(0, count + self.page_size, step)]
        return parts

    def _ask(self, part: _Pages, offset: int) -> tuple[int, str | None, list | None]:
        """Answers received for an offset, and the good one's body and features."""
        attempt = 0
        while (answer := self.connections[part.pull_id].page(part.since, offset, attempt)) is not None:
            attempt += 1
            time.sleep(self.pause)
            features = _features(answer)
            if features is not None:
                return attempt, answer[1], features
        return attempt, None, None

    def read(self, part: _Pages) -> Iterator[tuple]:
        for offset in part.offsets:
            attempts, body, features = self._ask(part, offset)
            if self.answers:
                yield part.pull_id, offset, part.count, attempts, None if features is None else len(features), body
                continue
            if offset < part.count and len(features or ()) < min(self.page_size, part.count - offset):
                raise RuntimeError(f"load {part.pull_id}: the page at offset {offset} is missing or short")
            for feature in features or ():
                values = (feature or {}).get("attributes") or {}
                yield part.pull_id, offset, *(_value(values.get(name), kind) for name, kind in RECORD_FIELDS)


class _LoadReader(DataSourceStreamReader):
    """One load per day: each reads from the date that the one before left in its offset."""

    def __init__(self, connections: dict[int, Connection], options: dict[str, str]):
        self.connections, self.options = connections, options

    def initialOffset(self) -> dict:
        return {"since": self.options.get("since", FIRST_DATE)}

    def latestOffset(self) -> dict:
        today = date.fromisoformat(self.options["today"]) if "today" in self.options else datetime.now(timezone.utc).date()
        return {"since": max(self.initialOffset()["since"], str(today - timedelta(days=1)))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return _PageReader(self.connections, self.options | start).partitions()

    def read(self, part: _Pages) -> Iterator[tuple]:
        return _PageReader(self.connections, self.options).read(part)


class PagedSource(DataSource):
    """Rows of the source: call records, or with ``rows=answers`` one row per page asked for.

    Options: ``since`` (yyyy-MM-dd), ``pause`` (seconds between a task's requests), ``page_size``,
    ``task_pages`` (pages per task), ``rows``, and for streams ``today``. Reading records fails if a page below the count
    has no good answer or lacks records.
    """

    connections: dict[int, Connection] = {}
    source_name = SOURCE

    @classmethod
    def name(cls) -> str:
        return cls.source_name

    def schema(self) -> T.StructType:
        return ANSWERS_SCHEMA if self.options.get("rows") == "answers" else RECORDS_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _PageReader(self.connections, dict(self.options))

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _LoadReader(self.connections, dict(self.options))


def register_source(spark: SparkSession, connections: dict[int, Connection], name: str = SOURCE) -> None:
    """Make loads readable as ``spark.read.format(name)``; their keys become ``pull_id``.

    Also lets the session push filters into Python data sources, which is off by default.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(type("RegisteredSource", (PagedSource,), {"connections": connections, "source_name": name}))


@dataclass
class SourceRead:
    """``pages``: what became of every page asked for; ``records``: the calls of whole loads only."""

    pages: DataFrame
    records: DataFrame


def read_whole_loads(spark: SparkSession, connections: dict[int, Connection], *, since: str = FIRST_DATE, pause: float = 0.1, page_size: int = PAGE_SIZE) -> SourceRead:
    """Ask for every page of some loads and hand over the records of those that are complete.

    A load is delivered when each offset below its count got a good answer with as many features
    as belong there. Unlike a read of records, an incomplete load doesn't fail the others.
    ``pages`` has pull_id, result_offset, attempts (answers received), records (features of the
    good answer, null without one) and delivered. The answers are stored, so that the source is
    asked once however often the result is read.
    """
    register_source(spark, connections)
    reader = spark.read.format(SOURCE).option("rows", "answers").option("since", since).option("pause", pause).option("page_size", page_size)
    answers = stable(reader.load())
    due = F.least(F.lit(page_size), F.col("reported_count") - F.col("result_offset"))
    whole = answers.groupBy("pull_id").agg(F.min((due <= 0) | (F.coalesce("records", F.lit(-1)) >= due)).alias("delivered"))
    pages = answers.drop("body").join(whole, "pull_id").select("pull_id", "result_offset", "attempts", "records", "delivered")
    delivered = answers.join(whole.where("delivered"), "pull_id", "left_semi")
    return SourceRead(pages, records_of_pages(delivered))
