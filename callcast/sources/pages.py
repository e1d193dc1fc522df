"""Paged JSON responses of the call source, turned into call records.

A load asks the source how many records follow a date, then requests pages of
2,000 records at offsets 0, 2000, 4000, ... up to one empty page past the count.
The raw responses (one row per HTTP request: status, body, offset, the count the
source reported) are the input here. Failed and cut-off requests are retried, so
one offset can have several responses; the latest readable one is used.

Choosing that response needs only request metadata and a validity flag, so the
choice is an aggregate over small rows; bodies are then decoded once, with a
declared record schema, by ``from_json`` on the executors. Nothing here collects
rows to the driver except ``attribute_keys``, whose result is the set of
attribute names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PAGE_MAP_SCHEMA, PAGE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from .tables import stable

PAGE_SIZE = 2000

# Parsing against this schema validates the whole body (a cut-off text fails) but
# builds no attribute values, so it is the cheap test of readability.
_PAGE_SHAPE = "ARRAY<STRUCT<features: ARRAY<STRUCT<_unused: BOOLEAN>>>>"


def page_features(body: Column) -> Column:
    """The decoded features array of a body; null when the body is missing, not JSON,
    cut off or holds no features array."""
    return F.from_json(body, PAGE_SCHEMA).getField("features")


def _page_shape(body: Column) -> Column:
    """The features array without its values; null unless the body is one JSON value holding it.

    The parser stops after the first value, so the body is read as the only element of an array:
    text after the value then makes it unreadable.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _PAGE_SHAPE)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)).getField("features"))


def readable(status: Column, body: Column) -> Column:
    """True for a 200 response whose body is JSON holding a features array."""
    return F.coalesce((status == 200) & _page_shape(body).isNotNull(), F.lit(False))


def _records(df: DataFrame, keep: list[str], schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """One row per feature of each body, with ``keep`` and the attributes of ``schema``."""
    page_schema = T.StructType(
        [T.StructField("features", T.ArrayType(T.StructType([T.StructField("attributes", schema)])))]
    )
    feats = F.from_json(F.col("body"), page_schema).getField("features")
    return (
        df.select(*keep, F.explode(feats).alias("_f"))
        .select(*keep, *[F.col("_f.attributes").getField(c).alias(c) for c in schema.fieldNames()])
    )


def records_of_pages(pages: DataFrame) -> DataFrame:
    """One row per feature of pages that are known to be readable: pull_id, result_offset and the attributes."""
    return _records(pages, ["pull_id", "result_offset"])


def flatten_features(pages: DataFrame) -> DataFrame:
    """One row per feature of every readable request, retries and repeats included.

    Columns: page_id and the record attributes with their bronze types. A JSON
    number sent for a text attribute keeps its decimal text; missing keys and
    unknown keys are ignored (null and dropped).
    """
    ok = pages.where(readable(F.col("http_status"), F.col("body")))
    return _records(ok, ["page_id"])


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """The requests that cannot be read, with the reason.

    ``status`` when the HTTP status is not 200, else ``no_body`` when nothing came
    back, else ``malformed`` when the body is not JSON or holds no features array.
    Every request is either here or read by ``flatten_features``.
    """
    shape = _page_shape(F.col("body"))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(shape.isNull(), F.lit("malformed"))
    )
    return (
        pages.select("page_id", "pull_id", "result_offset", "http_status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _in_load_range(page_size: int) -> Column:
    return (
        (F.col("result_offset") >= 0)
        & (F.pmod(F.col("result_offset"), F.lit(page_size)) == 0)
        & (F.col("result_offset") < F.col("reported_count") + page_size)
    )


def records_in_order(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The records of ``paged_scan`` with their ``position`` in the page; missing pages aren't checked."""
    chosen = chosen_requests(pages, page_size).select("page_id", "pull_id", "result_offset")
    bodies = pages.select("page_id", "body").join(chosen, "page_id")
    listed = bodies.select("pull_id", "result_offset", F.posexplode(page_features(F.col("body"))).alias("position", "_f"))
    return listed.select("pull_id", "result_offset", "position", *[F.col("_f.attributes").getField(c).alias(c) for c in RECORD_COLUMNS])


def chosen_requests(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per load and offset, the latest readable request (by requested_at, then page_id).

    Metadata only: pull_id, result_offset, reported_count, page_id.
    """
    meta = pages.where(_in_load_range(page_size)).select(
        "pull_id",
        "result_offset",
        "reported_count",
        "requested_at",
        "page_id",
        readable(F.col("http_status"), F.col("body")).alias("_ok"),
    )
    latest = F.max(F.struct("requested_at", "page_id"))
    return (
        meta.where("_ok")
        .groupBy("pull_id", "result_offset")
        .agg(latest.getField("page_id").alias("page_id"), F.max("reported_count").alias("reported_count"))
    )


def missing_pages(pages: DataFrame, chosen: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Loads with an offset below their reported count that has no readable response."""
    expected = pages.groupBy("pull_id").agg(
        F.ceil(F.max("reported_count") / F.lit(page_size)).cast("long").alias("expected")
    )
    covered = (
        chosen.where(F.col("result_offset") < F.col("reported_count"))
        .groupBy("pull_id")
        .agg(F.count_distinct("result_offset").alias("covered"))
    )
    return (
        expected.join(covered, "pull_id", "left")
        .select("pull_id", "expected", F.coalesce(F.col("covered"), F.lit(0)).alias("covered"))
        .where(F.col("covered") < F.col("expected"))
    )


def paged_scan(pages: DataFrame, page_size: int = PAGE_SIZE, check_complete: bool = True) -> DataFrame:
    """One row per record of each load, using one readable response per offset.

    A load (pull_id) covers offsets 0, page_size, ... below reported_count +
    page_size. Repeats within and across pages are kept. With ``check_complete``
    the job that reads the records fails when an offset below the reported count
    has no readable response. The chosen requests are stored first, a few numbers each, so that
    the bodies are parsed once to judge them and once to decode the chosen ones.

    Columns: pull_id, result_offset and the record attributes.
    """
    chosen = stable(chosen_requests(pages, page_size))
    bodies = pages.select("page_id", "body").join(chosen.select("page_id", "pull_id", "result_offset"), "page_id")
    records = _records(bodies, ["pull_id", "result_offset"])
    if not check_complete:
        return records
    fail = F.raise_error(
        F.format_string("load %d has an offset without a readable response", F.col("pull_id"))
    )
    # In a filter, because a column that nobody reads would be pruned and the check with it.
    # The condition stands inside, because Spark may test a filter's parts in any order.
    missing = F.when(F.col("covered") < F.col("expected"), fail)
    guard = missing_pages(pages, chosen, page_size).where(missing.cast("boolean")).select(
        "pull_id",
        F.lit(None).cast("long").alias("result_offset"),
        *[F.lit(None).cast(RECORD_SCHEMA[c].dataType).alias(c) for c in RECORD_COLUMNS],
    )
    return records.unionByName(guard)


def records_per_load(scan: DataFrame) -> DataFrame:
    """Records read per load, for the run report."""
    return scan.groupBy("pull_id").agg(F.count(F.lit(1)).alias("records"))


def attribute_keys(pages: DataFrame) -> list[str]:
    """Every attribute key seen in any readable page, sorted.

    The distinct key set is small (one entry per attribute name), so it is the one
    thing collected to the driver: it decides the output schema of ``union_batches``.
    """
    feats = (
        pages.where(readable(F.col("http_status"), F.col("body")))
        .select(F.from_json("body", PAGE_MAP_SCHEMA).getField("features").alias("_features"))
        .select(F.explode("_features").alias("_f"))
        .select(F.explode(F.map_keys("_f.attributes")).alias("key"))
        .distinct()
    )
    return sorted(r["key"] for r in feats.collect())


def union_batches(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Stack the records of all readable pages by attribute name.

    Every attribute key seen in any page becomes a column: the bronze attributes
    keep their declared types, other keys (such as a ``source_note`` some records
    carry) follow as text, in name order. A record without a key has null there.
    Repeated records and pages stay. ``keys`` may be given to skip discovery.
    """
    if keys is None:
        keys = attribute_keys(pages)
    extra = [k for k in sorted(keys) if k not in RECORD_COLUMNS]
    schema = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField(k, T.StringType()) for k in extra])
    ok = pages.where(readable(F.col("http_status"), F.col("body")))
    return _records(ok, ["page_id"], schema)
