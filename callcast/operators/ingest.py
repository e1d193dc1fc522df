"""Incremental ingest: from paged loads to new bronze rows.

A daily load re-reads the source from one day before the newest stored call, so
loads overlap stored bronze and each other. Bronze is append-only and the first
stored value of an incident id wins:

1. records of a load are its ``paged_scan`` rows, identical records counted once;
2. records whose incident id is already stored are dropped (a left anti join on
   the id column only, so bronze contributes one narrow column to the shuffle);
3. among the remaining loads, the earliest load that carries an id wins; all of
   its distinct records for that id are kept. The earliest load per id is an
   aggregate joined back, so a hot id is combined map-side, not gathered;
4. each kept record is stamped with its load's day (load date plus one day).

The result is computed once, checkpointed in the shared folder (its plan reads
bronze, which the append then changes), and appended.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date, utc_date_from_millis
from ..schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, RECORD_COLUMNS
from ..sources.pages import PAGE_SIZE, paged_scan, records_in_order
from ..sources.tables import WriteReport, append_rows, read_table_if_exists, stable

FIRST_LOAD_DAYS = 90


def resume_date(
    spark: SparkSession,
    bronze: DataFrame | None,
    as_of: str | Column,
    first_load_days: int = FIRST_LOAD_DAYS,
) -> DataFrame:
    """One row: ``since_date``, the date the next load re-reads from, as ``yyyy-MM-dd``.

    It is the UTC date of the newest non-null ``called_at`` minus one day; with no
    bronze table (None) or no stored call it is ``as_of`` minus ``first_load_days``.
    """
    base = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    fallback = F.date_sub(base, first_load_days)
    if bronze is None:
        return spark.range(1).select(F.date_format(fallback, "yyyy-MM-dd").alias("since_date"))
    newest = F.max("called_at")
    since = F.when(newest.isNull(), fallback).otherwise(F.date_sub(utc_date_from_millis(newest), 1))
    return bronze.agg(F.date_format(since, "yyyy-MM-dd").alias("since_date"))


def stamp_load_day(pages: DataFrame) -> DataFrame:
    """One row per load: its UTC load date (earliest request) and the day stamp, one day later."""
    return (
        pages.groupBy("pull_id")
        .agg(F.min("requested_at").alias("load_started_at"))
        .select(
            "pull_id",
            "load_started_at",
            utc_date(F.col("load_started_at")).alias("load_date"),
        )
        .select(
            "pull_id",
            "load_started_at",
            "load_date",
            F.date_format(F.date_add(F.col("load_date"), 1), "yyyy-MM-dd").alias("day"),
        )
    )


def dedupe_records(scan: DataFrame) -> DataFrame:
    """Distinct records per load: pull_id plus every attribute, offset ignored, null equal to null."""
    return scan.select("pull_id", *RECORD_COLUMNS).dropDuplicates()


def new_records(scan: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Records whose incident id (exact text) is not stored in ``bronze``; repeats stay.

    Stored ids are made distinct first: that aggregate is partial, so an id stored
    many times collapses before the shuffle and cannot make one join task hot.
    """
    if bronze is None:
        return scan
    stored_ids = bronze.select("incident_id").distinct()
    return scan.join(stored_ids, "incident_id", "left_anti").select(*scan.columns)


def first_load_wins(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep, for each incident id, the records of the earliest load (by start, then pull_id) that has it.

    The earliest load per id is a partial-then-final aggregate (one small row per
    id), joined back on id and load. A hot id therefore never gathers its records
    in one window partition; adaptive execution can split the join if it is skewed.
    Records without an id are kept like those of one more id.
    """
    stamped = records.join(loads.select("pull_id", "load_started_at", "day"), "pull_id")
    first = stamped.groupBy("incident_id").agg(F.min(F.struct("load_started_at", "pull_id")).alias("_first"))
    winners = first.select(
        F.col("incident_id").alias("_id"),
        F.col("_first.pull_id").alias("_pull"),
    )
    same = F.col("incident_id").eqNullSafe(F.col("_id")) & (F.col("pull_id") == F.col("_pull"))
    return stamped.join(winners, same, "left_semi")


def rows_by_load(scan: DataFrame, loads: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """The bronze rows that the records in ``scan`` add to ``bronze``, with the load of each in ``pull_id``."""
    kept = first_load_wins(new_records(dedupe_records(scan), bronze), loads)
    return kept.select("pull_id", *[F.col(c).cast(BRONZE_SCHEMA[c].dataType) for c in BRONZE_COLUMNS])


def records_to_append(pages: DataFrame, bronze: DataFrame | None, page_size: int = PAGE_SIZE) -> DataFrame:
    """The bronze rows the loads in ``pages`` add to ``bronze`` (None when it does not exist)."""
    return rows_by_load(paged_scan(pages, page_size), stamp_load_day(pages), bronze).select(BRONZE_COLUMNS)


def stored_ids(spark: SparkSession, bronze_path: str, archive: DataFrame | None = None) -> DataFrame | None:
    """Incident ids of the bronze table and of an archive with earlier rows; None without either."""
    bronze = read_table_if_exists(spark, bronze_path, BRONZE_SCHEMA)
    parts = [part.select("incident_id") for part in (bronze, archive) if part is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


@dataclass
class IngestResult:
    """Rows appended by one ingest (a checkpointed DataFrame) and the write report."""

    rows: DataFrame
    report: WriteReport


def incremental_ingest(
    pages: DataFrame, bronze_path: str, page_size: int = PAGE_SIZE, archive: DataFrame | None = None
) -> IngestResult:
    """Append to the bronze table at ``bronze_path`` every new record of the loads in ``pages``.

    ``archive`` holds earlier bronze rows that are stored elsewhere: their ids count as stored.

    A missing table is created (the first run stores every load's records once per
    id); an unreadable table fails the run. An empty result writes nothing. Running
    again over the same loads appends nothing.
    """
    spark = pages.sparkSession
    rows = stable(records_to_append(pages, stored_ids(spark, bronze_path, archive), page_size))
    report = append_rows(rows, bronze_path)
    return IngestResult(rows, report)


def initial_load(pages: DataFrame, bronze_path: str, page_size: int = PAGE_SIZE) -> IngestResult:
    """First run: the bronze table must not exist yet; it is created from the loads."""
    spark = pages.sparkSession
    if read_table_if_exists(spark, bronze_path) is not None:
        raise ValueError(f"bronze table already exists at {bronze_path}")
    return incremental_ingest(pages, bronze_path, page_size)


def revised_calls(pages: DataFrame, bronze: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The newest version of every stored call that the loads in ``pages`` bring with other values.

    Bronze keeps what was stored first, so changes of the source show up only here. The newest
    version is the last record of the last load that has the id. It is left out if a stored row
    has the same values in all columns but ``day``; null and NaN are the same. Null ids are no
    id. Versions are compared by a partial aggregate, so an id sent very often isn't gathered.
    """
    scan = records_in_order(pages, page_size).join(stamp_load_day(pages), "pull_id").where("incident_id IS NOT NULL")
    place = F.struct("load_started_at", "pull_id", "result_offset", "position")
    newest = scan.groupBy("incident_id").agg(F.max_by(F.struct(*BRONZE_COLUMNS), place).alias("newest")).select("newest.*")
    known = newest.join(bronze.select("incident_id").distinct(), "incident_id", "left_semi").select(BRONZE_COLUMNS)

    def value(df: DataFrame, name: str) -> Column:
        number = BRONZE_SCHEMA[name].dataType.typeName() == "double"
        return F.nanvl(df[name], F.lit(None).cast("double")) if number else df[name]

    same = known["incident_id"] == bronze["incident_id"]
    for name in RECORD_COLUMNS[1:]:
        same = same & value(known, name).eqNullSafe(value(bronze, name))
    return known.join(bronze, same, "left_anti")
