"""Catching up on older loads: store the complete ones, hold back those that miss a page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BRONZE_COLUMNS
from ..sources.pages import PAGE_SIZE, chosen_requests, paged_scan, records_per_load
from ..sources.tables import append_rows, stable
from .ingest import rows_by_load, stamp_load_day, stored_ids


def missing_offsets(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per load with gaps, the offsets below its reported count that have no readable response."""
    due = (
        pages.groupBy("pull_id")
        .agg(F.max("reported_count").alias("reported_count"))
        .where("reported_count > 0")
        .select("pull_id", F.explode(F.sequence(F.lit(0), F.col("reported_count") - 1, F.lit(page_size))).alias("result_offset"))
    )
    return (
        due.join(chosen_requests(pages, page_size), ["pull_id", "result_offset"], "left_anti")
        .groupBy("pull_id")
        .agg(F.sort_array(F.collect_list("result_offset")).alias("missing_offsets"))
    )


def backfill_loads(
    pages: DataFrame, bronze_path: str, page_size: int = PAGE_SIZE, archive: DataFrame | None = None
) -> DataFrame:
    """Append the new records of every complete load to bronze; one report row per load.

    An incomplete load stores nothing and doesn't stop the others: its ids stay free for
    later loads and for its own next attempt. The pages are decoded once. Running again
    over the same loads appends nothing. ``archive`` is as in ``incremental_ingest``.

    Columns: pull_id, status (``complete``, ``empty`` or ``incomplete``), missing_offsets,
    records_read (repeats counted) and records_appended.
    """
    largest = pages.groupBy("pull_id").agg(F.max("reported_count").alias("reported_count"))
    pages = pages.drop("reported_count").join(largest, "pull_id")
    gaps = stable(missing_offsets(pages, page_size))
    scan = stable(paged_scan(pages, page_size, check_complete=False))
    complete = scan.join(gaps, "pull_id", "left_anti")
    stored = stored_ids(pages.sparkSession, bronze_path, archive)
    rows = stable(rows_by_load(complete, stamp_load_day(pages), stored))
    append_rows(rows.select(BRONZE_COLUMNS), bronze_path)

    appended = rows.groupBy("pull_id").agg(F.count(F.lit(1)).alias("appended"))
    report = (
        largest.join(gaps, "pull_id", "left")
        .join(records_per_load(scan), "pull_id", "left")
        .join(appended, "pull_id", "left")
    )
    status = (
        F.when(F.col("missing_offsets").isNotNull(), "incomplete").when(F.col("records").isNull(), "empty").otherwise("complete")
    )
    return report.select(
        "pull_id",
        status.alias("status"),
        F.coalesce("missing_offsets", F.array().cast("array<bigint>")).alias("missing_offsets"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records_read"),
        F.coalesce("appended", F.lit(0)).cast("long").alias("records_appended"),
    )
