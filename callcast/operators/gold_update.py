"""Hourly counts that grow with each load, so that stored calls are never counted again.

New calls are appended to bronze first, where an id is stored once. A stream over bronze then
adds what it hasn't counted yet. Both steps take up where they stopped: after a stop at any
point, the next run leaves gold equal to the counts of all bronze rows, whichever loads it brings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BRONZE_SCHEMA, COUNT_COLUMN
from ..sources.pages import PAGE_SIZE
from ..sources.stores import Folder
from ..sources.tables import stable
from ..streaming.gold import BATCH, CELL, read_parts, start_counts, stream_counts, sum_parts
from .clean import clean_calls
from .ingest import incremental_ingest
from .series import before


def start_gold(counts: DataFrame, gold_path: str) -> None:
    """Create the table from the hourly counts of the calls stored so far outside its bronze table."""
    start_counts(counts, gold_path)


def read_gold(spark: SparkSession, gold_path: str, as_of: str | Column) -> DataFrame:
    """Production gold: the counts of all hours before ``as_of`` that have calls."""
    return before(sum_parts(read_parts(spark, gold_path)), as_of)


def update_gold(
    pages: DataFrame,
    bronze_path: str,
    gold_path: str,
    as_of: str | Column,
    page_size: int = PAGE_SIZE,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Ingest the loads in ``pages`` and add all bronze rows not yet counted to gold; the cells that changed.

    ``archive`` holds earlier bronze rows that are stored elsewhere; gold was started with their
    counts. Hours from ``as_of`` on are stored too, for later readers, but not reported.

    Columns: the series keys, called_at_hour, old_count (0 for a new cell) and new_count.
    """
    spark = pages.sparkSession
    incremental_ingest(pages, bronze_path, page_size, archive)
    calls = clean_calls(Folder(bronze_path).read_stream(spark, BRONZE_SCHEMA))
    report = stream_counts(calls, gold_path, f"{gold_path}/_counted")
    parts = before(read_parts(spark, gold_path), as_of)
    added = F.col(BATCH).isin([str(batch) for batch in report.batch_ids])
    cells = parts.groupBy(CELL).agg(
        F.sum(F.when(~added, F.col(COUNT_COLUMN)).otherwise(0)).alias("old_count"), F.sum(COUNT_COLUMN).alias("new_count")
    )
    return stable(cells.where("new_count > old_count"))
