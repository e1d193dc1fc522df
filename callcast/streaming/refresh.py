"""Bronze, silver and gold as a chain of streams between named tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.series import before
from ..schemas import SILVER_SCHEMA
from ..sources.stores import Named
from .gold import read_parts, stream_counts, sum_parts
from .pages import stream_ingest_pages
from .silver import stream_clean


def stream_refresh(spark: SparkSession, landing_dir: str, schema: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the tables of ``schema`` up to date with the page responses that have landed, then stop.

    Calls of complete loads are appended to ``bronze``, their cleaned rows to ``silver``, and
    their hours are counted in ``hourly_counts``. Each stage reads the table before it as a stream
    and keeps a checkpoint in ``state_dir``, so a restart processes only what has arrived since.
    Rows that bronze held before the first run are processed too.
    """
    bronze, silver, counts = (Named(f"{schema}.{table}") for table in ("bronze", "silver", "hourly_counts"))
    stream_ingest_pages(spark, landing_dir, bronze, f"{state_dir}/pages", max_files_per_trigger)
    stream_clean(spark, bronze, silver, f"{state_dir}/silver")
    stream_counts(silver.read_stream(spark, SILVER_SCHEMA), counts, f"{state_dir}/hourly_counts")
    for table in (bronze, silver, counts):
        table.refresh(spark)


def current_gold(spark: SparkSession, schema: str, as_of: str | Column) -> DataFrame:
    """Production gold from the streamed counts: hours before ``as_of`` that have calls."""
    return before(sum_parts(read_parts(spark, Named(f"{schema}.hourly_counts"))), as_of)
