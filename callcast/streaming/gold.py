"""Hourly counts kept by a stream: calls are counted once, when they arrive.

The table of counts has one partition per micro-batch, and a cell's count is the sum over them.
So a late call corrects its hour, however old, and no stored row is read again. A batch that is
tried again replaces its own partition, so a stop at any point counts no call twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.series import hourly_counts
from ..schemas import COUNT_COLUMN, GOLD_SCHEMA, HOUR_COLUMN, SERIES_KEYS
from ..sources.stores import Folder, Named, store
from .silver import StreamReport, run_until_caught_up

CELL = [*SERIES_KEYS, HOUR_COLUMN]
BATCH = "batch"
PARTS_SCHEMA = T.StructType([*GOLD_SCHEMA.fields, T.StructField(BATCH, T.StringType())])


def start_counts(counts: DataFrame, gold: str | Folder | Named) -> None:
    """Create the table from hourly counts of calls that no stream will bring."""
    store(gold).replace_parts(counts.withColumn(BATCH, F.lit("start")), BATCH)


def stream_counts(silver: DataFrame, gold: str | Folder | Named, checkpoint: str) -> StreamReport:
    """Count the calls of a stream that aren't counted yet, then stop.

    ``silver`` is a stream of cleaned calls. Calls without an hour are counted in a cell of
    their own, as in ``hourly_counts``. ``checkpoint`` remembers what is counted.
    """
    parts = store(gold)

    def count(batch: DataFrame, batch_id: int) -> None:
        parts.replace_parts(hourly_counts(batch).withColumn(BATCH, F.lit(str(batch_id))), BATCH)

    query = silver.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return run_until_caught_up(query)


def read_parts(spark: SparkSession, gold: str | Folder | Named) -> DataFrame:
    """Counts per cell and batch; no rows before the table exists."""
    parts = store(gold).read(spark, PARTS_SCHEMA)
    return spark.createDataFrame([], PARTS_SCHEMA) if parts is None else parts


def sum_parts(parts: DataFrame) -> DataFrame:
    """One row per cell, as ``hourly_counts`` of all calls gives them."""
    return parts.groupBy(CELL).agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
