"""Silver as a stream: clean the bronze rows appended since the last run.

Bronze is an append-only folder of Parquet files. A file stream over it with a
checkpoint remembers which files were processed, so each run (``availableNow``:
everything pending, then stop) appends the silver rows of new bronze files only.
The cleaning is ``clean_calls``, the same stateless projection as the batch path,
so streamed silver equals batch silver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.clean import clean_calls
from ..schemas import BRONZE_SCHEMA
from ..sources.stores import Folder, Named, store


@dataclass
class StreamReport:
    """What one stream run did: input rows read, output rows written, micro-batches run."""

    rows_read: int
    rows_written: int
    batches: int
    batch_ids: tuple[int, ...] = ()


OUTPUT_METRIC = "rows_out"


def counted(df: DataFrame) -> DataFrame:
    """``df`` with a per-batch count of its rows reported in the stream's progress."""
    return df.observe(OUTPUT_METRIC, F.count(F.lit(1)).alias("rows"))


def run_until_caught_up(query: StreamingQuery) -> StreamReport:
    """Wait for an ``availableNow`` query to stop and sum its progress reports.

    Rows written come from the ``counted`` metric when the plan has one, else from
    the sink's own count. A query keeps only its latest reports, so they are gathered
    while it runs.
    """
    reports, ended = {}, False
    while not ended:
        ended = bool(query.awaitTermination(1))
        reports |= {p["batchId"]: p for p in query.recentProgress if p is not None and (p["numInputRows"] or p["batchId"] not in reports)}
    if query.exception() is not None:
        raise query.exception()
    progress = list(reports.values())
    read = sum(int(p.get("numInputRows", 0) or 0) for p in progress)
    written = 0
    for p in progress:
        observed = (p.get("observedMetrics") or {}).get(OUTPUT_METRIC)
        if observed is not None:
            values = observed.asDict() if hasattr(observed, "asDict") else dict(observed)
            written += int(values.get("rows", 0) or 0)
        else:
            written += max(int((p.get("sink") or {}).get("numOutputRows", 0) or 0), 0)
    filled = tuple(p["batchId"] for p in progress if int(p.get("numInputRows", 0) or 0) > 0)
    return StreamReport(read, written, len(filled), filled)


def bronze_stream(spark: SparkSession, bronze: str | Folder | Named) -> DataFrame:
    """Streaming DataFrame of the rows appended to the bronze table."""
    return store(bronze).read_stream(spark, BRONZE_SCHEMA)


def stream_clean(
    spark: SparkSession,
    bronze: str | Folder | Named,
    silver: str | Folder | Named,
    checkpoint_dir: str,
) -> StreamReport:
    """Append the silver rows of bronze rows not yet processed, then stop.

    Both tables are folders or, as ``Named``, tables of the catalog. ``checkpoint_dir`` keeps
    what was processed; a restart reads only rows added since. A run with nothing new appends
    nothing.
    """
    rows = counted(clean_calls(bronze_stream(spark, bronze)))
    return run_until_caught_up(store(silver).append_stream(rows, checkpoint_dir))
