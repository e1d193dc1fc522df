"""Page responses as a stream: append new incident ids to bronze as loads complete.

Requests land as Parquet files in a folder, in the order they were sent. Each
micro-batch first records its requests in a received log partitioned by load and
batch id (a retried batch overwrites only its own partitions), then reads back
only the partitions of loads not yet applied, so a batch costs what is pending,
not the whole history. A load is ready when every offset of its range, including
the empty last page, has a readable response, and no earlier-started pending
load is still incomplete. All ready loads are ingested together with the batch ingest
(``records_to_append``: dedupe, anti join against bronze, first load wins), the
rows are appended to bronze and to an appended-rows log, and the loads are
marked applied.

Every step is idempotent: a retried batch rewrites its own received partitions, and
re-ingesting an applied load appends nothing because its ids are in bronze. The
stream's checkpoint records which landing files were processed, so a restart
resumes after the last processed request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ingest import records_to_append
from ..schemas import BRONZE_SCHEMA, PAGES_SCHEMA
from ..sources.pages import PAGE_SIZE, chosen_requests
from ..sources.stores import Folder, Named, store
from ..sources.tables import read_table_if_exists, stable
from .silver import StreamReport, run_until_caught_up

APPLIED_SCHEMA = T.StructType([T.StructField("pull_id", T.LongType())])
RECEIVED_SCHEMA = T.StructType(list(PAGES_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


def complete_loads(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Loads whose every offset in [0, reported_count + page_size) has a readable response."""
    expected = pages.groupBy("pull_id").agg(
        (F.ceil(F.max("reported_count") / F.lit(page_size)) + 1).cast("long").alias("_expected"),
        F.min("requested_at").alias("load_started_at"),
    )
    covered = chosen_requests(pages, page_size).groupBy("pull_id").agg(
        F.count_distinct("result_offset").alias("_covered")
    )
    return expected.join(covered, "pull_id", "left").select(
        "pull_id",
        "load_started_at",
        (F.coalesce(F.col("_covered"), F.lit(0)) >= F.col("_expected")).alias("complete"),
    )


def ready_loads(pending: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Complete pending loads that start before every incomplete pending load."""
    status = complete_loads(pending, page_size)
    first_open = status.where(~F.col("complete")).select(F.min("load_started_at")).scalar()
    return status.where(
        F.col("complete") & (first_open.isNull() | (F.col("load_started_at") < first_open))
    ).select("pull_id")


class _PageBatchWriter:
    """The ``foreachBatch`` function of the page stream."""

    def __init__(self, bronze: str | Folder | Named, state_dir: str, page_size: int):
        self.bronze = store(bronze)
        self.received = f"{state_dir}/received"
        self.applied = f"{state_dir}/applied"
        self.appended = f"{state_dir}/appended"
        self.page_size = page_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pull_id", "batch_id")
            .parquet(self.received)
        )
        received = read_table_if_exists(spark, self.received, RECEIVED_SCHEMA)
        if received is None:
            return
        applied = read_table_if_exists(spark, self.applied, APPLIED_SCHEMA)
        open_loads = received.select("pull_id").distinct()
        if applied is not None:
            open_loads = open_loads.join(applied, "pull_id", "left_anti")
        # One id per load not yet applied: a handful, read to prune the log by partition.
        pending_ids = [r.pull_id for r in open_loads.collect()]
        if not pending_ids:
            return
        pending = received.where(F.col("pull_id").isin(pending_ids)).drop("batch_id")
        ready = stable(ready_loads(pending, self.page_size))
        if ready.isEmpty():
            return
        pages = pending.join(ready, "pull_id", "left_semi")
        rows = stable(records_to_append(pages, self.bronze.read(spark, BRONZE_SCHEMA), self.page_size))
        # The log comes first. A batch that is retried after bronze was written finds no new
        # rows, and an overwrite without rows leaves the batch's partition as it was.
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.appended)
        )
        self.bronze.append(rows)
        ready.write.mode("append").parquet(self.applied)


def pages_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of page requests as their files land."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_ingest_pages(
    spark: SparkSession,
    landing_dir: str,
    bronze: str | Folder | Named,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    page_size: int = PAGE_SIZE,
) -> StreamReport:
    """Process every landed request not yet processed, appending new ids to bronze, then stop.

    ``state_dir`` holds the stream checkpoint, the received log, the applied loads
    and the appended-rows log (``appended_rows`` reads it).
    """
    query = (
        pages_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_PageBatchWriter(bronze, state_dir, page_size))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return run_until_caught_up(query)


def appended_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every bronze row the page stream has appended so far."""
    rows = read_table_if_exists(spark, f"{state_dir}/appended", BRONZE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return rows.select(*BRONZE_SCHEMA.fieldNames())
