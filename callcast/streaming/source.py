"""The daily load as a stream from the source to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import rows_by_load
from ..schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from ..sources.live import SOURCE, Connection, register_source
from ..sources.stores import Folder, Named, store
from ..sources.tables import stable
from .silver import StreamReport, run_until_caught_up


def stream_ingest_source(
    spark: SparkSession, connection: Connection, bronze: str | Folder | Named, checkpoint: str, *, first_date: str, today: str, **options: str | int
) -> StreamReport:
    """Append the calls since the last load whose ids bronze doesn't hold, then stop.

    The first load reads from ``first_date``; later ones from the date in the checkpoint, a day
    before the load before them. Running again on the same day reads nothing, and a load that
    failed is read again from the same date. ``today`` stamps the rows. ``options`` go to the source.
    """
    table = store(bronze)
    register_source(spark, {0: connection})
    calls = spark.readStream.format(SOURCE).options(since=first_date, today=today, **options).load()

    def append(batch: DataFrame, batch_id: int) -> None:
        started = F.to_timestamp(F.lit(today))
        day = F.date_add(F.lit(today).cast("date"), 1).cast("string")
        loads = batch.sparkSession.range(1).select(F.col("id").alias("pull_id"), started.alias("load_started_at"), day.alias("day"))
        rows = rows_by_load(batch, loads, table.read(batch.sparkSession, BRONZE_SCHEMA))
        table.append(stable(rows.select(BRONZE_COLUMNS)))

    query = calls.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return run_until_caught_up(query)
