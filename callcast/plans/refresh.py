"""The daily job: ingest new loads, then refresh silver, gold and the forecast.

Tables are Parquet folders under one workspace folder (normally inside the
cluster's shared folder). The order is fixed:

1. ``incremental_ingest`` appends new incident ids to bronze (nothing for a load
   that adds nothing);
2. ``stream_clean`` appends the silver rows of bronze files not yet processed;
3. silver rows not yet counted are added to the stored hourly counts, and gold is filled
   from these (``gold_dense`` before ``as_of``) and replaces the gold table;
4. the forecast is computed from the stored gold table and replaces the forecast
   table.

Each step reads what the previous one wrote, so a retried run converges to the
same tables: the ingest skips stored ids, the streams skip what they have processed, and
gold and the forecast are overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean_calls
from ..operators.forecast import forecast_series
from ..operators.ingest import incremental_ingest
from ..operators.series import before, dense_counts, hourly_counts
from ..schemas import COUNT_COLUMN, SILVER_SCHEMA
from ..sources.stores import Folder
from ..sources.tables import WriteReport, overwrite_table, read_table_if_exists, stable, table_exists
from ..streaming.gold import read_parts, stream_counts, sum_parts
from ..streaming.silver import StreamReport, stream_clean


@dataclass(frozen=True)
class Workspace:
    """Locations of the job's tables and checkpoints under one folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def silver_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/silver"

    @property
    def counts(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def counts_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/hourly_counts"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def forecast(self) -> str:
        return f"{self.root}/forecast"


@dataclass
class RefreshResult:
    """The forecast table as written, and what each step wrote."""

    forecast: DataFrame
    reports: dict[str, WriteReport | StreamReport] = field(default_factory=dict)

    def rows_written(self) -> dict[str, int]:
        """Rows written per table."""
        out = {}
        for name, r in self.reports.items():
            out[name] = r.rows_written if isinstance(r, StreamReport) else r.rows
        return out


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The silver table; an empty frame of the silver schema before the first rows arrive."""
    silver = read_table_if_exists(spark, silver_dir, SILVER_SCHEMA)
    return silver if silver is not None else spark.createDataFrame([], SILVER_SCHEMA)


def refresh_tables(
    spark: SparkSession,
    bronze_dir: str,
    workspace: Workspace,
    as_of: str | Column,
    days: int = 7,
) -> RefreshResult:
    """Bring silver, gold and the forecast up to date with the bronze folder."""
    silver_report = stream_clean(spark, bronze_dir, workspace.silver, workspace.silver_checkpoint)
    if table_exists(spark, workspace.silver):
        stream_counts(Folder(workspace.silver).read_stream(spark, SILVER_SCHEMA), workspace.counts, workspace.counts_checkpoint)
    counts = stable(sum_parts(read_parts(spark, workspace.counts)))
    gold_report = overwrite_table(dense_counts(counts, as_of), workspace.gold)
    gold = spark.read.parquet(workspace.gold)
    forecast_report = overwrite_table(forecast_series(gold, days), workspace.forecast)
    return RefreshResult(
        spark.read.parquet(workspace.forecast),
        {"silver": silver_report, "gold": gold_report, "forecast": forecast_report},
    )


def daily_refresh_job(
    pages: DataFrame, workspace: Workspace, as_of: str | Column, days: int = 7
) -> RefreshResult:
    """Append the loads in ``pages`` to bronze, then refresh silver, gold and the forecast."""
    spark = pages.sparkSession
    ingest = incremental_ingest(pages, workspace.bronze)
    result = refresh_tables(spark, workspace.bronze, workspace, as_of, days)
    result.reports = {"bronze": ingest.report, **result.reports}
    return result


def row_counts(bronze: DataFrame, as_of: str | Column) -> DataFrame:
    """Rows held at each stage: bronze, silver, sparse gold and dense gold.

    Silver is counted by hour once; the last three figures come from those counts.
    """
    counts = stable(hourly_counts(clean_calls(bronze)))
    rows = F.count(F.lit(1))
    stages = [
        ("bronze", bronze, rows),
        ("silver", counts, F.coalesce(F.sum(COUNT_COLUMN), F.lit(0))),
        ("gold_sparse", before(counts, as_of), rows),
        ("gold_dense", dense_counts(counts, as_of), rows),
    ]
    frames = [df.agg(n.cast("long").alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df, n in stages]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
