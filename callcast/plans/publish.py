"""Publish every stage in one schema, where dashboards and later jobs find it by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_hour_from_millis
from ..operators.clean import clean_calls
from ..operators.forecast import forecast_series
from ..operators.series import dense_counts, hourly_counts
from ..schemas import HOUR_COLUMN
from ..sources.catalog import create_schema, publish_table
from ..sources.tables import stable

STAGES = ("bronze", "silver", "gold", "forecast")


def publish_tables(bronze: DataFrame, schema: str, as_of: str | Column, location: str | None = None) -> dict[str, DataFrame]:
    """Store bronze, silver, dense gold and the forecast as tables of ``schema``; each as read back.

    ``schema`` may carry a catalog name. It is created if missing, with its tables under
    ``location`` if given. Each stage is computed from the table before it. Publishing again
    replaces the tables, so ``bronze`` must not be the published table itself.
    """
    create_schema(bronze.sparkSession, schema, location)
    stored = publish_table(bronze, f"{schema}.bronze")
    silver = publish_table(clean_calls(stored), f"{schema}.silver")
    gold = publish_table(dense_counts(stable(hourly_counts(silver)), as_of), f"{schema}.gold")
    forecast = publish_table(forecast_series(gold), f"{schema}.forecast")
    return dict(zip(STAGES, (stored, silver, gold, forecast)))


def published_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stage its rows and its first and last hour (null for a table without times)."""

    def measured(stage: str, table: DataFrame) -> DataFrame:
        hour = utc_hour_from_millis("called_at") if stage == "bronze" else F.col(HOUR_COLUMN)
        return table.select(hour.alias("_hour")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("_hour").alias("first_hour"), F.max("_hour").alias("last_hour")
        ).select(F.lit(stage).alias("stage"), "rows", "first_hour", "last_hour")

    return reduce(DataFrame.unionByName, [measured(stage, table) for stage, table in tables.items()])
