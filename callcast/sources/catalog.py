"""Tables by qualified name (``schema.table`` or ``catalog.schema.table``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str) -> str:
    """A dotted name with each part quoted."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a schema if it is missing, with its tables under ``location`` if given."""
    place = " LOCATION '{}'".format(location.replace("'", "\\'")) if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}{place}")


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the named table, replacing an earlier one, and read it back by name.

    ``df`` must not read the table that it replaces.
    """
    df.write.mode("overwrite").saveAsTable(quoted(name))
    return df.sparkSession.table(quoted(name))


def append_to_table(df: DataFrame, name: str) -> None:
    """Append to the named table by column name, creating it when missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(quoted(name)):
        df = df.select(spark.table(quoted(name)).columns)
    df.write.mode("append").saveAsTable(quoted(name))


def switch_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a new version of the named table and point the name, a view, to it.

    Readers see the earlier version whole until the new one is complete, and keep it if the
    write fails. ``df`` may read the table itself. Earlier versions stay, named ``<name>_<id>``,
    for readers that are still busy and for going back.
    """
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.saveAsTable(quoted(version))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT * FROM {quoted(version)}")
    return df.sparkSession.table(quoted(name))
