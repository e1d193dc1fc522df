"""Tables that jobs and streams append to, whether addressed by folder or by qualified name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .catalog import append_to_table, quoted
from .tables import append_rows, read_table_if_exists

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class Folder:
    """A Parquet table in a folder."""

    path: str

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame | None:
        """The table, or None when it does not exist."""
        return read_table_if_exists(spark, self.path, schema)

    def read_stream(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return spark.readStream.schema(schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows that are stored already; none write nothing."""
        append_rows(rows, self.path)

    def append_stream(self, rows: DataFrame, checkpoint: str) -> StreamingQuery:
        """Append what is pending in a stream, then stop."""
        return _available(rows, checkpoint).format("parquet").start(self.path)

    def replace_parts(self, rows: DataFrame, column: str) -> None:
        """Replace the partitions of ``column`` that occur in ``rows`` and leave the others."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(self.path)


@dataclass(frozen=True)
class Named:
    """A table by its qualified name, such as ``schema.table``; its schema must exist."""

    name: str

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame | None:
        """The table's columns of ``schema``, or None when it does not exist."""
        self.refresh(spark)
        return spark.table(quoted(self.name)).select(schema.names) if spark.catalog.tableExists(quoted(self.name)) else None

    def refresh(self, spark: SparkSession) -> None:
        """Make the session see files that streams have added. They run in sessions of their own."""
        if spark.catalog.tableExists(quoted(self.name)):
            spark.catalog.refreshTable(quoted(self.name))

    def read_stream(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return spark.readStream.table(quoted(self.name)).select(schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows that are stored already; none write nothing."""
        if not rows.isEmpty():
            append_to_table(rows, self.name)

    def append_stream(self, rows: DataFrame, checkpoint: str) -> StreamingQuery:
        """Append what is pending in a stream, then stop."""
        return _available(rows, checkpoint).toTable(quoted(self.name))

    def replace_parts(self, rows: DataFrame, column: str) -> None:
        """Replace the partitions of ``column`` that occur in ``rows`` and leave the others."""
        spark = rows.sparkSession
        if not spark.catalog.tableExists(quoted(self.name)):
            rows.limit(0).write.partitionBy(column).saveAsTable(quoted(self.name))
        ordered = rows.select(spark.table(quoted(self.name)).columns)
        # Writes by name take the mode from the session only.
        before = spark.conf.get(_OVERWRITE)
        spark.conf.set(_OVERWRITE, "dynamic")
        try:
            ordered.write.insertInto(quoted(self.name), overwrite=True)
        finally:
            spark.conf.set(_OVERWRITE, before)


def _available(rows: DataFrame, checkpoint: str):
    return rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)


def store(place: str | Folder | Named) -> Folder | Named:
    """A place as given to a job: a string is a folder."""
    return Folder(place) if isinstance(place, str) else place
