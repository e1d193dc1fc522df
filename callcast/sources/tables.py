"""Table access: batch scans, appends, replacements and row-count reports.

Tables are Parquet folders addressed by path, so the same code runs against a
local folder, HDFS or an object store. Writers report how many rows they wrote
through an ``Observation`` on the write itself, which costs no second pass.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of a named table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A Parquet table exists when its folder holds at least one data file."""
    if not path_exists(spark, path):
        return False
    fs, jpath = _hadoop_path(spark, path)
    if fs.getFileStatus(jpath).isFile():
        return True
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_table_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist. Other read errors propagate."""
    if not table_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


@dataclass
class WriteReport:
    """Outcome of one table write."""

    path: str
    rows: int
    written: bool


def _write_observed(df: DataFrame, path: str, mode: str) -> int:
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get.get("rows", 0))


def append_rows(df: DataFrame, path: str, *, skip_empty: bool = True) -> WriteReport:
    """Append ``df`` to the table at ``path``, creating it when missing.

    With ``skip_empty`` an empty input writes nothing (no empty files are
    added), except that a missing table is still created with the input's schema.
    ``df`` should be stable (checkpointed or read from storage): it is checked for
    rows before it is written.
    """
    spark = df.sparkSession
    exists = table_exists(spark, path)
    if skip_empty and df.isEmpty():
        if not exists:
            df.limit(0).write.mode("append").parquet(path)
        return WriteReport(path, 0, False)
    rows = _write_observed(df, path, "append")
    return WriteReport(path, rows, True)


def overwrite_table(df: DataFrame, path: str) -> WriteReport:
    """Replace the table at ``path`` with ``df``.

    Plain Parquet has no transactions: readers of ``path`` during the write may
    see a partial table. ``df`` must not read ``path`` itself.
    """
    rows = _write_observed(df, path, "overwrite")
    return WriteReport(path, rows, True)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    This is ``spark.checkpoint.dir`` as the session sets it. A session without it
    gets a folder under the warehouse directory (the cluster's managed-table
    storage), which then also becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_callcast"
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a shared folder, for tasks that read files of their own."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a plan's inputs change (for example before appending to the table
    the plan reads), so the returned rows stay the rows that were computed.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
