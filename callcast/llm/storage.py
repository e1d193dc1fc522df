"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from callcast.sources.tables import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return the written table.

    Later steps then read only the columns they need, and a lost executor costs a re-read
    instead of a recomputation.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a shared folder, for tasks that write files of their own."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
