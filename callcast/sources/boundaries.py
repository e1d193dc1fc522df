"""District boundary features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import GEOMETRY_TYPE


def boundary_scan(bounds: DataFrame) -> DataFrame:
    """One row per boundary feature: objectid, its District property and the geometry as stored."""
    return bounds.select(
        "objectid",
        F.col("properties.District").alias("District"),
        F.col("geometry").cast(GEOMETRY_TYPE).alias("geometry"),
    )


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into the boundary table layout."""
    schema = (
        "features ARRAY<STRUCT<id: STRING, properties: STRUCT<District: STRING, Name: STRING>, "
        "geometry: STRUCT<type: STRING, coordinates: ARRAY<ARRAY<ARRAY<DOUBLE>>>>>>"
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(F.posexplode("features").alias("pos", "f")).select(
        (F.col("pos") + 1).cast("long").alias("objectid"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
