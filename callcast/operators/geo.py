"""District shapes: reprojection to degrees and last-week totals per shape.

Shapes are few and fixed (one row per district); their rings are arrays, and
reprojection is a nested ``transform`` evaluated in the JVM. Totals are one row
per district, so matching them to shapes is a join of two small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import holds_point, lonlat_to_mercator, reproject_rings, ring_edges
from ..functions.labels import district_color, priority_code, shape_district
from ..schemas import SILVER_SCHEMA
from ..sources.boundaries import boundary_scan
from .clean import event_time_columns, rejected_calls


def reproject_boundaries(bounds: DataFrame) -> DataFrame:
    """Shapes with a geometry, each ``[x, y]`` in metres replaced by ``[lon, lat]`` in degrees."""
    shapes = boundary_scan(bounds).where(F.col("geometry").isNotNull())
    geom = F.struct(
        F.col("geometry.type").alias("type"),
        reproject_rings(F.col("geometry.coordinates")).alias("coordinates"),
    )
    return shapes.select("objectid", "District", geom.alias("geometry"))


def boundary_totals(shapes_in_degrees: DataFrame, totals: DataFrame) -> DataFrame:
    """Shapes keyed ``District <second character>`` joined to last-week district totals."""
    keyed = shapes_in_degrees.where(F.col("District").isNotNull()).select(
        shape_district(F.col("District")).alias("District"), "objectid", "geometry"
    )
    return keyed.join(totals.select("District", "incidents", "high_priority_cells"), "District").select(
        "District", "objectid", "incidents", "high_priority_cells", "geometry"
    )


def district_map_features(matched: DataFrame, colors: dict[str, str] | None = None) -> DataFrame:
    """One GeoJSON Feature (as JSON text) per matched shape, with totals and map colour."""
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.col("District").alias("id"),
            F.struct("District", "incidents", "high_priority_cells").alias("properties"),
            F.col("geometry").alias("geometry"),
        )
    )
    return matched.select(
        "District",
        "incidents",
        "high_priority_cells",
        district_color(F.col("District"), colors).alias("district_color"),
        feature.alias("feature"),
    )


def recover_districts(bronze: DataFrame, bounds: DataFrame) -> DataFrame:
    """Silver rows for the calls that silver leaves out only because their district is unusable.

    A call gets the district whose shape holds its location; of several shapes the one with the
    smallest objectid counts. Calls outside all shapes or without a location stay out. The
    shapes of a city are few, so they are gathered into one value that every task tests its
    own calls against, and no call is shuffled.
    """
    usable = boundary_scan(bounds).where(F.col("geometry").isNotNull() & F.col("District").isNotNull())
    shape = F.struct("objectid", "District", ring_edges(F.col("geometry.coordinates")).alias("edges"))
    shapes = usable.agg(F.array_sort(F.collect_list(shape))).scalar()
    located = rejected_calls(bronze).where("reason = 'district' AND NOT isnan(longitude) AND NOT isnan(latitude)")
    x, y = lonlat_to_mercator(F.col("longitude"), F.col("latitude"))
    placed = located.withColumns({"_x": x, "_y": y, "_shapes": shapes}).where("_x IS NOT NULL AND _y IS NOT NULL")
    holding = F.filter("_shapes", lambda s: holds_point(s["edges"], F.col("_x"), F.col("_y")))
    found = placed.withColumns({"council_district": F.get(holding, F.lit(0))["District"], "priority": priority_code(F.col("priority"))})
    return event_time_columns(found.where("council_district IS NOT NULL")).select(SILVER_SCHEMA.names)
