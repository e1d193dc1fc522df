"""Spherical Mercator (EPSG:3857) to longitude and latitude (EPSG:4326)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0


def mercator_to_lonlat(point: Column) -> Column:
    """``[x, y]`` in metres to ``[longitude, latitude]`` in degrees."""
    x = point.getItem(0)
    y = point.getItem(1)
    lon = F.degrees(x / EARTH_RADIUS_M)
    lat = F.degrees(2.0 * F.atan(F.exp(y / EARTH_RADIUS_M)) - math.pi / 2.0)
    return F.array(lon, lat)


def reproject_rings(rings: Column) -> Column:
    """Apply ``mercator_to_lonlat`` to every point of every ring, keeping the order."""
    return F.transform(rings, lambda ring: F.transform(ring, mercator_to_lonlat))


def lonlat_to_mercator(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Degrees to metres ``(x, y)``, the inverse of ``mercator_to_lonlat``."""
    x = F.radians(longitude) * EARTH_RADIUS_M
    y = F.log(F.tan(F.radians(latitude) / 2.0 + math.pi / 4.0)) * EARTH_RADIUS_M
    return x, y


def ring_edges(rings: Column) -> Column:
    """All edges of a shape's rings as structs of two points; each ring is closed."""

    def edges(ring: Column) -> Column:
        following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        return F.zip_with(ring, following, lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))

    return F.flatten(F.transform(rings, edges))


def holds_point(edges: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the right crosses the edges an odd number of times."""

    def crosses(e: Column) -> Column:
        at = (e["x2"] - e["x1"]) * (y - e["y1"]) / F.nullif(e["y2"] - e["y1"], F.lit(0.0)) + e["x1"]
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < at)

    return F.size(F.filter(edges, crosses)) % 2 == 1
