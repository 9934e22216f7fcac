"""Conversion between EPSG:4326 (degrees) and EPSG:3857 (spherical Mercator).

x = R·λ and y = R·ln tan(π/4 + φ/2) with R = 6378137 and angles in
radians; the inverse is λ = x/R and φ = 2·atan(exp(y/R)) − π/2.  Both are
monotone per axis, so a box converts corner by corner.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere used by Web Mercator, in metres.
EARTH_RADIUS = 6378137.0
WGS84 = 4326
WEB_MERCATOR = 3857


def lon_to_x(lon: Column) -> Column:
    return F.radians(lon) * F.lit(EARTH_RADIUS)


def lat_to_y(lat: Column) -> Column:
    return F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) * F.lit(EARTH_RADIUS)


def x_to_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS))


def y_to_lat(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def _convert(g: Column, fx, fy, srid: int) -> Column:
    parts = F.transform(
        g["parts"],
        lambda part: F.transform(
            part, lambda ring: F.transform(ring, lambda p: F.struct(fx(p["x"]).alias("x"), fy(p["y"]).alias("y")))
        ),
    )
    return F.when(
        g.isNotNull(),
        F.struct(
            g["kind"].alias("kind"),
            g["multi"].alias("multi"),
            F.lit(srid).alias("srid"),
            parts.alias("parts"),
            fx(g["xmin"]).alias("xmin"),
            fy(g["ymin"]).alias("ymin"),
            fx(g["xmax"]).alias("xmax"),
            fy(g["ymax"]).alias("ymax"),
        ),
    )


def to_mercator(g: Column) -> Column:
    """EPSG:4326 geometry -> EPSG:3857; a 3857 geometry is returned as is."""
    return F.when(g["srid"] == WEB_MERCATOR, g).otherwise(_convert(g, lon_to_x, lat_to_y, WEB_MERCATOR))


def to_geographic(g: Column) -> Column:
    """EPSG:3857 geometry -> EPSG:4326; a 4326 geometry is returned as is."""
    return F.when(g["srid"] == WGS84, g).otherwise(_convert(g, x_to_lon, y_to_lat, WGS84))


def reproject(g: Column, srid: int) -> Column:
    if srid == WEB_MERCATOR:
        return to_mercator(g)
    if srid == WGS84:
        return to_geographic(g)
    raise ValueError(f"unsupported srid {srid}; only {WGS84} and {WEB_MERCATOR} are known")
