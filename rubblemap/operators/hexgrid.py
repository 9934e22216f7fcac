"""Roll road points up to a planar hexagon grid.

Cells are regular pointy-top hexagons on the Mercator plane, addressed by
axial coordinates (q, r); a cell id is the text ``q:r``.  These are not H3
cells and are never labelled as such.  The default edge of about 101
Mercator units gives cells of about 26,500 square units, close to the
15,000 m² of an H3 resolution-10 cell at 41° latitude once the Mercator
scale (about 1.33 there) is allowed for.

Everything is column arithmetic: the cell of a point is found by rounding
its fractional cube coordinates, the summary is a grouped aggregate that
Spark combines map-side (so a crowded cell never gathers raw rows in one
task), and cell outlines are computed once per occupied cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.functions import projection as P

# Edge length of a cell, in Mercator units.
DEFAULT_EDGE = 101.0
_SQRT3 = math.sqrt(3.0)


def hex_cell(x: Column, y: Column, edge: float = DEFAULT_EDGE) -> Column:
    """struct<q: long, r: long> of the cell containing (x, y)."""
    fq = (F.lit(_SQRT3 / 3.0) * x - F.lit(1.0 / 3.0) * y) / F.lit(edge)
    fr = (F.lit(2.0 / 3.0) * y) / F.lit(edge)
    cx, cz = fq, fr
    cy = -cx - cz
    rx, ry, rz = F.round(cx), F.round(cy), F.round(cz)
    dx, dy, dz = F.abs(rx - cx), F.abs(ry - cy), F.abs(rz - cz)
    q = F.when((dx > dy) & (dx > dz), -ry - rz).otherwise(rx)
    r = F.when((dx > dy) & (dx > dz), rz).when(dy > dz, rz).otherwise(-rx - ry)
    return F.struct(q.cast("long").alias("q"), r.cast("long").alias("r"))


def cell_center(q: Column, r: Column, edge: float = DEFAULT_EDGE) -> tuple[Column, Column]:
    x = F.lit(edge) * (F.lit(_SQRT3) * q + F.lit(_SQRT3 / 2.0) * r)
    y = F.lit(edge) * F.lit(1.5) * r
    return x, y


def hex_grid_summary(points: DataFrame, edge: float = DEFAULT_EDGE) -> DataFrame:
    """Per occupied cell: point_count and sum_height_width, the sum of each
    point's height over its floored distance.  ``points`` are surviving road
    points with x, y (EPSG:3857), height and distance_to_road."""
    d = F.col("distance_to_road")
    ratio = F.col("height") / F.when(d < 3, F.lit(3.0)).otherwise(d)
    cells = points.select(hex_cell(F.col("x"), F.col("y"), edge).alias("c"), ratio.alias("ratio"))
    agg = cells.groupBy(F.col("c.q").alias("q"), F.col("c.r").alias("r")).agg(
        F.count(F.lit(1)).alias("point_count"), F.sum("ratio").alias("sum_height_width")
    )
    return agg.select(F.concat_ws(":", "q", "r").alias("hex"), "q", "r", "point_count", "sum_height_width")


def hex_grid_outlines(cells: DataFrame, edge: float = DEFAULT_EDGE) -> DataFrame:
    """Add the cell centre and its closed outline (WKT POLYGON, EPSG:4326)."""
    cx, cy = cell_center(F.col("q"), F.col("r"), edge)
    corners = []
    for i in range(7):
        angle = math.radians(60.0 * (i % 6) - 30.0)
        px = cx + F.lit(edge * math.cos(angle))
        py = cy + F.lit(edge * math.sin(angle))
        corners.append(F.concat(P.x_to_lon(px).cast("string"), F.lit(" "), P.y_to_lat(py).cast("string")))
    ring = F.concat(F.lit("POLYGON (("), F.concat_ws(", ", *corners), F.lit("))"))
    return cells.withColumns(
        {"center_lon": P.x_to_lon(cx), "center_lat": P.y_to_lat(cy), "n_vertices": F.lit(6), "geom": ring}
    )
