"""Planar geometry measures and predicates as Spark column expressions.

Everything here is built from higher-order array functions, so it runs in
the JVM next to the data.  A geometry is flattened once into

* ``segs``   array<struct<ax, ay, bx, by>>: every edge of every ring or path
             (a point is one zero-length edge),
* ``firsts`` array<struct<x, y>>: the first vertex of every ring or path,
* ``verts``  array<struct<x, y>>: all vertices,

and the predicates below work on those arrays.  Semantics follow the usual
planar (OGC) definitions: boundary contact counts as intersecting, a point
in a hole is outside, distance is 0 for intersecting shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _seg(a: Column, b: Column) -> Column:
    return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))


def segments(g: Column) -> Column:
    """All edges of a parsed geometry; a one-vertex path yields one zero-length edge."""

    def ring_edges(r: Column) -> Column:
        n = F.size(r)
        return F.when(n == 1, F.array(_seg(r[0], r[0]))).otherwise(
            F.zip_with(F.slice(r, 1, n - 1), F.slice(r, 2, n - 1), _seg)
        )

    return F.flatten(F.transform(F.flatten(g["parts"]), ring_edges))


def ring_firsts(g: Column) -> Column:
    return F.transform(F.flatten(g["parts"]), lambda r: r[0])


def vertices(g: Column) -> Column:
    return F.flatten(F.flatten(g["parts"]))


def add_shape(df: DataFrame, geom_col: str, prefix: str) -> DataFrame:
    """Add ``{prefix}segs``, ``{prefix}firsts``, ``{prefix}verts`` and ``{prefix}poly``."""
    g = F.col(geom_col)
    return df.withColumns(
        {
            f"{prefix}segs": segments(g),
            f"{prefix}firsts": ring_firsts(g),
            f"{prefix}verts": vertices(g),
            f"{prefix}poly": g["kind"] == "polygon",
        }
    )


# ---------------------------------------------------------------- area, centroid


def add_area_centroid(df: DataFrame, geom_col: str, area: str, cx: str, cy: str) -> DataFrame:
    """Planar area (holes subtracted, ring orientation ignored) and the
    area-weighted centroid of every part.

    Sums run relative to the geometry's first vertex so that Mercator-sized
    coordinates do not cancel.  Non-polygons have area 0; a point's centroid
    is the point, a line's or a zero-area polygon's is NULL.
    """
    g = F.col(geom_col)
    o = g["parts"][0][0][0]
    ox, oy = o["x"], o["y"]

    def ring_sums(r: Column) -> Column:
        n = F.size(r)
        terms = F.zip_with(
            F.slice(r, 1, n - 1),
            F.slice(r, 2, n - 1),
            lambda a, b: F.struct(
                ((a["x"] - ox) * (b["y"] - oy) - (b["x"] - ox) * (a["y"] - oy)).alias("c"),
                (a["x"] - ox + b["x"] - ox).alias("sx"),
                (a["y"] - oy + b["y"] - oy).alias("sy"),
            ),
        )
        zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        return F.aggregate(
            terms,
            zero,
            lambda acc, t: F.struct(
                (acc["c"] + t["c"]).alias("c"),
                (acc["mx"] + t["sx"] * t["c"]).alias("mx"),
                (acc["my"] + t["sy"] * t["c"]).alias("my"),
            ),
        )

    def part_sums(part: Column) -> Column:
        sums = F.transform(part, ring_sums)
        # Shells count positive and holes negative, whichever way they run.
        return F.transform(
            sums,
            lambda s, i: F.struct(
                (F.when(i == 0, F.signum(s["c"])).otherwise(-F.signum(s["c"])) * s["c"]).alias("c"),
                (F.when(i == 0, F.signum(s["c"])).otherwise(-F.signum(s["c"])) * s["mx"]).alias("mx"),
                (F.when(i == 0, F.signum(s["c"])).otherwise(-F.signum(s["c"])) * s["my"]).alias("my"),
            ),
        )

    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    total = F.aggregate(
        F.flatten(F.transform(g["parts"], part_sums)),
        zero,
        lambda acc, t: F.struct(
            (acc["c"] + t["c"]).alias("c"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")
        ),
    )
    tmp = "__area_sums"
    df = df.withColumn(tmp, F.when(g.isNotNull() & (g["kind"] == "polygon"), total))
    s = F.col(tmp)
    is_point = g["kind"] == "point"
    return (
        df.withColumn(area, F.when(g.isNotNull(), F.when(is_point | (g["kind"] == "line"), F.lit(0.0)).otherwise(s["c"] / 2)))
        .withColumn(
            cx,
            F.when(is_point, ox).when(s["c"] != 0, ox + s["mx"] / (F.lit(3.0) * s["c"])),
        )
        .withColumn(
            cy,
            F.when(is_point, oy).when(s["c"] != 0, oy + s["my"] / (F.lit(3.0) * s["c"])),
        )
        .drop(tmp)
    )


# ---------------------------------------------------------------- predicates


def _orient(ax, ay, bx, by, px, py) -> Column:
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _in_span(ax, ay, bx, by, px, py) -> Column:
    return (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))


def seg_intersects(s: Column, t: Column) -> Column:
    """Closed segments s and t share at least one point."""
    o1 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"])
    o2 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"])
    o3 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"])
    o4 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"])
    proper = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
    touch = (
        ((o1 == 0) & _in_span(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"]))
        | ((o2 == 0) & _in_span(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"]))
        | ((o3 == 0) & _in_span(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"]))
        | ((o4 == 0) & _in_span(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"]))
    )
    return proper | touch


def point_in_rings(px: Column, py: Column, segs: Column) -> Column:
    """Even-odd test of a point against the edges of a polygon's rings
    (strict interior; holes are outside).  No division, so no zero checks."""
    crossings = F.filter(
        segs,
        lambda e: ((e["ay"] > py) != (e["by"] > py))
        & (((px - e["ax"]) * (e["by"] - e["ay"]) - (e["bx"] - e["ax"]) * (py - e["ay"])) * (e["by"] - e["ay"]) < 0),
    )
    return (F.size(crossings) % 2) == 1


def _box_filter(segs: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return F.filter(
        segs,
        lambda e: (F.greatest(e["ax"], e["bx"]) >= xmin)
        & (F.least(e["ax"], e["bx"]) <= xmax)
        & (F.greatest(e["ay"], e["by"]) >= ymin)
        & (F.least(e["ay"], e["by"]) <= ymax),
    )


def intersects(a: dict, b: dict) -> Column:
    """Geometries a and b share a point.  ``a``/``b`` map 'segs', 'firsts',
    'poly' and the box keys 'xmin'..'ymax' to columns.

    Edges of one side are first narrowed to the other's box, which keeps the
    pairwise edge test small when one side is a large polygon.
    """
    b_near = _box_filter(b["segs"], a["xmin"], a["ymin"], a["xmax"], a["ymax"])
    edges_meet = F.exists(a["segs"], lambda s: F.exists(b_near, lambda t: seg_intersects(s, t)))
    a_in_b = b["poly"] & F.exists(a["firsts"], lambda p: point_in_rings(p["x"], p["y"], b["segs"]))
    b_in_a = a["poly"] & F.exists(b["firsts"], lambda p: point_in_rings(p["x"], p["y"], a["segs"]))
    return edges_meet | a_in_b | b_in_a


def point_in_geom(px: Column, py: Column, g: dict) -> Column:
    """Point inside or on polygon (or on a line)."""
    on_edge = F.exists(
        _box_filter(g["segs"], px, py, px, py),
        lambda t: seg_intersects(F.struct(px.alias("ax"), py.alias("ay"), px.alias("bx"), py.alias("by")), t),
    )
    return on_edge | (g["poly"] & point_in_rings(px, py, g["segs"]))


def point_seg_distance(px: Column, py: Column, s: Column) -> Column:
    dx = s["bx"] - s["ax"]
    dy = s["by"] - s["ay"]
    l2 = dx * dx + dy * dy
    r = F.when(l2 > 0, ((px - s["ax"]) * dx + (py - s["ay"]) * dy) / l2).otherwise(F.lit(0.0))
    r = F.least(F.greatest(r, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - s["ax"] - r * dx, py - s["ay"] - r * dy)


def _min_vertex_edge(verts: Column, segs: Column) -> Column:
    return F.array_min(F.transform(verts, lambda p: F.array_min(F.transform(segs, lambda s: point_seg_distance(p["x"], p["y"], s)))))


def distance(a: dict, b: dict, meet: Column | None = None) -> Column:
    """Planar distance: 0 when the geometries intersect, otherwise the least
    vertex-to-edge distance in either direction.  ``a``/``b`` also need 'verts'."""
    boxes_meet = (a["xmin"] <= b["xmax"]) & (b["xmin"] <= a["xmax"]) & (a["ymin"] <= b["ymax"]) & (b["ymin"] <= a["ymax"])
    if meet is None:
        # Shapes whose boxes are apart cannot touch: skip the edge test.
        meet = boxes_meet & intersects(a, b)
    apart = F.least(_min_vertex_edge(a["verts"], b["segs"]), _min_vertex_edge(b["verts"], a["segs"]))
    return F.when(meet, F.lit(0.0)).otherwise(apart)


def closest_point(segs: Column, px: Column, py: Column) -> Column:
    """struct<d, x, y>: the point of an edge list nearest (px, py) and its
    distance.  Projections are clamped to each edge; on ties the first edge
    in vertex order wins."""
    zero = F.struct(
        F.lit(float("inf")).alias("d"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y")
    )

    def step(acc: Column, s: Column) -> Column:
        dx = s["bx"] - s["ax"]
        dy = s["by"] - s["ay"]
        l2 = dx * dx + dy * dy
        r = F.when(l2 > 0, ((px - s["ax"]) * dx + (py - s["ay"]) * dy) / l2).otherwise(F.lit(0.0))
        # On an axis-parallel edge the free coordinate is the point's own,
        # clamped, which keeps it exact instead of ax + r * dx.
        qx = (
            F.when(r <= 0, s["ax"])
            .when(r >= 1, s["bx"])
            .when(dx == 0, s["ax"])
            .when(dy == 0, px)
            .otherwise(s["ax"] + r * dx)
        )
        qy = (
            F.when(r <= 0, s["ay"])
            .when(r >= 1, s["by"])
            .when(dy == 0, s["ay"])
            .when(dx == 0, py)
            .otherwise(s["ay"] + r * dy)
        )
        d = F.hypot(px - qx, py - qy)
        return F.when(d < acc["d"], F.struct(d.alias("d"), qx.alias("x"), qy.alias("y"))).otherwise(acc)

    return F.aggregate(segs, zero, step)


def shape_of(prefix: str, box: tuple[str, str, str, str] | None = None) -> dict:
    """Column map for :func:`intersects` / :func:`distance` from add_shape output."""
    xmin, ymin, xmax, ymax = box or (f"{prefix}xmin", f"{prefix}ymin", f"{prefix}xmax", f"{prefix}ymax")
    return {
        "segs": F.col(f"{prefix}segs"),
        "firsts": F.col(f"{prefix}firsts"),
        "verts": F.col(f"{prefix}verts"),
        "poly": F.col(f"{prefix}poly"),
        "xmin": F.col(xmin),
        "ymin": F.col(ymin),
        "xmax": F.col(xmax),
        "ymax": F.col(ymax),
    }
