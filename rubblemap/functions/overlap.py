"""Area that two polygons share, and rings that cross themselves.

Polygons are edge lists as :func:`rubblemap.functions.geometry.segments` makes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _side(e: Column, x: Column, y: Column) -> Column:
    return F.signum((e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"]))


def crosses_itself(segs: Column) -> Column:
    """Two edges cross, each passing through the other.  Touching is no crossing."""

    def crosses(s: Column, t: Column) -> Column:
        return (_side(s, t["ax"], t["ay"]) * _side(s, t["bx"], t["by"]) < 0) & (
            _side(t, s["ax"], s["ay"]) * _side(t, s["bx"], s["by"]) < 0
        )

    return F.exists(segs, lambda s: F.exists(segs, lambda t: crosses(s, t)))


def _moved(segs: Column, x: Column, y: Column) -> Column:
    return F.transform(
        segs,
        lambda e: F.struct(
            (e["ax"] - x).alias("ax"), (e["ay"] - y).alias("ay"), (e["bx"] - x).alias("bx"), (e["by"] - y).alias("by")
        ),
    )


def _meeting(s: Column, t: Column) -> Column:
    """Where edge ``s`` meets the line through ``t``, as x; else its own start."""
    sx, sy, tx, ty = s["bx"] - s["ax"], s["by"] - s["ay"], t["bx"] - t["ax"], t["by"] - t["ay"]
    cross = sx * ty - sy * tx
    share = ((t["ax"] - s["ax"]) * ty - (t["ay"] - s["ay"]) * tx) / F.when(cross != 0, cross)
    return F.when((share > 0) & (share < 1), s["ax"] + share * sx).otherwise(s["ax"])


def _heights(segs: Column, x: Column) -> Column:
    """Where an upright line at ``x`` enters and leaves the polygon, in order."""
    crossed = F.filter(segs, lambda e: (e["ax"] < x) != (e["bx"] < x))
    return F.array_sort(
        F.transform(crossed, lambda e: e["ay"] + (e["by"] - e["ay"]) * (x - e["ax"]) / (e["bx"] - e["ax"]))
    )


def _pairs(ys: Column) -> Column:
    return F.transform(
        F.filter(ys, lambda _, i: i % 2 == 0), lambda y, i: F.struct(y.alias("low"), F.get(ys, 2 * i + 1).alias("high"))
    )


def overlap_area(a: Column, b: Column) -> Column:
    """Planar area inside both polygons, holes left out.

    The plane is cut into upright strips at every corner and crossing.  Within a
    strip all edges are straight and none cross, so the shared length of its middle
    line times its width is exact."""

    def shared_length(pair: Column) -> Column:
        return F.aggregate(
            pair["a"],
            F.lit(0.0),
            lambda total, p: total
            + F.aggregate(
                pair["b"],
                F.lit(0.0),
                lambda sum, q: sum + F.greatest(F.lit(0.0), F.least(p["high"], q["high"]) - F.greatest(p["low"], q["low"])),
            ),
        )

    def strips(shapes: Column) -> Column:
        a, b = shapes["a"], shapes["b"]
        corners = F.transform(F.concat(a, b), lambda e: e["ax"])
        crossings = F.flatten(F.transform(a, lambda s: F.transform(b, lambda t: _meeting(s, t))))
        return F.array_sort(F.array_distinct(F.concat(corners, crossings)))

    def area(shapes: Column) -> Column:
        def strip(left: Column, right: Column) -> Column:
            middle = (left + right) / 2
            cut = F.transform(F.array(middle), lambda x: F.struct(_heights(shapes["a"], x).alias("a"), _heights(shapes["b"], x).alias("b")))
            pairs = F.transform(cut, lambda c: F.struct(_pairs(c["a"]).alias("a"), _pairs(c["b"]).alias("b")))
            return F.element_at(F.transform(pairs, shared_length), 1) * (right - left)

        def summed(xs: Column) -> Column:
            widths = F.zip_with(F.slice(xs, F.lit(1), F.size(xs) - 1), F.slice(xs, F.lit(2), F.size(xs) - 1), strip)
            return F.aggregate(widths, F.lit(0.0), lambda s, v: s + v)

        return F.element_at(F.transform(F.array(strips(shapes)), summed), 1)

    # Relative to a corner, since map coordinates are large.
    x, y = a[0]["ax"], a[0]["ay"]
    moved = F.struct(_moved(a, x, y).alias("a"), _moved(b, x, y).alias("b"))
    return F.element_at(F.transform(F.array(moved), area), 1)


def winding(segs: Column) -> Column:
    """1 if the edges make one ring that runs counterclockwise and uses no corner
    twice, -1 if it runs clockwise; else NULL."""
    n = F.size(segs)
    corners = F.transform(segs, lambda e: F.struct(e["ax"].alias("x"), e["ay"].alias("y")))
    ends = F.transform(segs, lambda e: F.struct(e["bx"].alias("x"), e["by"].alias("y")))
    single = (F.size(F.array_distinct(corners)) == n) & (F.slice(ends, F.lit(1), n - 1) == F.slice(corners, F.lit(2), n - 1))
    x, y = segs[0]["ax"], segs[0]["ay"]
    turn = F.aggregate(segs, F.lit(0.0), lambda sum, e: sum + (e["ax"] - x) * (e["by"] - y) - (e["bx"] - x) * (e["ay"] - y))
    return F.when(n > 2, F.when(single & (turn != 0), F.signum(turn)))


def _slopes(segs: Column, x: Column, y: Column) -> Column:
    """Edges that are not upright, from left to right and relative to x, y; ``up`` is 1
    if a ring that runs counterclockwise lies below the edge, -1 if above."""

    def slope(e: Column) -> Column:
        rise = (e["by"] - e["ay"]) / (e["bx"] - e["ax"])
        return F.struct(
            (F.least(e["ax"], e["bx"]) - x).alias("l"),
            (F.greatest(e["ax"], e["bx"]) - x).alias("r"),
            (e["ax"] - x).alias("x"),
            (e["ay"] - y).alias("y"),
            rise.alias("rise"),
            F.signum(e["ax"] - e["bx"]).alias("up"),
        )

    return F.transform(F.filter(segs, lambda e: e["ax"] != e["bx"]), slope)


def ring_overlap_area(a: Column, b: Column) -> Column:
    """What :func:`overlap_area` gives for two single rings, negative if they run in
    opposite directions; much faster.

    A ring covers what lies below its upper edges but not below its lower ones.  So the
    shared area is the sum, over all pairs of edges, of the area below both."""

    def below_both(e: Column, f: Column) -> Column:
        left, right = F.greatest(e["l"], f["l"]), F.least(e["r"], f["r"])

        def area(v: Column) -> Column:
            low, high = F.least(v["p"], v["q"]), F.greatest(v["p"], v["q"])
            # Where the first edge is the lower one, its distance to the other is taken off.
            off = F.when(low >= 0, 0.0).when(high <= 0, low + high).otherwise(-low * low / (high - low))
            return (v["sum"] + off) * v["width"] / 2

        def at(s: Column, x: Column) -> Column:
            return s["y"] + s["rise"] * (x - s["x"])

        ends = F.struct(
            (at(e, left) - at(f, left)).alias("p"),
            (at(e, right) - at(f, right)).alias("q"),
            (at(f, left) + at(f, right)).alias("sum"),
            (right - left).alias("width"),
        )
        return F.when(right > left, e["up"] * f["up"] * F.element_at(F.transform(F.array(ends), area), 1)).otherwise(0.0)

    def summed(shapes: Column) -> Column:
        return F.aggregate(shapes["a"], F.lit(0.0), lambda total, e: F.aggregate(shapes["b"], total, lambda sum, f: sum + below_both(e, f)))

    # Relative to a corner, since map coordinates are large.
    x, y = a[0]["ax"], a[0]["ay"]
    slopes = F.struct(_slopes(a, x, y).alias("a"), _slopes(b, x, y).alias("b"))
    return F.element_at(F.transform(F.array(slopes), summed), 1)
