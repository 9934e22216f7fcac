"""The line nearest to each point, however far away it is.

Lines are indexed by points sampled along them, and the samples by grid cells of
several sizes, each four times as wide as the last.  A point first looks for any
sample in its own cell, then in ever larger ones; the sample found bounds its
distance.  From there the search goes back down to the smallest cells and drops
those that lie farther away than the nearest sample known.  What remains is
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubblemap.sources.tables import stored

CELL = 128.0
WIDER = 4
TOP = 10  # the cells of this level hold everything


def _size(level: int) -> float:
    return CELL * WIDER**level


def _cell(coordinate: Column, level: int) -> Column:
    return F.lit(0).cast("long") if level == TOP else F.floor(coordinate / _size(level))


def _samples(edges: DataFrame) -> DataFrame:
    """Every edge once for each cell that holds a point sampled from it.  Samples
    are at most half a cell apart and include both ends."""
    pieces = F.greatest(F.ceil(F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")) / (CELL / 2)), F.lit(1))
    placed = edges.withColumn("n", pieces).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n"))))
    share = F.col("i") / F.col("n")
    x = F.col("ax") + share * (F.col("bx") - F.col("ax"))
    y = F.col("ay") + share * (F.col("by") - F.col("ay"))
    return placed.withColumns({"sx": x, "sy": y}).withColumns({"cx": _cell(F.col("sx"), 0), "cy": _cell(F.col("sy"), 0)}).drop("n", "i")


def _pyramid(samples: DataFrame) -> DataFrame:
    """(level, cx, cy, sx, sy): every cell that holds a sample, with one of them."""
    cells = samples.groupBy("cx", "cy").agg(F.min(F.struct("sx", "sy")).alias("s"))
    levels = [F.struct(F.lit(v).alias("level"), _cell(F.col("s.sx"), v).alias("cx"), _cell(F.col("s.sy"), v).alias("cy")) for v in range(TOP + 1)]
    each = cells.select("s", F.explode(F.array(*levels)).alias("c"))
    return each.groupBy("c.level", "c.cx", "c.cy").agg(F.min("s").alias("s")).select("level", "cx", "cy", "s.sx", "s.sy")


def _away() -> Column:
    return F.hypot(F.col("x") - F.col("sx"), F.col("y") - F.col("sy"))


def _first_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """(x, y, level, bound): the smallest cell around each point that holds a sample,
    and the distance to that sample.  Few points need more than the first join."""

    def found(waiting: DataFrame, levels: range) -> DataFrame:
        own = [F.struct(F.lit(v).alias("level"), _cell(F.col("x"), v).alias("cx"), _cell(F.col("y"), v).alias("cy")) for v in levels]
        asked = waiting.select("x", "y", F.explode(F.array(*own)).alias("c")).select("x", "y", "c.*")
        hits = asked.join(cells, ["level", "cx", "cy"]).groupBy("x", "y").agg(F.min(F.struct("level", _away().alias("bound"))).alias("b"))
        return stored(hits.select("x", "y", "b.*"))

    near = found(points, range(2))
    return near.unionByName(found(points.join(near, ["x", "y"], "left_anti"), range(2, TOP + 1)))


def nearest_edges(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(x, y, distance, tag) for each distinct point of ``points`` (x, y).

    ``edges`` has ax, ay, bx, by and tag.  The distance is planar; of equally near
    edges the smallest tag counts.  Points or edges with a NULL coordinate take no
    part.  Without any edge there is no row."""
    points = stored(points.select("x", "y").dropna().distinct())
    samples = stored(_samples(edges.select("ax", "ay", "bx", "by", "tag").dropna(subset=["ax", "ay", "bx", "by"])))
    cells = stored(_pyramid(samples))
    starts = stored(_first_cells(points, cells))
    highest = starts.agg(F.max("level")).first()[0]
    if highest is None:
        return points.select("x", "y", F.lit(None).cast("double").alias("distance"), F.lit(None).cast(samples.schema["tag"].dataType).alias("tag")).limit(0)

    reach = F.col("bound") + CELL / 2  # the nearest edge has a sample this near
    asked = None
    for level in range(highest, -1, -1):
        size = _size(level)
        own = starts.filter(F.col("level") == level)
        for c, at in (("cx", "x"), ("cy", "y")):
            across = F.sequence(_cell(F.col(at) - reach, level), _cell(F.col(at) + reach, level))
            own = own.withColumn(c, F.explode(across))
        here = cells.filter(F.col("level") == level).drop("level")
        seen = own.select("x", "y", "bound", "cx", "cy").join(here, ["cx", "cy"])
        if asked is not None:
            # The cells of the last level open into those of this one.
            inner = here.withColumns({"px": _cell(F.col("sx"), level + 1), "py": _cell(F.col("sy"), level + 1)})
            outer = asked.select("x", "y", "bound", F.col("cx").alias("px"), F.col("cy").alias("py"))
            seen = seen.unionByName(outer.join(inner, ["px", "py"]).drop("px", "py"))
        least = F.min(F.least("bound", _away())).over(Window.partitionBy("x", "y"))
        seen = seen.withColumn("bound", least)
        if level < TOP:
            gap_x = F.greatest(F.col("cx") * size - F.col("x"), F.col("x") - (F.col("cx") + 1) * size, F.lit(0.0))
            gap_y = F.greatest(F.col("cy") * size - F.col("y"), F.col("y") - (F.col("cy") + 1) * size, F.lit(0.0))
            seen = seen.filter(F.hypot(gap_x, gap_y) <= reach)
        asked = stored(seen.select("x", "y", "bound", "cx", "cy"))

    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    square = dx * dx + dy * dy
    along = F.when(square > 0, ((F.col("x") - F.col("ax")) * dx + (F.col("y") - F.col("ay")) * dy) / square).otherwise(0.0)
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    # At its end an edge gives the very corner, so edges that share it are equally near.
    near_x = F.when(along < 1, F.col("ax") + along * dx).otherwise(F.col("bx"))
    near_y = F.when(along < 1, F.col("ay") + along * dy).otherwise(F.col("by"))
    distance = F.hypot(F.col("x") - near_x, F.col("y") - near_y)
    compared = asked.join(samples.drop("sx", "sy"), ["cx", "cy"]).select("x", "y", distance.alias("distance"), "tag")
    return compared.groupBy("x", "y").agg(F.min(F.struct("distance", "tag")).alias("best")).select("x", "y", "best.*")
