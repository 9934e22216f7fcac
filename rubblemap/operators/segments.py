"""Cutting roads into short segments of equal length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.operators.ids import number_rows


def _point_at(distance: Column, edges: Column) -> Column:
    """The point that lies ``distance`` along a line, strictly inside it."""
    e = F.filter(edges, lambda e: e["until"] >= distance)[0]
    share = F.when(e["until"] > e["since"], (distance - e["since"]) / (e["until"] - e["since"])).otherwise(0.0)
    return F.struct(
        (e["a"]["x"] + share * (e["b"]["x"] - e["a"]["x"])).alias("x"),
        (e["a"]["y"] + share * (e["b"]["y"] - e["a"]["y"])).alias("y"),
    )


def split_roads(lines: DataFrame, max_length: float = 30.0) -> DataFrame:
    """Cut every part of every line into the fewest equal pieces that are no
    longer than ``max_length``.

    ``lines`` has id, the parsed geometry ``g`` and any other columns, which each
    piece keeps.  Pieces follow the line and keep its bends in ``geom`` (WKT); one
    ends exactly where the next starts.  A part of length 0 stays one piece.
    Geometries that are no lines give no rows."""
    kept = [F.col(c) for c in lines.columns if c not in ("id", "g", "geom", "part", "piece", "length", "x0", "y0", "x1", "y1", "road_id")]
    paths = lines.filter(F.col("g.kind") == "line").select(
        F.col("id").alias("road_id"), *kept, F.posexplode("g.parts").alias("__part", "__paths")
    )
    path = F.col("__paths")[0]
    start = F.struct(F.lit(0.0).alias("at"), F.array().cast("array<struct<a:struct<x:double,y:double>,b:struct<x:double,y:double>,since:double,until:double>>").alias("edges"))

    def follow(state: Column, ends: Column) -> Column:
        until = state["at"] + F.hypot(ends["b"]["x"] - ends["a"]["x"], ends["b"]["y"] - ends["a"]["y"])
        edge = F.struct(ends["a"].alias("a"), ends["b"].alias("b"), state["at"].alias("since"), until.alias("until"))
        return F.struct(until.alias("at"), F.concat(state["edges"], F.array(edge)).alias("edges"))

    ends = F.zip_with(F.slice(path, 1, F.size(path) - 1), F.slice(path, 2, F.size(path) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    measured = paths.withColumn("__line", F.aggregate(ends, start, follow)).withColumn(
        "__n", F.greatest(F.lit(1), F.ceil(F.col("__line.at") / max_length)).cast("int")
    )
    pieces = measured.withColumn("__i", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
    total, n, i, edges = F.col("__line.at"), F.col("__n"), F.col("__i"), F.col("__line.edges")

    def cut(k: Column) -> Column:
        return F.when(k == 0, path[0]).when(k == n, F.element_at(path, -1)).otherwise(_point_at(total * k / n, edges))

    bends = F.transform(
        F.filter(edges, lambda e: (e["until"] > total * i / n) & (e["until"] < total * (i + 1) / n)), lambda e: e["b"]
    )
    pieces = pieces.withColumns({"__a": cut(i), "__b": cut(i + 1), "__bends": bends})
    course = F.transform(F.concat(F.array("__a"), "__bends", F.array("__b")), lambda p: F.concat_ws(" ", p["x"], p["y"]))
    segments = pieces.select(
        "road_id",
        (F.col("__part") + 1).alias("part"),
        (i + 1).alias("piece"),
        (total / n).alias("length"),
        F.col("__a.x").alias("x0"),
        F.col("__a.y").alias("y0"),
        F.col("__b.x").alias("x1"),
        F.col("__b.y").alias("y1"),
        F.concat(F.lit("LINESTRING ("), F.array_join(course, ", "), F.lit(")")).alias("geom"),
        *kept,
    )
    return number_rows(segments, out="id")
