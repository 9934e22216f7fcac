"""Which blocked streets to clear first so that the network holds together.

Open streets join junctions to islands.  The blocked streets between islands that
have the fewest collapsed buildings and still connect everything form a minimum
spanning forest.  It is found in rounds: every island takes its cheapest street,
islands that are joined become one, and the rounds grow with the logarithm of
their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubblemap.operators.components import connected_components
from rubblemap.sources.tables import stored


def _junction_links(ends: DataFrame) -> DataFrame:
    """(id, blocked, a, b): junctions that a street joins.  Parts of a street that meet
    at a corner of its own are one way; each way links its first junction to the others."""
    parts = stored(ends.select("id", "blocked", "ax", "ay", "bx", "by", F.monotonically_increasing_id().alias("part")))
    corners = [F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("ax", "ay"), ("bx", "by"))]
    at = parts.select("id", "blocked", "part", F.explode(F.array(*corners)).alias("c")).distinct()
    shapes = at.groupBy("c").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("part").alias("first"), F.count("*").alias("n"))
    joints = shapes.filter("low = high AND n > 1").select("c", "first")
    ways = connected_components(at.join(joints, "c").select(F.col("first").alias("a"), F.col("part").alias("b")))
    numbered = stored(shapes.filter("low <> high").select("c", F.monotonically_increasing_id().alias("node")))
    touched = at.join(numbered, "c").join(ways.withColumnRenamed("node", "part"), "part", "left")
    touched = touched.select("id", "blocked", F.coalesce("component", "part").alias("way"), F.col("node").alias("b")).distinct()
    first = touched.groupBy("way").agg(F.min("b").alias("a"))
    return touched.join(first, "way").filter("a <> b").select("id", "blocked", "a", "b")


def _between(streets: DataFrame, islands: DataFrame) -> DataFrame:
    """``streets`` (id, buildings, a, b) with the island of each end, if they differ."""
    for end in ("a", "b"):
        named = islands.select(F.col("node").alias(end), "component")
        streets = streets.join(named, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return streets.filter("a <> b").select("id", "buildings", "a", "b")


def streets_to_clear(ends: DataFrame, costs: DataFrame) -> DataFrame:
    """(id) of the blocked streets to clear.

    ``ends`` has id, blocked, ax, ay, bx and by for each part of a street; streets meet
    at equal corners.  ``costs`` (id, buildings) ranks the blocked ones, fewest buildings
    first, then by lower id.  A street is cleared if it joins two junctions, corners
    where at least two different streets end, that open streets and better ranked
    blocked ones leave apart."""
    links = stored(_junction_links(ends))
    islands = connected_components(links.filter("NOT blocked"))
    apart = stored(_between(links.filter("blocked").join(costs, "id").select("id", "buildings", "a", "b"), islands))
    cleared = apart.select("id").limit(0)
    while not apart.isEmpty():
        sides = apart.unionByName(apart.select("id", "buildings", F.col("b").alias("a"), F.col("a").alias("b")))
        cheapest = sides.groupBy("a").agg(F.min(F.struct("buildings", "id", "b")).alias("s"))
        chosen = stored(cheapest.select("s.id", "a", "s.b"))
        cleared = cleared.unionByName(chosen.select("id"))
        apart = stored(_between(apart, connected_components(chosen)))
    return cleared.distinct()
