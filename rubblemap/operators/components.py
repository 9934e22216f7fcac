"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubblemap.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long), where the
    component is the smallest node that links lead to.

    Each round hangs the larger neighbours of a node, then the smaller ones, on
    the smallest node known to it, until only stars are left.  Rows per round
    stay within the number of links and the rounds grow with its logarithm.
    Rows with a NULL end are left out; a link of a node to itself names it."""
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    alone = links.filter("a = b").select(F.col("a").alias("node"))
    pairs = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        low = pairs.groupBy("u").agg(F.min("v").alias("m"))
        # A node that is no u has only larger neighbours and is itself the smallest.
        up = pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))
        larger = up.join(low, "u", "left").select(F.col("v").alias("u"), F.coalesce("m", "u").alias("v"))
        larger = stored(larger.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    single = alone.select("node", F.col("node").alias("component"))
    return stars.unionByName(centres).unionByName(single).groupBy("node").agg(F.min("component").alias("component"))
