"""Shortest ways along the street network from many places at once.

The network is cut into blocks of nearby streets with a bounded number of streets
each.  A task finds the shortest ways inside one block.  Corners that belong to
several blocks carry what was found to the next ones, and only blocks that learn
of a shorter way are looked at again, so the rounds grow with the blocks a way
crosses, not with its corners.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubblemap.sources.tables import stored

BLOCK_STREETS = 20_000
FINEST = 1024.0  # metres; a block is one such cell or a square of cells
LEVELS = 9

WAYS = "net int, level int, bx0 long, by0 long, x double, y double, distance double"
BLOCK = ["net", "level", "bx0", "by0"]
CORNER = ["net", "x", "y"]


def street_ends(streets: DataFrame) -> DataFrame:
    """(id, ax, ay, bx, by, length) for every part of the lines ``g`` of ``streets``
    (id, g): its first and last corner and its planar length."""
    path = F.col("part")[0]
    ends = F.zip_with(F.slice(path, 1, F.size(path) - 1), F.slice(path, 2, F.size(path) - 1), lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))
    last = F.element_at(path, -1)
    parts = streets.filter(F.col("g.kind") == "line").select("id", F.explode("g.parts").alias("part"))
    # Adding 0.0 makes -0.0 and 0.0 one corner.
    corners = {"ax": path[0]["x"], "ay": path[0]["y"], "bx": last["x"], "by": last["y"]}
    return parts.select(
        "id", *((v + F.lit(0.0)).alias(k) for k, v in corners.items()), F.aggregate(ends, F.lit(0.0), lambda s, d: s + d).alias("length")
    )


def in_blocks(edges: DataFrame, most: int = BLOCK_STREETS) -> DataFrame:
    """``edges`` with the columns level, bx0 and by0 of their block: the largest
    square around their first corner that holds at most ``most`` of them."""
    placed = edges.withColumns({"cx": F.floor(F.col("ax") / FINEST), "cy": F.floor(F.col("ay") / FINEST)})
    counts = placed.groupBy("cx", "cy").agg(F.count("*").alias("n"))
    levels = counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    wide = F.pow(F.lit(2.0), F.col("level"))
    around = Window.partitionBy("level", F.floor(F.col("cx") / wide), F.floor(F.col("cy") / wide))
    fitting = F.when(F.sum("n").over(around) <= most, F.col("level")).otherwise(0)
    chosen = levels.withColumn("fits", fitting).groupBy("cx", "cy").agg(F.max("fits").alias("level"))
    return placed.join(chosen, ["cx", "cy"]).withColumns(
        {"bx0": F.floor(F.col("cx") / wide), "by0": F.floor(F.col("cy") / wide)}
    ).drop("cx", "cy")


def _ways_in_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Shortest ways inside one block from corners whose distance is known."""
    names = [f.split()[0] for f in WAYS.split(", ")]
    if not len(edges) or not len(seeds):
        return pa.table({n: pa.array([], t) for n, t in zip(names, [pa.int32(), pa.int32(), pa.int64(), pa.int64()] + 3 * [pa.float64()])})
    a = edges["ax"].to_numpy() + 1j * edges["ay"].to_numpy()
    b = edges["bx"].to_numpy() + 1j * edges["by"].to_numpy()
    corners, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends = ends.reshape(2, -1)
    near: list[list[tuple[int, float]]] = [[] for _ in corners]
    for i, j, length in zip(*ends.tolist(), edges["length"].to_pylist()):
        near[i].append((j, length))
        near[j].append((i, length))
    least = np.full(len(corners), np.inf)
    start = np.searchsorted(corners, seeds["x"].to_numpy() + 1j * seeds["y"].to_numpy())
    np.minimum.at(least, start, seeds["distance"].to_numpy())
    distance = least.tolist()
    queue = [(distance[i], i) for i in set(start.tolist())]
    heapq.heapify(queue)
    while queue:
        d, i = heapq.heappop(queue)
        if d > distance[i]:
            continue
        for j, length in near[i]:
            if d + length < distance[j]:
                distance[j] = d + length
                heapq.heappush(queue, (distance[j], j))
    found = np.array(distance)
    reached = np.isfinite(found)
    block = [pa.array([edges[n][0].as_py()] * int(reached.sum()), edges.schema.field(n).type) for n in names[:4]]
    return pa.table([*block, corners[reached].real, corners[reached].imag, found[reached]], names)


def shortest_ways(edges: DataFrame, sources: DataFrame, most: int = BLOCK_STREETS) -> DataFrame:
    """(net, x, y, distance) for every corner that can be reached from ``sources``
    (net, x, y), along ``edges`` (net, ax, ay, bx, by, length) in both directions.

    ``net`` (int) tells networks apart that are searched together.  Sources that are no
    corner of their network are left out; unreachable corners have no row."""
    edges = stored(in_blocks(edges, most).select(*BLOCK, "ax", "ay", "bx", "by", "length"))
    ends = edges.select(*BLOCK, F.explode(F.array(F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")), F.struct(F.col("bx").alias("x"), F.col("by").alias("y")))).alias("c"))
    corners = stored(ends.select(*BLOCK, "c.*").distinct())
    crossings = corners.groupBy(*CORNER).agg(F.count("*").alias("blocks")).filter("blocks > 1").drop("blocks")
    shared = stored(corners.join(crossings, CORNER))
    seeds = stored(corners.join(sources.select(*CORNER).distinct(), CORNER).withColumn("distance", F.lit(0.0)))
    known = seeds.select(*CORNER, "distance").limit(0)
    while not seeds.isEmpty():
        active = edges.join(seeds.select(*BLOCK).distinct(), BLOCK, "left_semi")
        found = active.groupBy(*BLOCK).cogroup(seeds.groupBy(*BLOCK)).applyInArrow(_ways_in_block, WAYS)
        least = found.groupBy(*CORNER).agg(F.min(F.struct("distance", "level", "bx0", "by0")).alias("way"))
        before = known.withColumnRenamed("distance", "before")
        better = stored(least.join(before, CORNER, "left").filter("before IS NULL OR way.distance < before").select(*CORNER, "way"))
        news = better.select(*CORNER, "way.distance")
        known = stored(known.join(news, CORNER, "left_anti").unionByName(news))
        # Blocks other than the one where the shorter way was found have yet to hear of it.
        told = shared.join(better, CORNER).filter("level <> way.level OR bx0 <> way.bx0 OR by0 <> way.by0")
        seeds = stored(told.select(*BLOCK, "x", "y", "way.distance"))
    return known
