"""Nearest streets and shortest ways against brute force, JTS and plain Dijkstra."""

from __future__ import annotations

import heapq
import math
import random

import numpy as np
import pytest

from rubblemap.operators.nearest import nearest_edges
from rubblemap.operators.network import in_blocks, shortest_ways
from rubblemap.operators.roads import prepare_buildings
from rubblemap.operators.zones import prepare_zones

from .oracle import  to_mercator


def edge_distance(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    square = dx * dx + dy * dy
    t = min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / square)) if square else 0.0
    return math.hypot(px - ax - t * dx, py - ay - t * dy)


def plain_ways(edges, sources):
    near = {}
    for ax, ay, bx, by, length in edges:
        near.setdefault((ax, ay), []).append(((bx, by), length))
        near.setdefault((bx, by), []).append(((ax, ay), length))
    found = {s: 0.0 for s in sources if s in near}
    queue = [(0.0, s) for s in found]
    while queue:
        d, at = heapq.heappop(queue)
        for to, length in near[at] if d == found[at] else ():
            if d + length < found.get(to, math.inf):
                found[to] = d + length
                heapq.heappush(queue, (d + length, to))
    return found


def test_nearest_edges_at_any_distance(spark):
    rng = random.Random(4)
    edges = [(x := rng.uniform(0, 9000), y := rng.uniform(0, 9000), x + rng.uniform(-90, 90), y + rng.uniform(-90, 90)) for _ in range(300)]
    edges += [(2e6, -3e6, 2e6, -3e6), (-5000.0, 0.0, -5000.0, 60000.0), (40.0, 40.0, 40.0, 40.0)]
    points = [(rng.uniform(-500, 9500), rng.uniform(-500, 9500)) for _ in range(200)]
    points += [(rng.uniform(-2e7, 2e7), rng.uniform(-2e7, 2e7)) for _ in range(60)] + [(40.0, 40.0), points[0]]
    frame = spark.createDataFrame([(*e, i) for i, e in enumerate([*edges, edges[3]])], "ax double, ay double, bx double, by double, tag int")
    asked = spark.createDataFrame([*points, (None, 1.0)], "x double, y double")
    got = {(r["x"], r["y"]): (r["distance"], r["tag"]) for r in nearest_edges(asked, frame).collect()}
    assert got.keys() == set(points)
    for p in points:
        distance, tag = min((edge_distance(*p, *e), i) for i, e in enumerate(edges))
        assert got[p] == (pytest.approx(distance, rel=1e-12, abs=1e-9), tag)
    assert nearest_edges(asked, frame.limit(0)).count() == 0


@pytest.mark.parametrize("most", [6, 20_000])
def test_shortest_ways_cross_blocks(spark, most):
    rng = random.Random(9)
    side = 700.0
    edges = []
    for i in range(14):
        for j in range(14):
            for di, dj in ((1, 0), (0, 1)):
                if rng.random() < 0.75:
                    edges.append((i * side, j * side, (i + di) * side, (j + dj) * side, rng.choice([700.0, 900.0, 2500.5])))
    edges += [edges[0], (50_000.0, 0.0, 50_000.0, 0.0, 0.0)]
    sources = [(0.0, 0.0), (9 * side, 8 * side), (1.0, 1.0)]
    frame = spark.createDataFrame([(0, *e) for e in edges], "net int, ax double, ay double, bx double, by double, length double")
    if most == 6:
        assert in_blocks(frame, most).select("level", "bx0", "by0").distinct().count() > 20
    asked = spark.createDataFrame([(0, *s) for s in sources], "net int, x double, y double")
    got = {(r["x"], r["y"]): r["distance"] for r in shortest_ways(frame, asked, most).collect()}
    assert got == plain_ways(edges, sources)
