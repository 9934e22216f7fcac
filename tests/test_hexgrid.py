"""The planar hexagon grid: every point lands in the cell with the nearest
centre, and counts add up."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rubblemap.operators import hexgrid as H


def _center(q, r, edge):
    return edge * (math.sqrt(3) * q + math.sqrt(3) / 2 * r), edge * 1.5 * r


def test_points_fall_in_nearest_cell(spark):
    rnd = random.Random(3)
    edge = 101.0
    pts = [(float(i), rnd.uniform(3.52e6, 3.53e6), rnd.uniform(5.01e6, 5.02e6)) for i in range(400)]
    pts += [(1000.0, 0.0, 0.0), (1001.0, -250.0, -75.5)]
    df = spark.createDataFrame(pts, "id double, x double, y double")
    got = df.select("id", "x", "y", H.hex_cell(F.col("x"), F.col("y"), edge).alias("c")).collect()
    for r in got:
        q, rr = r["c"]["q"], r["c"]["r"]
        cx, cy = _center(q, rr, edge)
        d = math.hypot(r["x"] - cx, r["y"] - cy)
        for dq, dr in [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]:
            nx, ny = _center(q + dq, rr + dr, edge)
            assert d <= math.hypot(r["x"] - nx, r["y"] - ny) + 1e-6


def test_summary_counts_add_up(spark):
    rows = [(1, 2, 3520000.0 + 7 * i, 5010000.0 + 3 * i, 10.0, 2.0 + i % 5) for i in range(300)]
    pts = spark.createDataFrame(rows, "building_id long, road_id long, x double, y double, height double, distance_to_road double")
    cells = H.hex_grid_outlines(H.hex_grid_summary(pts)).collect()
    assert sum(c["point_count"] for c in cells) == len(rows)
    want = sum(10.0 / max(3.0, d) for *_, d in rows)
    assert abs(sum(c["sum_height_width"] for c in cells) - want) < 1e-6
    assert all(c["geom"].startswith("POLYGON ((") and c["n_vertices"] == 6 for c in cells)
