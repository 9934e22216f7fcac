"""A five-building, five-road scene with hand-computed answers."""

from __future__ import annotations

import pytest

from rubblemap.operators import roads as R
from rubblemap.plans.blockage import road_blockage
from rubblemap.sources.tables import TableStore

ROADS = [
    (1, "highway", "residential", 0, 0, "A", "LINESTRING (0 0, 100 0)"),
    (2, "highway", "primary", 0, 0, "B", "LINESTRING (0 0, 0 100)"),
    (3, "highway", "footway", 0, 0, "C", "LINESTRING (0 30, 100 30)"),
    (4, "highway", "primary", 0, 0, "Sahil Tüneli", "LINESTRING (0 -2, 100 -2)"),
    (5, "highway", "residential", 0, 0, None, "LINESTRING (55 0, 55 100)"),
]


def _rect(x0, y0, x1, y1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


BUILDINGS = [
    (11, 12.0, _rect(10, 2, 20, 12)),
    (12, 18.0, _rect(10, 14, 20, 24)),
    (13, 5.0, _rect(60, 5, 70, 15)),
    (14, None, _rect(80, 2, 90, 12)),
    (15, 3.0, _rect(30, 6, 40, 16)),
]


@pytest.fixture()
def scene(spark):
    roads = spark.createDataFrame(ROADS, "id long, class string, highway string, tunnel int, bridge int, name string, geom string")
    buildings = spark.createDataFrame(BUILDINGS, "id long, height double, geom string")
    return buildings, roads


def _run(spark, scene, preset, tag):
    store = TableStore(spark, spark.conf.get("rubblemap.table_root") + f"/golden_{tag}")
    return road_blockage(*scene, store, preset=preset)


def test_default_preset(spark, scene):
    b = _run(spark, scene, "default", "default")
    pts = {(r["building_id"], r["road_id"]): r for r in b.road_points.collect()}
    assert set(pts) == {(11, 1), (11, 2), (12, 3), (12, 2), (13, 1)}
    assert (pts[(11, 1)]["x"], pts[(11, 1)]["y"], pts[(11, 1)]["distance_to_road"]) == (15, 0, 2)
    assert (pts[(11, 2)]["x"], pts[(11, 2)]["y"], pts[(11, 2)]["distance_to_road"]) == (0, 7, 10)
    assert (pts[(12, 3)]["x"], pts[(12, 3)]["y"], pts[(12, 3)]["distance_to_road"]) == (15, 30, 6)
    assert pts[(13, 1)]["distance_to_road"] == 5
    stats = {r["id"]: (r["avg_height"], r["avg_distance"]) for r in b.segment_stats.collect()}
    assert stats[1] == pytest.approx((8.5, 3.5))
    assert stats[2] == pytest.approx((15, 10))
    assert stats[3] == pytest.approx((18, 6))
    assert stats[4] == (None, None) and stats[5] == (None, None)
    assert b.blocked_lines.count() == 0
    ratios = {(r["building_id"], r["road_id"]): r["ratio"] for r in R.point_ratio(b.points_kept).collect()}
    assert ratios == pytest.approx({(11, 1): 4, (11, 2): 1.2, (12, 3): 3, (12, 2): 1.8, (13, 1): 1})


def test_intended_preset_prunes_by_coordinates(spark, scene):
    b = _run(spark, scene, "intended", "intended")
    pts = {(r["building_id"], r["road_id"]) for r in b.road_points.collect()}
    assert pts == {(11, 1), (11, 2), (12, 2), (12, 1), (13, 1)}
    blocked = {(r["building_id"], r["road_id"]) for r in b.blocked_lines.collect()}
    assert blocked == {(12, 1)}
    kept = {(r["building_id"], r["road_id"]) for r in b.points_kept.collect()}
    # B1's point shares (15, 0) with the blocked line of B2, so it goes too.
    assert kept == {(11, 2), (12, 2), (13, 1)}
    assert b.lines_kept.count() == 4
    stats = {r["id"]: (r["avg_height"], r["avg_distance"]) for r in b.segment_stats.collect()}
    assert stats[1] == pytest.approx((35 / 3, 7))
