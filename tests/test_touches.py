"""Sight lines touching buildings against JTS, pair by pair."""

from __future__ import annotations

import os

from rubblemap.plans import blockage

from .oracle import Jts


def test_line_building_touches_match_jts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    j = Jts(spark)
    lines = blockage.sight_lines_job(spark, folder).collect()
    buildings = [(b["id"], j.read(b["geom"])) for b in spark.read.parquet(f"{folder}/buildings.parquet").collect()]
    buildings = [(i, g) for i, g in buildings if g is not None]
    jts = j.jts.geom
    want = set()
    for ln in lines:
        a = jts.Coordinate(float(ln["x0"]), float(ln["y0"]))
        b = jts.Coordinate(float(ln["x1"]), float(ln["y1"]))
        arr = spark.sparkContext._gateway.new_array(jts.Coordinate, 2)
        arr[0], arr[1] = a, b
        seg = j.factory.createLineString(arr) if (a.x, a.y) != (b.x, b.y) else j.point(a.x, a.y)
        env = seg.getEnvelopeInternal()
        for bid, g in buildings:
            e = g.getEnvelopeInternal()
            if e.getMinX() > env.getMaxX() or e.getMaxX() < env.getMinX() or e.getMinY() > env.getMaxY() or e.getMaxY() < env.getMinY():
                continue
            if seg.intersects(g):
                want.add((ln["building_id"], ln["road_id"], bid))
    got = [(r["building_id"], r["road_id"], r["touched_id"]) for r in blockage.line_building_touches_job(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
