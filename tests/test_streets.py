"""Cutting roads, filling in heights and finding gaps in the map."""

from __future__ import annotations

import math
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubblemap.operators.heights import estimate_heights
from rubblemap.operators.segments import split_roads
from rubblemap.plans import ingest, streets
from rubblemap.sources.layers import parse_layer

from .oracle import Jts, to_mercator


def test_pieces_follow_the_road(spark):
    roads = [(1, "LINESTRING (0 0, 30 0, 30 40)", "A"), (2, "MULTILINESTRING ((5 5, 5 5), (0 0, 0 30))", None), (3, None, "C"), (4, "POINT (1 1)", "D")]
    df = parse_layer(spark.createDataFrame(roads, "id long, geom string, name string"), 3857)
    rows = split_roads(df, 30).orderBy("road_id", "part", "piece").collect()
    assert [(r["road_id"], r["part"], r["piece"], r["name"]) for r in rows] == [(1, 1, 1, "A"), (1, 1, 2, "A"), (1, 1, 3, "A"), (2, 1, 1, None), (2, 2, 1, None)]
    assert [round(r["length"], 9) for r in rows] == [round(70 / 3, 9)] * 3 + [0, 30]
    assert rows[1]["geom"].split(", ")[1] == "30.0 0.0"
    assert (rows[0]["x1"], rows[1]["x1"], rows[1]["y1"]) == pytest.approx((70 / 3, 30, 140 / 3 - 30))
    assert len({r["id"] for r in rows}) == len(rows)


def test_pieces_of_stored_roads(spark, odd_dir):
    j = Jts(spark)
    pieces = {}
    for r in streets.split_roads_job(spark, odd_dir).collect():
        pieces.setdefault((r["road_id"], r["part"]), []).append(r)
    roads = {r["id"]: j.read(r["geom"]) for r in spark.read.parquet(f"{odd_dir}/roads.parquet").collect()}
    parts = {(i, n + 1): g.getGeometryN(n) for i, g in roads.items() if g is not None for n in range(g.getNumGeometries())}
    assert set(pieces) == set(parts)
    for key, line in parts.items():
        found = sorted(pieces[key], key=lambda r: r["piece"])
        assert len(found) == max(1, math.ceil(line.getLength() / 30))
        assert sum(r["length"] for r in found) == pytest.approx(line.getLength())
        first, last = line.getStartPoint(), line.getEndPoint()
        ends = [(first.getX(), first.getY()), *((r["x1"], r["y1"]) for r in found)]
        assert [(r["x0"], r["y0"]) for r in found] == ends[:-1] and ends[-1] == (last.getX(), last.getY())


def test_estimates_beat_the_overall_median(spark, small_dir):
    from rubblemap.operators.roads import prepare_buildings

    places = prepare_buildings(spark.read.parquet(f"{small_dir}/../sf0.01/buildings.parquet")).select(
        F.col("b_id").alias("id"), F.col("b_height").alias("height"), F.col("b_cx").alias("x"), F.col("b_cy").alias("y")
    )
    rows = [tuple(r) for r in places.collect()]
    known = [i for i, r in enumerate(rows) if r[1] is not None and 0 < r[1] <= 1000 and r[2] is not None]
    assert len(known) >= 500
    blanked = set(np.random.default_rng(5).choice(known, len(known) // 5, replace=False).tolist())
    hidden = [(r[0], None if i in blanked else r[1], *r[2:]) for i, r in enumerate(rows)]
    got = {r["id"]: r for r in estimate_heights(spark.createDataFrame(hidden, places.schema)).collect()}
    middle = median(rows[i][1] for i in known if i not in blanked)
    assert len(got) == len(rows) and all(r["height"] > 0 for r in got.values())
    ours = fmean(abs(got[rows[i][0]]["height"] - rows[i][1]) for i in blanked)
    assert ours <= 0.9 * fmean(abs(middle - rows[i][1]) for i in blanked)
    assert estimate_heights(places.limit(0)).count() == 0


def test_gaps_in_the_map(spark, odd_dir):
    j = Jts(spark)
    loaded = {r["geom"]: r["osm"] for r in ingest.ingest_footprints_job(spark, odd_dir).collect()}
    centres = [(j.read(g), osm) for g, osm in loaded.items()]
    centres = [(g.getCentroid(), osm) for g, osm in centres if g is not None and g.getArea() > 0]
    want = {}
    for z in spark.read.parquet(f"{odd_dir}/admin_areas.parquet").filter("admin_level = 10").collect():
        g = j.read(to_mercator(z["geom"]))
        hits = [osm for c, osm in centres if g is not None and g.intersects(c)]
        want[z["fid"]] = (len(hits), hits.count(False))
    got = {r["fid"]: (r["detected"], r["unmapped"]) for r in ingest.zone_mapping_gaps_job(spark, odd_dir).collect()}
    assert got == want and any(n for n, _ in want.values())
