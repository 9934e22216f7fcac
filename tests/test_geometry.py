"""Geometry expressions on shapes with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rubblemap.functions import geometry as G
from rubblemap.functions import projection as P
from rubblemap.operators.spatial_join import box_pairs
from rubblemap.sources.layers import parse_layer, prepare


def _prepared(spark, rows, prefix="a_", srid=3857):
    df = spark.createDataFrame(rows, "id long, geom string")
    return prepare(parse_layer(df, srid, problem="why"), "g", prefix, measures=True)


def test_area_and_centroid(spark):
    rows = [
        (1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))"),
        (2, "POLYGON ((0 0, 9 0, 9 9, 8 9, 8 1, 1 1, 1 9, 0 9, 0 0))"),
        (3, "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 0, 12 0, 12 2, 10 2, 10 0)))"),
        (4, "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0))"),
    ]
    got = {r["id"]: r for r in _prepared(spark, rows).collect()}
    assert got[1]["a_area"] == pytest.approx(96)
    assert (got[1]["a_cx"], got[1]["a_cy"]) == pytest.approx((61 / 12, 61 / 12))
    assert got[2]["a_area"] == pytest.approx(25)
    assert (got[2]["a_cx"], got[2]["a_cy"]) == pytest.approx((4.5, 3.38))
    assert got[3]["a_area"] == pytest.approx(8)
    assert (got[3]["a_cx"], got[3]["a_cy"]) == pytest.approx((6, 1))
    # clockwise ring: same area
    assert got[4]["a_area"] == pytest.approx(100)


def test_wkt_problems(spark):
    rows = [
        (1, None),
        (2, "POLYGON EMPTY"),
        (3, "POLYGON ((0 0, 1 0, 1 1, 0 0"),
        (4, "POLYGON ((0 0, 1 0, 1 1, 0 1))"),
        (5, "polygon((0 0,1 0,1 1,0 0))"),
        (6, "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))"),
        (7, "LINESTRING (0 0)"),
        (8, "  MULTILINESTRING ((0 0, 1 1), (1 1, 2 2)) "),
    ]
    got = {r["id"]: r["why"] for r in _prepared(spark, rows).collect()}
    assert got == {1: "null", 2: "empty", 3: "unparseable", 4: "unparseable", 5: None, 6: None, 7: "unparseable", 8: None}


def test_distance_closest_point_and_contact(spark):
    a = _prepared(spark, [(1, "LINESTRING (0 0, 10 10)")], "a_")
    b = _prepared(spark, [(2, "POINT (10 0)"), (3, "POINT (5 5)"), (4, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))")], "b_")
    pairs = a.select(*[c for c in a.columns if c.startswith("a_")]).crossJoin(b.select("id", *[c for c in b.columns if c.startswith("b_")]))
    out = pairs.select(
        "id",
        G.distance(G.shape_of("a_"), G.shape_of("b_")).alias("d"),
        G.intersects(G.shape_of("a_"), G.shape_of("b_")).alias("meets"),
        G.closest_point(F.col("a_segs"), F.col("b_cx"), F.col("b_cy")).alias("cp"),
    ).collect()
    got = {r["id"]: r for r in out}
    assert got[2]["d"] == pytest.approx(math.sqrt(50))
    assert (got[2]["cp"]["x"], got[2]["cp"]["y"]) == pytest.approx((5, 5))
    assert got[3]["d"] == 0 and got[3]["meets"]
    assert got[4]["meets"]


def test_point_in_hole_is_outside(spark):
    poly = _prepared(spark, [(1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))")], "a_")
    pt = _prepared(spark, [(2, "POINT (3 3)"), (3, "POINT (1 1)"), (4, "POINT (2 3)")], "b_")
    pairs = poly.select(*[c for c in poly.columns if c.startswith("a_")]).crossJoin(pt.select("id", *[c for c in pt.columns if c.startswith("b_")]))
    got = {r["id"]: (r["m"], r["d"]) for r in pairs.select("id", G.intersects(G.shape_of("a_"), G.shape_of("b_")).alias("m"), G.distance(G.shape_of("a_"), G.shape_of("b_")).alias("d")).collect()}
    assert got[2] == (False, pytest.approx(1.0))
    assert got[3][0] and got[4][0]


def test_projection_known_point_and_round_trip(spark):
    df = spark.createDataFrame([(29.0, 41.0), (-70.5, -33.25), (0.0, 0.0)], "lon double, lat double")
    out = df.select(P.lon_to_x(F.col("lon")).alias("x"), P.lat_to_y(F.col("lat")).alias("y"), "lon", "lat")
    back = out.select("x", "y", "lon", "lat", P.x_to_lon(F.col("x")).alias("lon2"), P.y_to_lat(F.col("y")).alias("lat2")).collect()
    assert (back[0]["x"], back[0]["y"]) == pytest.approx((3228265.233, 5012341.664), abs=1e-3)
    for r in back:
        assert (r["lon2"], r["lat2"]) == pytest.approx((r["lon"], r["lat"]), abs=1e-9)


@pytest.mark.parametrize("cell", [0.7, 3.0, 50.0])
def test_box_pairs_equal_brute_force(spark, cell):
    # Boxes of very different sizes, negative coordinates and shared edges.
    import random

    rnd = random.Random(7)
    left, right = [], []
    for i in range(60):
        x, y = rnd.uniform(-40, 40), rnd.uniform(-40, 40)
        w = rnd.choice([0.0, 0.5, 3.0, 30.0, 200.0])
        left.append((i, x, y, x + w, y + rnd.uniform(0, w)))
    for j in range(60):
        x, y = rnd.uniform(-40, 40), rnd.uniform(-40, 40)
        w = rnd.choice([0.0, 1.0, 10.0])
        right.append((j, x, y, x + w, y + w))
    right.append((999, left[0][3], left[0][4], left[0][3] + 1, left[0][4] + 1))
    ldf = spark.createDataFrame(left, "lid long, lx0 double, ly0 double, lx1 double, ly1 double")
    rdf = spark.createDataFrame(right, "rid long, rx0 double, ry0 double, rx1 double, ry1 double")
    got = box_pairs(ldf, rdf, left_box=("lx0", "ly0", "lx1", "ly1"), right_box=("rx0", "ry0", "rx1", "ry1"), cell_size=cell, cells_per_side=2)
    got_pairs = [(r["lid"], r["rid"]) for r in got.collect()]
    want = {
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    }
    assert len(got_pairs) == len(set(got_pairs))
    assert set(got_pairs) == want
