"""Shared areas and duplicate buildings against JTS."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rubblemap.functions.overlap import crosses_itself, overlap_area, ring_overlap_area, winding
from rubblemap.operators.roads import prepare_buildings
from rubblemap.plans import conflate
from rubblemap.sources.tables import TableStore

from .oracle import Jts

U = "POLYGON ((0 0, 9 0, 9 9, 6 9, 6 3, 3 3, 3 9, 0 9, 0 0))"
HOLE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 2 8, 8 8, 8 2, 2 2))"
TWO = "MULTIPOLYGON (((0 0, 4 1, 3 5, 0 0)), ((5 5, 9 5, 9 8.5, 5 5)))"
SHAPES = [U, HOLE, TWO, "POLYGON ((1 1, 8 2, 7 9, 1 1))", "POLYGON ((3 3, 6 3, 6 9, 3 9, 3 3))", "POLYGON ((20 20, 21 20, 21 21, 20 20))"]


def table(spark, shapes, x=0.0):
    return prepare_buildings(spark.createDataFrame([(i, x, s) for i, s in enumerate(shapes)], "id long, height double, geom string"))


def test_shared_area_equals_jts(spark):
    j = Jts(spark)
    b = table(spark, SHAPES)
    pairs = b.select(F.col("b_id").alias("i"), F.col("b_segs").alias("s")).crossJoin(b.select("b_id", "b_segs"))
    for r in pairs.select("i", "b_id", overlap_area(F.col("s"), F.col("b_segs")).alias("area")).collect():
        want = j.read(SHAPES[r["i"]]).intersection(j.read(SHAPES[r["b_id"]])).getArea()
        assert r["area"] == pytest.approx(want, abs=1e-9)


def test_single_rings_share_what_jts_says(spark):
    j = Jts(spark)
    shapes = [U, SHAPES[3], SHAPES[4], SHAPES[5], "POLYGON ((2 -1, 1 4, 5 12, 7 2, 2 -1))", "POLYGON ((0 0, 0 9, 9 9, 9 0, 0 0))"]
    b = table(spark, [*shapes, HOLE, TWO]).select("b_id", "b_segs", winding(F.col("b_segs")).alias("turns"))
    assert [r["turns"] for r in b.orderBy("b_id").collect()] == [1, 1, 1, 1, -1, -1, None, None]
    rings = b.filter("turns IS NOT NULL")
    pairs = rings.select(F.col("b_id").alias("i"), F.col("b_segs").alias("s"), F.col("turns").alias("t")).crossJoin(rings)
    shared = F.col("t") * F.col("turns") * ring_overlap_area(F.col("s"), F.col("b_segs"))
    for r in pairs.select("i", "b_id", shared.alias("area")).collect():
        want = j.read(shapes[r["i"]]).intersection(j.read(shapes[r["b_id"]])).getArea()
        assert r["area"] == pytest.approx(want, abs=1e-9)


def test_rings_that_cross_themselves(spark):
    shapes = [U, HOLE, TWO, "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))", "POLYGON ((0 0, 9 0, 9 9, 5 -2, 0 9, 0 0))"]
    got = [r[0] for r in table(spark, shapes).orderBy("b_id").select(crosses_itself(F.col("b_segs"))).collect()]
    assert got == [False, False, False, True, True]


def square(x, y=0.0, size=10.0):
    return f"POLYGON (({x} {y}, {x + size} {y}, {x + size} {y + size}, {x} {y + size}, {x} {y}))"


def groups(spark, rows, tmp_path):
    frame = spark.createDataFrame([(i, None, g) for i, g in rows], "id long, height double, geom string")
    store = TableStore(spark, str(tmp_path))
    found = {r["id"]: r["keep_id"] for r in conflate.merge_duplicate_buildings(frame, store).collect()}
    assert {r["id"] for r in store.read("buildings_merged").collect()} == {i for i, k in found.items() if i == k}
    return found


def test_chains_of_duplicates_keep_the_lowest_id(spark, tmp_path):
    bow = "POLYGON ((500 0, 504 4, 504 0, 500 4, 500 0))"
    turned = "POLYGON ((110 10, 110 0, 100 0, 100 10, 110 10))"
    rows = [(7, square(0)), (3, square(3)), (9, square(6)), (4, square(9)), (20, turned), (21, square(100)), (22, square(100))]
    rows += [(30, bow), (31, bow), (40, None), (41, "POLYGON EMPTY"), (42, "no shape"), (50, square(300)), (51, square(300, size=14.2))]
    rows += [(60, square(800, size=2)), (61, "POLYGON ((800 0, 804 0, 804 2, 800 2, 800 0))")]
    # Squares less than a third of a side apart are duplicates, step by step.
    want = {i: i for i, _ in rows} | {7: 3, 9: 3, 4: 3, 21: 20, 22: 20, 61: 60}
    found = groups(spark, rows, tmp_path)
    assert found == want


def test_groups_equal_those_of_jts(spark, odd_dir, tmp_path):
    j = Jts(spark)
    rows = [(r["id"], r["geom"]) for r in spark.read.parquet(f"{odd_dir}/buildings.parquet").collect()]
    shapes = [(i, g) for i, text in sorted(rows) if (g := j.read(text)) is not None and g.isValid() and g.getArea() > 0]
    boxes = [(e.getMinX(), e.getMinY(), e.getMaxX(), e.getMaxY()) for e in (g.getEnvelopeInternal() for _, g in shapes)]
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for m, (i, a) in enumerate(shapes):
        for n in range(m):
            p, q = boxes[m], boxes[n]
            if p[0] < q[2] and q[0] < p[2] and p[1] < q[3] and q[1] < p[3]:
                shared = a.intersection(shapes[n][1]).getArea()
                if 3 * shared >= a.getArea() + shapes[n][1].getArea():
                    low, high = sorted((top(i), top(shapes[n][0])))
                    root[high] = low
    found = groups(spark, rows, tmp_path)
    assert found == {i: top(i) for i in root}
    assert any(i != k for i, k in found.items())
