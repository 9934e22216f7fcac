"""Searching the nearest roads around tall buildings, and keeping stored stages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rubblemap.operators import roads as R
from rubblemap.operators.spatial_join import box_pairs
from rubblemap.sources.tables import TableStore, stored

BUILDINGS = "id long, height double, geom string"
ROADS = "id long, geom string"


def scene(spark, n=40):
    """A street grid of 2 n (n + 1) segments with a few very tall buildings."""
    roads = [(i * 100.0, j * 100.0, i * 100.0 + di, j * 100.0 + dj) for i in range(n) for j in range(n) for di, dj in ((100, 0), (0, 100))]
    rng = random.Random(2)
    buildings = [(rng.uniform(-50, n * 100), rng.uniform(-50, n * 100), rng.choice([None, 0.0, 8.0, 30.0, 90.0])) for _ in range(120)]
    buildings += [(2030.0, 2030.0, 9999.0), (-3000.0, 50.0, 9999.0), (-3000.0, 900.0, 2900.0), (-900.0, -700.0, 800.0), (1.0, 1.0, float("nan"))]
    shapes = [(i, h, f"POLYGON (({x} {y}, {x + 12} {y}, {x + 12} {y + 9}, {x} {y + 9}, {x} {y}))") for i, (x, y, h) in enumerate(buildings)]
    lines = [(i, f"LINESTRING ({a} {b}, {c} {d})") for i, (a, b, c, d) in enumerate(roads)]
    return stored(R.prepare_buildings(spark.createDataFrame(shapes, BUILDINGS))), stored(R.prepare_roads(spark.createDataFrame(lines, ROADS)))


def test_search_finds_what_ranking_all_candidates_does(spark):
    bld, rds = scene(spark)
    for k in (1, 3):
        columns = ["building_id", "rank", "road_id", "x", "y", "height", "distance_to_road", "centroid_distance"]
        want = R.nearest_roads(R.building_road_candidates(bld, rds), k).select(columns)
        got = R.search_nearest_roads(bld, rds, k).select(columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_tall_building_in_town_meets_few_roads(spark, monkeypatch):
    bld, rds = scene(spark)
    compared = []

    def counted(*args, **options):
        pairs = box_pairs(*args, **options)
        compared.append(pairs.filter(F.col("b_height") == 9999).groupBy("b_id").count().collect())
        return pairs

    monkeypatch.setattr(R, "box_pairs", counted)
    tall = bld.filter("b_height = 9999 AND b_cx > 0")
    assert R.search_nearest_roads(tall, rds).count() == 2
    assert rds.count() == 3200 and sum(r["count"] for rows in compared for r in rows) < 40


def test_crowded_cells_are_dealt_out(spark):
    left = spark.createDataFrame([(i, 0.0, 0.0, 5000.0, 5000.0) for i in range(60)], "i int, a double, b double, c double, d double")
    right = spark.createDataFrame([(j, j * 9.0, j * 9.0) for j in range(200)], "j int, x double, y double")
    boxes = {"left_box": ("a", "b", "c", "d"), "right_box": ("x", "y", "x", "y"), "cell_size": 128.0}
    pairs = box_pairs(left, right, most_pairs=500, **boxes)
    assert pairs.columns == box_pairs(left, right, **boxes).columns
    assert sorted((r["i"], r["j"]) for r in pairs.collect()) == [(i, j) for i in range(60) for j in range(200)]


def test_stages_are_kept_while_their_files_are_unchanged(spark, tmp_path):
    store, made = TableStore(spark, str(tmp_path / "tables")), []
    where = str(tmp_path / "input")

    def stage(df, times=2):
        def make():
            made.append(times)
            return df.select((F.col("id") * times).alias("id"))

        return sorted(r["id"] for r in store.once("stage", make, df, times=times).collect())

    spark.range(3).write.parquet(where)
    assert stage(spark.read.parquet(where)) == stage(spark.read.parquet(where)) == [0, 2, 4]
    assert made == [2]
    assert stage(spark.read.parquet(where), times=3) == [0, 3, 6]
    assert stage(spark.read.parquet(where).filter("id > 1")) == [4]
    assert stage(spark.read.parquet(where)) == [0, 2, 4] and len(made) == 3
    spark.range(5, 6).write.mode("append").parquet(where)
    assert stage(spark.read.parquet(where)) == [0, 2, 4, 10]
