"""Cases that broke loaders and layers: mixed labels, third dimensions, one
large feature among small ones, empty layers and neighbouring files."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from rubblemap.functions import wkt as W
from rubblemap.operators import spatial_join as J
from rubblemap.plans.blockage import dataset_store
from rubblemap.plans.conflate import append_unmatched_job, unmatched_footprints_job
from rubblemap.sources import footprints as FP
from rubblemap.sources.layers import set_layer_srid


def _wkt(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return W.parse_wkt_columns(df, "text", 3857, out="g", problem="why").orderBy("id").collect()


def test_third_dimension_is_read_and_unknown_keywords_are_not_empty(spark):
    rows = _wkt(spark, "POLYGON Z ((0 0 1, 4 0 1, 4 4 1, 0 0 1))", "POINT(1 2 3)", "FOO EMPTY", "POLYGON M EMPTY", "LINESTRING (0 0, 1)")
    assert [r["why"] for r in rows] == [None, None, "unparseable", "empty", "unparseable"]
    assert (rows[0]["g"]["xmax"], rows[1]["g"]["ymin"]) == (4.0, 2.0)


def test_vertices_are_read_without_matching_a_pattern_each(spark):
    df = W.parse_wkt_columns(spark.createDataFrame([("POINT (1 2)",)], "text string"), "text", 3857)
    assert "RLIKE(lambda" not in df._jdf.queryExecution().analyzed().toString()
    rows = _wkt(spark, "POINT (+1. -.5e1)", "POINT (NaN 2)", "POINT (1d 2)", "POINT (1 2 3 4 5)", "LINESTRING (0 0,, 1 1)", "POINT (1e 5)")
    assert [r["why"] for r in rows] == [None] + ["unparseable"] * 5
    assert (rows[0]["g"]["xmin"], rows[0]["g"]["ymin"]) == (1.0, -5.0)


def test_mixed_labels_fail_even_if_only_counted(spark):
    df = spark.createDataFrame([("POINT (1 2)",), ("SRID=4326;POINT (1 2)",)], "text string")
    parsed = W.parse_wkt_columns(df, "text", 3857, out="g")
    with pytest.raises(Exception, match="mixed SRIDs"):
        set_layer_srid(parsed, 3857).count()


def test_only_features_are_footprints(spark):
    ring = "[[0,0],[1,0],[1,1],[0,0]]"
    body = '{"type":"%s","geometry":{"type":"Polygon","coordinates":[' + ring + "]}}"
    df = spark.createDataFrame([("Feature", body % "Feature"), ("Other", body % "Other")], "name string, body string")
    assert [r["name"] for r in FP.parse_features(df).filter("g IS NOT NULL").collect()] == ["Feature"]


def _boxes(spark, prefix, boxes):
    names = [f"{prefix}{k}" for k in ("id", "x0", "y0", "x1", "y1")]
    return spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(boxes)], names), tuple(names[1:])


def test_one_large_box_does_not_bring_small_ones_together(spark):
    small = [(10 * i, 10 * j, 10 * i + 4, 10 * j + 4) for i in range(30) for j in range(30)]
    left, left_box = _boxes(spark, "l", [*small, (0, 0, 5000, 1)])
    right, right_box = _boxes(spark, "r", [*small, (0, 0, 1, 5000)])
    pairs = J.box_pairs(left, right, left_box=left_box, right_box=right_box, cell_size=8.0)
    got = sorted((r["lid"], r["rid"]) for r in pairs.collect())

    def meet(a, b):
        return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]

    lefts, rights = [*small, (0, 0, 5000, 1)], [*small, (0, 0, 1, 5000)]
    assert got == sorted((i, j) for i, a in enumerate(lefts) for j, b in enumerate(rights) if meet(a, b))

    def keyed(df, box, own, levels):
        return J._explode_cells(df.withColumn(own, J.grid_level(*map(F.col, box), 8.0, 8)), box, own, levels, 8.0)

    levels = [r[0] for r in left.select(J.grid_level(*map(F.col, left_box), 8.0, 8)).distinct().collect()]
    a, b = J._with_roles(keyed(left, left_box, "_lv_l", levels), keyed(right, right_box, "_lv_r", levels), levels)
    assert a.join(b, ["_lvl", "_cx", "_cy", "_role"]).count() < 10 * len(small)


def test_footprints_are_appended_to_an_empty_layer(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{source}/buildings.parquet").limit(0).write.parquet(f"{folder}/buildings.parquet")
    spark.read.parquet(f"{source}/height_footprints.parquet").write.parquet(f"{folder}/height_footprints.parquet")
    ids = [r["id"] for r in append_unmatched_job(spark, folder).collect()]
    assert ids and sorted(ids) == list(range(1, unmatched_footprints_job(spark, folder).count() + 1))


def test_stores_of_folders_with_one_name_differ(spark):
    assert dataset_store(spark, "/a/city").root != dataset_store(spark, "/b/city").root


RUN = """
import sys
from pyspark.sql import SparkSession
from rubblemap.sources.tables import TableStore
from rubblemap.streaming import loaders as S
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
store = TableStore(spark, sys.argv[1] + "/store")
S.run_places_stream(spark, S.files_of(sys.argv[1], "places"), store, "places").awaitTermination()
rows = S.read_target(store, "places").select("id").collect()
print("ROWS", len(rows), len({r[0] for r in rows}))
"""


def test_stream_survives_a_new_application(spark):
    places = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "places.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inside = places.filter("latitude BETWEEN 37 AND 41 AND longitude BETWEEN 27 AND 44")
    inside.limit(40).coalesce(1).write.parquet(f"{folder}/places.parquet")
    inside.limit(5).coalesce(1).write.parquet(f"{folder}/places_old.parquet")

    def run():
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        done = subprocess.run([sys.executable, "-c", RUN, folder], cwd=root, capture_output=True, text=True, timeout=240)
        return [line for line in done.stdout.splitlines() if line.startswith("ROWS")] or done.stderr[-2000:]

    assert run() == ["ROWS 40 40"]
    inside.limit(3).coalesce(1).write.mode("append").parquet(f"{folder}/places.parquet")
    assert run() == ["ROWS 43 43"]
