"""Geometry quarantine and layer scans against the JTS reader."""

from __future__ import annotations

import os

from rubblemap.plans import layers


def _reason(reader, text):
    if text is None:
        return "null"
    try:
        g = reader.read(text)
    except Exception:
        return "unparseable"
    return "empty" if g.isEmpty() else None


def test_quarantine_matches_jts_reader(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    reader = spark.sparkContext._jvm.org.locationtech.jts.io.WKTReader()
    want = {}
    for name in layers.GEOMETRY_LAYERS:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        key = df.columns[0]
        for r in df.select(key, "geom").collect():
            why = _reason(reader, r["geom"])
            if why:
                want[(name, r[key])] = why
    got = {(r["layer"], r["row_id"]): r["reason"] for r in layers.quarantine_bad_geometries_job(spark, folder).collect()}
    assert got == want


def test_scan_layer_counts_match_jts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    reader = spark.sparkContext._jvm.org.locationtech.jts.io.WKTReader()
    got = {(r["layer"], r["row_id"]): r for r in layers.scan_layer_job(spark, folder).collect()}
    for name in layers.GEOMETRY_LAYERS:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        key = df.columns[0]
        for r in df.select(key, "geom").collect():
            row = got[(name, r[key])]
            if _reason(reader, r["geom"]) is not None:
                assert row["kind"] is None
                continue
            g = reader.read(r["geom"])
            env = g.getEnvelopeInternal()
            assert row["n_parts"] == g.getNumGeometries()
            assert row["n_vertices"] == g.getNumPoints()
            assert (row["xmin"], row["ymin"], row["xmax"], row["ymax"]) == (env.getMinX(), env.getMinY(), env.getMaxX(), env.getMaxY())
