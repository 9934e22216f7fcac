"""Loading footprint files from the paths of a manifest.  The files are made up
for the test."""

from __future__ import annotations

import gzip
import json

from rubblemap.plans import ingest
from rubblemap.plans.blockage import prepared_buildings
from rubblemap.sources import footprints
from rubblemap.sources.tables import TableStore


def _feature(x: float) -> str:
    ring = [[x, 40.0], [x + 0.001, 40.0], [x + 0.001, 40.001], [x, 40.001], [x, 40.0]]
    return json.dumps({"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": [ring]}})


def test_only_listed_files_are_read(spark, tmp_path):
    first, second = tmp_path / "part one.csv.gz", tmp_path / "two.jsonl"
    first.write_bytes(gzip.compress("\n".join([_feature(30.0), "not json", _feature(30.1)]).encode()))
    second.write_text("\n" + _feature(30.2) + "\n")
    listing = tmp_path / "links.csv"
    rows = [("Turkey", "0122", first), ("Turkey", "0123", second), ("Greece", "0121", tmp_path / "missing.gz")]
    listing.write_text("Location,QuadKey,Url,Size,UploadDate\n" + "".join(f"{a},{b},{c},1KB,2024-01-01\n" for a, b, c in rows))

    manifest = footprints.read_manifest_csv(spark, str(listing))
    assert footprints.select_manifest(manifest, "Turkey").first()["QuadKey"] == "0122"
    lines = footprints.read_listed_files(spark, footprints.select_manifest(manifest, "Turkey")).collect()
    assert {(r["url"], r["line_no"]): r["body"] for r in lines} == {
        (str(first), 1): _feature(30.0),
        (str(first), 2): "not json",
        (str(first), 3): _feature(30.1),
        (str(second), 1): "",
        (str(second), 2): _feature(30.2),
    }
    assert footprints.read_listed_files(spark, footprints.select_manifest(manifest, "Nowhere")).count() == 0

    store = TableStore(spark, str(tmp_path / "tables"))
    inside_the_first = "POLYGON ((3339590 4865950, 3339600 4865950, 3339600 4865960, 3339590 4865960, 3339590 4865950))"
    buildings = spark.createDataFrame([(1, 5.0, inside_the_first)], "id long, height double, geom string")
    buildings = prepared_buildings(buildings, store)
    loaded = ingest.load_listed_footprints(spark, str(listing), buildings, store, "loaded", "Turkey").collect()
    assert sorted((r["url"], r["osm"]) for r in loaded) == sorted([(str(first), True), (str(first), False), (str(second), False)])
    assert len({r["id"] for r in loaded}) == 3


def test_lines_of_a_split_file_are_numbered_through(spark, tmp_path):
    bodies = [f"line {i} " + "x" * (i % 50) for i in range(1, 2001)]
    large = tmp_path / "large.jsonl"
    large.write_text("\n".join(bodies) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = footprints.read_listed_files(spark, spark.createDataFrame([(str(large),)], "Url string"))
        assert spark.read.text(str(large)).rdd.getNumPartitions() > 3
        assert {r["line_no"]: r["body"] for r in lines.collect()} == dict(enumerate(bodies, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
