"""A height survey applied to stored road points, against a new run."""

from __future__ import annotations

from rubblemap.operators import conflation, roads
from rubblemap.plans import blockage, conflate, survey
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import TableStore, stored


def heights_of(points):
    return {(r["building_id"], r["road_id"]): r["height"] for r in points.collect()}


def test_survey_equals_a_new_run(spark, odd_dir):
    store = blockage.dataset_store(spark, odd_dir)
    buildings, roads = read_table(spark, odd_dir, "buildings"), read_table(spark, odd_dir, "roads")
    old = heights_of(blockage.road_blockage(buildings, roads, store).points_kept)
    rows = survey.apply_height_survey_job(spark, odd_dir).collect()
    updated = heights_of(store.read("road_points"))

    heights = stored(conflate.transfer_height_job(spark, odd_dir).select("id", "height"))
    surveyed = stored(buildings.drop("height").join(heights, "id"))
    again = blockage.road_blockage(surveyed, roads, store)
    new = heights_of(again.points_kept)
    assert updated == new
    want = {k: ("added", None, h) for k, h in new.items() if k not in old}
    want |= {k: ("removed", h, None) for k, h in old.items() if k not in new}
    want |= {k: ("changed", h, new[k]) for k, h in old.items() if k in new and h != new[k]}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want and len(rows) == len(want)
    assert {v[0] for v in want.values()} == {"added", "removed", "changed"}
    twice = survey.with_heights(again, heights, roads, store)
    assert survey.changed_points(again.points_kept, twice.points_kept).isEmpty()


def test_kinds_of_change(spark):
    def points(*rows):
        return spark.createDataFrame(rows, "building_id long, road_id long, height double")

    changes = survey.changed_points(points((1, 1, 5.0), (1, 2, 5.0), (2, 1, 7.0)), points((1, 1, 6.0), (2, 1, 7.0), (3, 1, 4.0)))
    got = {tuple(r) for r in changes.collect()}
    assert got == {(1, 1, "changed", 5.0, 6.0), (1, 2, "removed", 5.0, None), (3, 1, "added", None, 4.0)}
    assert survey.changed_points(points((1, 1, 5.0)), points((1, 1, 5.0))).isEmpty()


def test_footprints_are_parsed_once_for_both_coordinate_systems(spark, monkeypatch, tmp_path):
    parsed = []

    def counted(df, srid, *args, **options):
        parsed.append(srid)
        return parse(df, srid, *args, **options)

    parse = roads.parse_layer
    monkeypatch.setattr(roads, "parse_layer", counted)
    monkeypatch.setattr(conflation, "parse_layer", counted)
    shapes = ["POLYGON ((0 0, 111319.49079327357 0, 0 50, 0 0))", "SRID=4326;POLYGON ((1 0, 2 0, 2 1, 1 0))", None]
    where = str(tmp_path / "buildings")
    spark.createDataFrame([(i, 3.0, g) for i, g in enumerate(shapes)], "id long, height double, geom string").write.parquet(where)
    buildings, store = spark.read.parquet(where), TableStore(spark, str(tmp_path / "tables"))
    blockage.prepared_buildings(buildings, store)
    rows = conflate.prepared_buildings_geographic(buildings, store).orderBy("b4_id").collect()
    assert parsed == [3857]
    assert [r["b4_xmax"] and round(r["b4_xmax"], 9) for r in rows] == [1.0, 2.0, None]
    assert [r["b4_verts"] and round(r["b4_verts"][1]["x"], 9) for r in rows] == [1.0, 2.0, None]
    assert [r["b4_segs"] and round(r["b4_segs"][0]["bx"], 9) for r in rows] == [1.0, 2.0, None]
