"""The whole street and zone analysis against JTS, feature by feature."""

from __future__ import annotations

from statistics import fmean

import pytest

from rubblemap.plans import blockage, conflate, ingest, zones

from .oracle import Jts, blocked, road_points, to_mercator


def near(value):
    return None if value is None else pytest.approx(value, rel=1e-6)


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    names = ("buildings", "roads", "admin_areas", "height_footprints")
    return {n: [r.asDict() for r in spark.read.parquet(f"{odd_dir}/{n}.parquet").collect()] for n in names}


@pytest.fixture(scope="module")
def expected(spark, layers):
    """Road points, those that survive pruning, and means per road."""
    j = Jts(spark)
    points = road_points(j, layers["buildings"], layers["roads"])
    gone = {points[k][:2] for k in blocked(j, points, layers["buildings"])}
    kept = {k: p for k, p in points.items() if p[:2] not in gone}

    def means(points):
        on = {}
        for (_, road), p in points.items():
            on.setdefault(road, []).append(p)
        return {r: (fmean(p[2] for p in ps), fmean(p[3] for p in ps)) for r, ps in on.items()}

    return points, kept, means(points), means(kept), len(blocked(j, points, layers["buildings"]))


def test_street_statistics(spark, odd_dir, layers, expected):
    _, kept, before, after, n_blocked = expected
    assert before and len(kept) < len(expected[0])
    got = {(r["building_id"], r["road_id"]) for r in blockage.prune_points_job(spark, odd_dir).collect()}
    assert got == set(kept)
    for job, means in ((blockage.road_segment_stats_job, before), (blockage.road_stats_after_prune_job, after)):
        rows = {r["id"]: (r["avg_height"], r["avg_distance"]) for r in job(spark, odd_dir).collect()}
        assert rows == {r["id"]: tuple(map(near, means.get(r["id"], (None, None)))) for r in layers["roads"]}
    floored = {r["id"]: r["avg_distance_floored"] for r in blockage.floor_road_distance_job(spark, odd_dir).collect()}
    assert floored == {r["id"]: near(max(3.0, before[r["id"]][1]) if r["id"] in before else None) for r in layers["roads"]}
    ranking = sorted((r["rank"], r["id"]) for r in blockage.road_exposure_ranking_job(spark, odd_dir).collect())
    order = sorted(before, key=lambda i: (-round(before[i][0] / max(3.0, before[i][1]), 9), i))
    assert ranking == list(enumerate(order, 1))
    counts = {r["table_name"]: r["row_count"] for r in blockage.table_counts_job(spark, odd_dir).collect()}
    assert counts == {"blocked_lines": n_blocked, "buildings": len(layers["buildings"])}


def test_zone_metrics(spark, odd_dir, layers, expected):
    _, kept, means, _, _ = expected
    j = Jts(spark)
    buildings = [g for g in (j.read(b["geom"]) for b in layers["buildings"]) if g is not None]
    ratios = [(j.read(r["geom"]), means[r["id"]][0] / max(3.0, means[r["id"]][1])) for r in layers["roads"] if r["id"] in means]
    points = [j.point(*p[:2]) for p in kept.values()]
    metrics = {r["fid"]: r for r in zones.zone_metrics_job(spark, odd_dir).collect()}
    assert sorted(metrics) == sorted(z["fid"] for z in layers["admin_areas"])
    for z in layers["admin_areas"]:
        got, degrees, g = metrics[z["fid"]], j.read(z["geom"]), j.read(to_mercator(z["geom"]))
        size = degrees.getArea() if degrees is not None else 0
        density = z["population"] / size if size and z["population"] is not None else None
        want = {"pop_area": density, "population_area": density, "area": None, "building_area_area": None, "building_height_width": None}
        want |= {"points_area": None, "num_of_points": None, "num_buildings": None}
        if z["admin_level"] == 10:
            built = sum(b.getArea() for b in buildings if g is not None and g.intersects(b))
            crossing = [ratio for road, ratio in ratios if g is not None and g.intersects(road)]
            inside = sum(g is not None and g.intersects(p) for p in points)
            want |= {
                "area": g.getArea() / 1e6 if g is not None else None,
                "building_area_area": g.getArea() / built if built else None,
                "building_height_width": fmean(crossing) if crossing else None,
                "points_area": inside / size if size else None,
                "num_of_points": inside,
                "num_buildings": sum(b.getArea() > 0 and g is not None and g.intersects(b.getCentroid()) for b in buildings),
            }
        v = {k: x or 0 for k, x in want.items()}
        want["calc_roads"] = v["points_area"] + 1e6 * v["building_height_width"]
        want["calc_full"] = 5 * density if density else 0
        want["calc_full"] += 6 * v["points_area"] + 7e4 * v["building_height_width"] + 4e4 * v["building_area_area"]
        assert {k: got[k] for k in want} == {k: near(x) for k, x in want.items()}, z["fid"]
    widths = {r["fid"]: r["building_height_width"] for r in zones.zone_height_width_job(spark, odd_dir).collect()}
    assert widths == {f: near(r["building_height_width"]) for f, r in metrics.items() if r["admin_level"] == 10}


def test_city_layer(spark, odd_dir, layers):
    j = Jts(spark)
    bounds = [z["geom"] for z in layers["admin_areas"] if z["name"] == conflate.DEFAULT_CITY and j.read(z["geom"]) is not None]
    degrees, planar = [j.read(g) for g in bounds], [j.read(to_mercator(g)) for g in bounds]
    base = {b["id"]: j.read(b["geom"]) for b in layers["buildings"]}
    base = {i: g for i, g in base.items() if g is not None and any(z.intersects(g) for z in planar)}
    surveyed = {h["ogc_fid"]: h["geom"] for h in layers["height_footprints"] if j.read(h["geom"]) is not None}
    surveyed = {i: j.read(to_mercator(g)) for i, g in surveyed.items() if any(z.intersects(j.read(g)) for z in degrees)}
    new = {i for i, g in surveyed.items() if not any(b.intersects(g) for b in base.values())}
    rows = conflate.conflate_buildings_job(spark, odd_dir).collect()
    assert base and {r["source_id"] for r in rows if not r["appended"]} == set(base)
    assert sorted(r["source_id"] for r in rows if r["appended"]) == sorted(new)
    assert len({r["id"] for r in rows}) == len(rows) == len(base) + len(new)
    assert all(r["id"] > max(base) for r in rows if r["appended"])


def test_clipped_layers(spark, odd_dir, layers):
    j = Jts(spark)
    bounds = [z for z in layers["admin_areas"] if z["name"] == conflate.DEFAULT_CITY and j.read(z["geom"]) is not None]
    for job, layer, key, place in (
        (conflate.clip_roads_job, "roads", "id", to_mercator),
        (conflate.clip_buildings_job, "buildings", "id", to_mercator),
        (conflate.clip_heights_job, "height_footprints", "ogc_fid", str),
    ):
        shapes = [(r[key], j.read(r["geom"])) for r in layers[layer]]
        areas = [(z["fid"], j.read(place(z["geom"]))) for z in bounds]
        want = sorted((i, fid) for i, g in shapes for fid, z in areas if g is not None and z.intersects(g))
        assert want and sorted((r["id"], r["fid"]) for r in job(spark, odd_dir).collect()) == want


def test_places_per_zone(spark, odd_dir, layers):
    j = Jts(spark)
    places = [j.point(r["x"], r["y"]) for r in ingest.ingest_places_job(spark, odd_dir).collect()]
    want = {}
    for z in layers["admin_areas"]:
        if z["admin_level"] == 10:
            g = j.read(z["geom"])
            want[z["fid"]] = sum(g is not None and g.intersects(p) for p in places)
    assert {r["fid"]: r["place_count"] for r in ingest.zone_place_count_job(spark, odd_dir).collect()} == want
