"""Zone and conflation joins against JTS, pair by pair on small tables."""

from __future__ import annotations

import math
import os

import pytest

from rubblemap.plans import conflate, zones

from .oracle import Jts, to_geographic, to_mercator

@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_zone_join_and_building_count(spark, folder):
    j = Jts(spark)
    zs = [(z["fid"], j.read(to_mercator(z["geom"]))) for z in _rows(spark, folder, "admin_areas") if z["admin_level"] == 10]
    bs = [(b["id"], j.read(b["geom"])) for b in _rows(spark, folder, "buildings")]
    bs = [(i, g) for i, g in bs if g is not None]
    want_pairs = {(fid, bid) for fid, zg in zs if zg is not None for bid, bg in bs if zg.intersects(bg)}
    got = zones.zone_join_job(spark, folder).collect()
    got_pairs = {(r["fid"], r["building_id"]) for r in got if r["building_id"] is not None}
    assert got_pairs == want_pairs
    counts = {fid: 0 for fid, _ in zs}
    for fid, zg in zs:
        for _, bg in bs:
            if zg is not None and bg.getArea() > 0 and zg.intersects(bg.getCentroid()):
                counts[fid] += 1
    got_counts = {r["fid"]: r["num_buildings"] for r in zones.zone_building_count_job(spark, folder).collect()}
    assert got_counts == counts


def test_flag_overlap_and_transfer_height(spark, folder):
    j = Jts(spark)
    hs = [(h["ogc_fid"], h["height"], h["geom"]) for h in _rows(spark, folder, "height_footprints")]
    bs = [(b["id"], b["height"], b["geom"]) for b in _rows(spark, folder, "buildings")]
    hm = [(i, j.read(to_mercator(g))) for i, _, g in hs]
    bm = [(i, j.read(g)) for i, _, g in bs]
    want_flag = {i: any(bg is not None and hg.intersects(bg) for _, bg in bm) for i, hg in hm if hg is not None}
    got_flag = {r["ogc_fid"]: r["osm"] for r in conflate.flag_overlap_job(spark, folder).collect()}
    assert got_flag == want_flag
    hg4 = [(i, h, j.read(g)) for i, h, g in hs]
    want = {}
    for bid, own, g in bs:
        b4 = j.read(to_geographic(g)) if g is not None else None
        matches = sorted((i, h) for i, h, hg in hg4 if hg is not None and b4 is not None and b4.intersects(hg))
        want[bid] = (matches[0][1] if matches else own, matches[0][0] if matches else None, len(matches))
    got = {r["id"]: (r["height"], r["source_ogc_fid"], r["match_count"]) for r in conflate.transfer_height_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (h, src, n) in want.items():
        gh, gsrc, gn = got[k]
        assert (gsrc, gn) == (src, n)
        assert (gh is None and h is None) or (gh == h) or (math.isnan(gh) and math.isnan(h))
