"""Road stages against brute force and hand-made scenes."""

from __future__ import annotations

import pytest

from rubblemap.operators import roads as R
from rubblemap.plans import blockage as B
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import TableStore

from .oracle import Jts, candidates


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_candidates_match_brute_force(spark, small_dir, odd_dir, folder):
    data = small_dir if folder == "small" else odd_dir
    store = TableStore(spark, spark.conf.get("rubblemap.table_root") + f"/cand_{folder}")
    b = read_table(spark, data, "buildings")
    r = read_table(spark, data, "roads")
    got = R.building_road_candidates(B.prepared_buildings(b, store), B.prepared_roads(r, store)).collect()
    want = candidates(Jts(spark), _rows(b), _rows(r))
    got_map = {(g["building_id"], g["road_id"]): (g["distance_to_road"], g["centroid_distance"]) for g in got}
    assert len(got) == len(got_map)
    assert set(got_map) == set(want)
    for k, (d, cd) in want.items():
        assert got_map[k][0] == pytest.approx(d, abs=1e-6)
        assert got_map[k][1] == pytest.approx(cd, abs=1e-6)
