"""Very tall buildings, which can reach thousands of roads each."""

from __future__ import annotations

import numpy as np

from rubblemap.operators import roads as R
from rubblemap.sources.tables import stored


def test_no_row_is_made_for_each_pair_before_it_is_measured(spark):
    lines = [(i, f"LINESTRING ({i % 60 * 20} {i // 60 * 20}, {i % 60 * 20 + 15} {i // 60 * 20 + 9})") for i in range(3600)]
    shapes = [(i, 9999.0, f"POLYGON (({i} {-9 - i}, {i + 4} {-9 - i}, {i + 4} {-5 - i}, {i} {-5 - i}, {i} {-9 - i}))") for i in range(40)]
    bld = stored(R.prepare_buildings(spark.createDataFrame(shapes, "id long, height double, geom string")))
    rds = stored(R.prepare_roads(spark.createDataFrame(lines, "id long, geom string")))
    found = R.building_road_candidates(bld, rds)
    rows = found.select("building_id", "road_id", "x", "y", "distance_to_road").toPandas()
    assert len(rows) == len(rows.drop_duplicates(["building_id", "road_id"])) == 40 * 3600
    # The building lies below all roads, and each road starts at its lowest point.
    b, x, y = rows["building_id"], rows["road_id"] % 60 * 20, rows["road_id"] // 60 * 20
    left = x >= b + 4
    assert np.allclose(rows["distance_to_road"][left], np.hypot(x - b - 4, y + 5 + b)[left])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join Inner") :]
    assert "collect_list" in joined and plan.index("MapInArrow") < plan.index("Join Inner")
