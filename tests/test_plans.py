"""Physical plans of the spatial jobs: equi-joins only, no Python in the
hot path, no single-partition window over a layer."""

from __future__ import annotations

import os

import pytest

from rubblemap.plans import blockage, conflate, zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [blockage.building_road_candidates_job, zones.zone_join_job, conflate.flag_overlap_job, conflate.transfer_height_job],
    ids=lambda f: f.__name__,
)
def test_spatial_jobs_plan_as_equi_joins(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(job(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_nearest_roads_window_is_partitioned(spark):
    from rubblemap.operators import roads as R

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = blockage.dataset_store(spark, folder)
    b = blockage.prepared_buildings(spark.read.parquet(f"{folder}/buildings.parquet"), store)
    r = blockage.prepared_roads(spark.read.parquet(f"{folder}/roads.parquet"), store)
    plan = _plan(R.nearest_roads(R.building_road_candidates(b, r)))
    assert "Window" in plan and "SinglePartition" not in plan
