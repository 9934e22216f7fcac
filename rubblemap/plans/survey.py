"""New building heights from a survey, applied to a finished blockage run.

Footprints and streets stay as they are, so only buildings whose height changed can
reach other roads or have other sight lines.  Roads are searched again for these
alone; the stored points and blocked lines of all other buildings are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.operators import conflation as C
from rubblemap.operators import roads as R
from rubblemap.plans.blockage import Blockage, dataset_store, prepared_roads, pruned, road_blockage
from rubblemap.plans.conflate import Layers
from rubblemap.sources.tables import TableStore, stored, write_back


def with_heights(
    b: Blockage, heights: DataFrame, roads: DataFrame, store: TableStore, preset: str = "default", k: int = 2, prune_match: str = "coords"
) -> Blockage:
    """The run ``b`` as if its buildings had had these ``heights`` (id, height), one
    row per building at most; buildings without a row keep theirs.

    ``roads``, ``preset``, ``k`` and ``prune_match`` are those of the run.  The tables
    in ``store`` are replaced by the new state."""
    new = heights.select(F.col("id").alias("b_id"), F.col("height").cast("double").alias("new"))
    differs = b.buildings.select("b_id", "b_height").join(new, "b_id").filter(~F.col("b_height").eqNullSafe(F.col("new")))
    changed = stored(differs.select("b_id", F.col("new").alias("b_height")))
    ids = changed.select(F.col("b_id").alias("building_id"))
    bld = store.replace(write_back(b.buildings, changed, ["b_id"], ["b_height"]), "buildings_surveyed")

    found = R.search_nearest_roads(bld.join(changed, "b_id", "left_semi"), prepared_roads(roads, store, preset), k)
    points = store.replace(b.road_points.join(ids, "building_id", "left_anti").unionByName(found), "road_points_all")
    lines = store.replace(R.sight_lines(points, k), "sight_lines_all")
    again = R.blocked_lines(R.line_building_touches(lines.join(ids, "building_id", "left_semi"), bld))
    blocked = store.replace(b.blocked_lines.join(ids, "building_id", "left_anti").unionByName(again), "blocked_lines")
    return pruned(bld, points, lines, blocked, roads, store, prune_match)


def changed_points(before: DataFrame, after: DataFrame) -> DataFrame:
    """(building_id, road_id, change, old_height, new_height) for every road point that
    was ``added`` or ``removed``, or whose building's height ``changed``."""
    key = ["building_id", "road_id"]
    old = before.select(*key, F.col("height").alias("old_height"), F.lit(True).alias("was"))
    new = after.select(*key, F.col("height").alias("new_height"), F.lit(True).alias("stays"))
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("stays").isNull(), "removed")
        .when(F.col("old_height") != F.col("new_height"), "changed")
    )
    return old.join(new, key, "full").select(*key, change.alias("change"), "old_height", "new_height").filter("change IS NOT NULL")


def apply_height_survey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which buildings newly block a street, no longer block it, or changed height once
    the stored buildings take their surveyed heights."""
    layers, store = Layers(spark, data_dir), dataset_store(spark, data_dir)
    buildings, roads = layers.raw("buildings"), layers.raw("roads")
    before = road_blockage(buildings, roads, store)
    heights = stored(C.transfer_height(buildings, layers.buildings_geographic, layers.heights))
    return changed_points(before.points_kept, with_heights(before, heights, roads, store).points_kept)
