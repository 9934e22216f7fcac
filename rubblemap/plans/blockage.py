"""The road-blockage analysis as one staged job.

Each stage is written as a table and read back: later stages read compact
Parquet instead of a long lineage, and a lost executor only costs the stage
it was working on.  The costly stages are kept: another job of the same
application reads them again as long as the input files have not changed.

Order matters and is kept: segment means are taken from the road points
*before* blocked lines are pruned, while zone counts and hexagons use the
points that survive pruning.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.operators import roads as R
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import TableStore, configure_session, table_root


def dataset_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store for results derived from the tables in ``data_dir``:
    one folder per input path under the session's table root."""
    configure_session(spark)
    path = data_dir.rstrip("/")
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in path.split("/")[-1] or "data")
    return TableStore(spark, f"{table_root(spark)}/{name}-{sha256(path.encode()).hexdigest()[:12]}")


@dataclass
class Blockage:
    """Stored stages of one run."""

    buildings: DataFrame  # prepared footprints (b_ columns)
    road_points: DataFrame  # nearest_roads output, before pruning
    sight_lines: DataFrame
    segment_stats: DataFrame  # roads + avg_height, avg_distance (before pruning)
    blocked_lines: DataFrame
    lines_kept: DataFrame
    points_kept: DataFrame


def prepared_buildings(buildings: DataFrame, store: TableStore) -> DataFrame:
    """Parsed footprints with predicate arrays, area and centroid, stored.

    Storing the prepared layer keeps the WKT parsing out of every later
    plan: joins start from a scan of typed arrays."""
    return store.once("buildings_prepared", lambda: R.prepare_buildings(buildings), buildings)


def prepared_roads(roads: DataFrame, store: TableStore, preset: str = "default") -> DataFrame:
    return store.once(f"roads_prepared_{preset}", lambda: R.prepare_roads(R.eligible_roads(roads, preset)), roads)


def run_points(
    buildings: DataFrame, roads: DataFrame, store: TableStore, preset: str = "default", k: int = 2, name: str = "road_points"
):
    """Stages up to the road points: prepared buildings and road points
    (stored as ``name``)."""
    bld = prepared_buildings(buildings, store)
    rds = prepared_roads(roads, store, preset)
    points = store.once("road_points_all", lambda: R.search_nearest_roads(bld, rds, k), buildings, roads, preset=preset, k=k)
    return bld, points if name == "road_points_all" else store.replace(points, name)


def road_blockage(
    buildings: DataFrame,
    roads: DataFrame,
    store: TableStore,
    preset: str = "default",
    k: int = 2,
    prune_match: str = "coords",
) -> Blockage:
    """Road points, sight lines, segment means, blocked lines and what
    survives pruning, each written to ``store``.

    The points and lines before pruning are kept as ``road_points_all`` and
    ``sight_lines_all``; pruning then writes what survives as
    ``road_points`` and ``sight_lines``, so the stored road-point and
    sight-line tables end without the blocked rows."""
    bld, points = run_points(buildings, roads, store, preset, k, name="road_points_all")
    lines = store.replace(R.sight_lines(points, k), "sight_lines_all")
    blocked = store.once(
        "blocked_lines", lambda: R.blocked_lines(R.line_building_touches(lines, bld)), buildings, roads, preset=preset, k=k
    )
    return pruned(bld, points, lines, blocked, roads, store, prune_match)


def pruned(
    bld: DataFrame, points: DataFrame, lines: DataFrame, blocked: DataFrame, roads: DataFrame, store: TableStore, match: str = "coords"
) -> Blockage:
    """The stages after the blocked lines are known: segment means and what survives."""
    stats = store.replace(R.road_segment_stats(roads, points), "road_segments")
    lines_kept = store.replace(R.prune_lines(lines, blocked), "sight_lines")
    points_kept = store.replace(R.prune_points(points, blocked, match), "road_points")
    return Blockage(bld, points, lines, stats, blocked, lines_kept, points_kept)


# ------------------------------------------------------------------ jobs


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "buildings"), read_table(spark, data_dir, "roads")


def eligible_roads_job(spark: SparkSession, data_dir: str, preset: str = "default") -> DataFrame:
    return R.eligible_roads(read_table(spark, data_dir, "roads"), preset).select(
        "id", "class", "highway", "tunnel", "bridge", "name", "geom"
    )


def building_road_candidates_job(spark: SparkSession, data_dir: str, preset: str = "default") -> DataFrame:
    buildings, roads = _inputs(spark, data_dir)
    store = dataset_store(spark, data_dir)
    cands = R.building_road_candidates(prepared_buildings(buildings, store), prepared_roads(roads, store, preset))
    return cands.select("building_id", "road_id", "distance_to_road", "centroid_distance", "x", "y", "height")


def nearest_roads_job(spark: SparkSession, data_dir: str, k: int = 2, preset: str = "default") -> DataFrame:
    buildings, roads = _inputs(spark, data_dir)
    _, points = run_points(buildings, roads, dataset_store(spark, data_dir), preset, k)
    return points.select(
        "building_id", "road_id", F.col("rank").cast("int").alias("rank"), "x", "y", "height", "distance_to_road", "centroid_distance"
    )


def _blockage(spark: SparkSession, data_dir: str, **kw) -> Blockage:
    buildings, roads = _inputs(spark, data_dir)
    return road_blockage(buildings, roads, dataset_store(spark, data_dir), **kw)


def sight_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings, roads = _inputs(spark, data_dir)
    store = dataset_store(spark, data_dir)
    _, points = run_points(buildings, roads, store)
    return store.replace(R.sight_lines(points), "sight_lines")


def line_building_touches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings, roads = _inputs(spark, data_dir)
    store = dataset_store(spark, data_dir)
    bld, points = run_points(buildings, roads, store)
    lines = store.replace(R.sight_lines(points), "sight_lines")
    return R.line_building_touches(lines, bld).select("building_id", "road_id", "touched_id")


def blocked_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blockage(spark, data_dir).blocked_lines


def prune_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blockage(spark, data_dir).lines_kept.select("building_id", "road_id", "x0", "y0", "x1", "y1")


def prune_points_job(spark: SparkSession, data_dir: str, match: str = "coords") -> DataFrame:
    return _blockage(spark, data_dir, prune_match=match).points_kept.select(
        "building_id", "road_id", "x", "y", "height", "distance_to_road"
    )


def road_blockage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole staged analysis on the stored layers; returns the surviving
    road points.  Zone metrics and the planar hexagon summary are written
    as well."""
    from rubblemap.plans.zones import zone_metrics_from

    from rubblemap.operators import hexgrid as H

    store = dataset_store(spark, data_dir)
    b = _blockage(spark, data_dir)
    zone_metrics_from(read_table(spark, data_dir, "admin_areas"), b, store)
    store.replace(H.hex_grid_outlines(H.hex_grid_summary(b.points_kept)), "hex_grid")
    return b.points_kept.select("building_id", "road_id", "x", "y", "height", "distance_to_road")


def road_segment_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings, roads = _inputs(spark, data_dir)
    store = dataset_store(spark, data_dir)
    _, points = run_points(buildings, roads, store)
    return store.replace(R.road_segment_stats(roads, points), "road_segments").select(
        "id", "class", "highway", "tunnel", "bridge", "name", "geom", "avg_height", "avg_distance"
    )


def road_avg_height_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return road_segment_stats_job(spark, data_dir).select("id", "avg_height")


def road_avg_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return road_segment_stats_job(spark, data_dir).select("id", "avg_distance")


def floor_road_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.floor_road_distance(road_segment_stats_job(spark, data_dir)).select("id", "avg_height", "avg_distance_floored")


def road_exposure_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = road_segment_stats_job(spark, data_dir)
    return R.road_exposure_ranking(stats).select("id", "name", "highway", "avg_height", "avg_distance", "exposure", "rank")


def road_stats_after_prune_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _blockage(spark, data_dir)
    roads = read_table(spark, data_dir, "roads")
    return R.road_segment_stats(roads, b.points_kept).select("id", "avg_height", "avg_distance")


def table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the blocked lines and of the building layer."""
    b = _blockage(spark, data_dir)
    buildings = read_table(spark, data_dir, "buildings")
    blocked = b.blocked_lines.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("blocked_lines").alias("table_name"), "row_count")
    total = buildings.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("buildings").alias("table_name"), "row_count")
    return blocked.unionByName(total)


def point_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.point_ratio(_blockage(spark, data_dir).points_kept)


def hex_grid_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving road points rolled up to the planar hexagon grid, with
    cell outlines; written as ``hex_grid``, replacing an earlier version."""
    from rubblemap.operators import hexgrid as H

    store = dataset_store(spark, data_dir)
    b = _blockage(spark, data_dir)
    cells = H.hex_grid_outlines(H.hex_grid_summary(b.points_kept))
    return store.replace(cells, "hex_grid")
