"""The whole street-blockage study for one named city.

Clip roads and conflate buildings to the city, then run the staged
blockage analysis on those layers: road points and sight lines, segment
means, pruning of blocked lines, zone metrics for the boundaries and the
hexagon rollup of the surviving road points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.operators import conflation as C
from rubblemap.operators import hexgrid as H
from rubblemap.plans.blockage import road_blockage
from rubblemap.plans.conflate import DEFAULT_CITY, Layers, conflate_buildings
from rubblemap.plans.zones import zone_metrics_from
from rubblemap.sources.tables import TableStore


def street_blockage_study(ly: Layers, city: str = DEFAULT_CITY) -> DataFrame:
    """Zone metrics of the study, with every stage table written to the
    data folder's store under a ``study_`` prefix."""
    buildings = conflate_buildings(ly, city).select("id", "height", "geom")
    bounds = C.boundaries(ly.zones, city)
    road_ids = C.clip_pairs_mercator(bounds, ly.all_roads, "r_", "r_id").select(F.col("r_id").alias("id")).distinct()
    roads = ly.raw("roads").join(road_ids, on="id", how="left_semi")
    store = TableStore(ly.spark, ly.store.root + "/study_" + "".join(ch if ch.isalnum() else "_" for ch in city))
    b = road_blockage(buildings, roads, store)
    store.replace(H.hex_grid_outlines(H.hex_grid_summary(b.points_kept)), "hex_grid")
    return zone_metrics_from(ly.raw("admin_areas"), b, store)


def street_blockage_study_job(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return street_blockage_study(Layers(spark, data_dir), city)
