"""Zone metric jobs over the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rubblemap.operators import roads as R
from rubblemap.operators import zones as Z
from rubblemap.plans.blockage import Blockage, _blockage, dataset_store, prepared_buildings, road_segment_stats_job
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import TableStore


def prepared_zones(admin: DataFrame, store: TableStore) -> DataFrame:
    return store.once("zones_prepared", lambda: Z.prepare_zones(admin), admin)


def zone_metrics_from(admin: DataFrame, b: Blockage, store: TableStore) -> DataFrame:
    """All zone metrics from a finished blockage run, written back onto the
    boundary table by fid."""
    zp = prepared_zones(admin, store)
    return store.replace(Z.zone_metrics(zp, b.buildings, prepared_segments(b.segment_stats, store), b.points_kept), "zone_metrics")


def prepared_segments(stats: DataFrame, store: TableStore) -> DataFrame:
    return store.replace(Z.prepare_segments(R.floor_road_distance(stats)), "segments_prepared")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_zones(read_table(spark, data_dir, "admin_areas"), dataset_store(spark, data_dir))


def _buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_buildings(read_table(spark, data_dir, "buildings"), dataset_store(spark, data_dir))


def zone_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_area(_zones(spark, data_dir))


def zone_population_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_population_density(_zones(spark, data_dir))


def zone_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_join(_zones(spark, data_dir), _buildings(spark, data_dir))


def zone_area_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_area_ratio(_zones(spark, data_dir), _buildings(spark, data_dir))


def zone_building_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_building_count(_zones(spark, data_dir), _buildings(spark, data_dir))


def zone_height_width_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = road_segment_stats_job(spark, data_dir)
    return Z.zone_height_width(_zones(spark, data_dir), prepared_segments(stats, dataset_store(spark, data_dir)))


def zone_point_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _blockage(spark, data_dir)
    return Z.zone_point_density(_zones(spark, data_dir), b.points_kept)


def zone_point_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _blockage(spark, data_dir)
    return Z.zone_point_count(_zones(spark, data_dir), b.points_kept)


def zone_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _blockage(spark, data_dir)
    return zone_metrics_from(read_table(spark, data_dir, "admin_areas"), b, dataset_store(spark, data_dir))


def zone_score_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_metrics_job(spark, data_dir).select("fid", "calc_full")


def zone_score_roads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_metrics_job(spark, data_dir).select("fid", "calc_roads")


def zone_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_preview(zone_metrics_job(spark, data_dir))


def zone_risk_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_risk_ranking(zone_metrics_job(spark, data_dir))


def select_zones_job(spark: SparkSession, data_dir: str, name: str | None = None, level: int | None = Z.NEIGHBOURHOOD_LEVEL) -> DataFrame:
    admin = read_table(spark, data_dir, "admin_areas")
    return Z.select_zones(admin, name, level).select("fid", "name", "admin_level", "population", "geom")
