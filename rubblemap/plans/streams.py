"""Streaming loader jobs over the stored tables, run until every file
present has been consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rubblemap.plans.blockage import dataset_store, prepared_buildings
from rubblemap.plans.ingest import DEFAULT_LOCATION
from rubblemap.sources.layers import read_table
from rubblemap.streaming import loaders as S


def ingest_places_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = dataset_store(spark, data_dir)
    target = store.unique_name("places_streamed")
    q = S.run_places_stream(spark, S.files_of(data_dir, "places"), store, target)
    q.awaitTermination()
    return S.read_target(store, target)


def ingest_footprints_stream_job(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    store = dataset_store(spark, data_dir)
    target = store.unique_name("footprints_streamed")
    bld = prepared_buildings(read_table(spark, data_dir, "buildings"), store)
    manifest = read_table(spark, data_dir, "dataset_links")
    q = S.run_footprints_stream(spark, S.files_of(data_dir, "footprint_lines"), manifest, bld, store, target, location)
    q.awaitTermination()
    return S.read_target(store, target).select("id", "url", "line_no", "osm", "area")
