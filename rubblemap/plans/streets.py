"""Jobs that prepare the street and building layers for the blockage analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.operators.heights import estimate_heights
from rubblemap.operators.segments import split_roads
from rubblemap.plans.blockage import dataset_store, prepared_buildings
from rubblemap.sources.layers import parse_layer, read_table


def split_roads_job(spark: SparkSession, data_dir: str, max_length: float = 30.0) -> DataFrame:
    """Cut the stored roads into segments, written as ``road_pieces``."""
    store = dataset_store(spark, data_dir)
    lines = store.replace(parse_layer(read_table(spark, data_dir, "roads"), 3857), "roads_parsed")
    pieces = store.replace(split_roads(lines, max_length), "road_pieces")
    return pieces.select("id", "road_id", "part", "piece", "length", "x0", "y0", "x1", "y1")


def estimate_heights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every stored building a height; the filled layer is written as
    ``buildings_with_heights``."""
    store = dataset_store(spark, data_dir)
    buildings = read_table(spark, data_dir, "buildings")
    places = prepared_buildings(buildings, store).select(
        F.col("b_id").alias("id"), F.col("b_height").alias("height"), F.col("b_cx").alias("x"), F.col("b_cy").alias("y")
    )
    filled = estimate_heights(places)
    layer = store.replace(buildings.drop("height").join(filled, "id"), "buildings_with_heights")
    return layer.select("id", "height", "estimated")
