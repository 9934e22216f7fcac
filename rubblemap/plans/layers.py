"""Jobs over the stored geometry layers themselves: scanning, validation,
coordinate-system labels, reprojection and table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.functions import geometry as G
from rubblemap.functions import projection as P
from rubblemap.operators import roads as R
from rubblemap.plans.blockage import dataset_store
from rubblemap.sources import layers as L
from rubblemap.sources.layers import read_table

GEOMETRY_LAYERS = ("buildings", "roads", "height_footprints", "admin_areas")


def scan_layer_job(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Typed rows of one layer, or of all four geometry layers."""
    names = [layer] if layer else list(GEOMETRY_LAYERS)
    out = None
    for name in names:
        df = L.scan_layer(read_table(spark, data_dir, name), name)
        out = df if out is None else out.unionByName(df)
    return out


def quarantine_bad_geometries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable rows of each layer as its clean layer and the
    quarantined rows with their reason; return the quarantine table."""
    store = dataset_store(spark, data_dir)
    usable, bad = L.quarantine_bad_geometries({n: read_table(spark, data_dir, n) for n in GEOMETRY_LAYERS})
    for name, df in usable.items():
        store.replace(df, f"{name}_clean")
    return store.replace(bad, "geometry_quarantine")


def set_layer_srid_job(spark: SparkSession, data_dir: str, srid: int = 4326) -> DataFrame:
    parsed = L.parse_layer(read_table(spark, data_dir, "height_footprints").select("ogc_fid", "geom"), srid)
    labelled = L.set_layer_srid(parsed.filter(F.col("g").isNotNull()), srid)
    g = F.col("g")
    return labelled.select("ogc_fid", g["srid"].alias("srid"), g["xmin"].alias("xmin"), g["ymin"].alias("ymin"), g["xmax"].alias("xmax"), g["ymax"].alias("ymax"))


def reproject_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries converted to EPSG:3857 (box and area) and the box corner
    converted back to EPSG:4326."""
    parsed = L.parse_layer(read_table(spark, data_dir, "admin_areas").select("fid", "geom"), 4326).filter(F.col("g").isNotNull())
    merc = L.reproject_layer(parsed, 3857, out="m")
    merc = G.add_area_centroid(merc, "m", "area", "__cx", "__cy")
    back = P.to_geographic(F.col("m"))
    return merc.select(
        "fid",
        F.col("m.xmin").alias("xmin"),
        F.col("m.ymin").alias("ymin"),
        F.col("m.xmax").alias("xmax"),
        F.col("m.ymax").alias("ymax"),
        "area",
        back["xmin"].alias("back_xmin"),
        back["ymin"].alias("back_ymin"),
    )


def replace_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eligible roads twice under one name; the second write
    replaces the first completely."""
    store = dataset_store(spark, data_dir)
    roads = R.eligible_roads(read_table(spark, data_dir, "roads")).select("id", "class", "highway", "tunnel", "bridge", "name", "geom")
    store.replace(roads, "eligible_roads")
    return store.replace(roads, "eligible_roads")
