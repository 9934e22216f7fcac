"""Building the city's building layer from two footprint sources.

Mapped buildings (EPSG:3857) are clipped to a named boundary and take their
height from overlapping surveyed footprints (EPSG:4326); surveyed footprints
that overlap no mapped building are appended with new ids.  Every overlap
test is an :func:`~rubblemap.operators.overlay.intersecting_pairs` join;
left, semi and anti results are derived from its pairs by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.functions import projection as P
from rubblemap.functions import wkt as W
from rubblemap.operators.ids import assign_ids
from rubblemap.operators.overlay import intersecting_pairs
from rubblemap.operators.roads import MERCATOR_CELL
from rubblemap.operators.zones import DEGREE_CELL
from rubblemap.sources.layers import parse_layer, prepare


def prepare_heights(heights: DataFrame) -> DataFrame:
    """Surveyed footprints with ``h_`` arrays in EPSG:4326 and ``hm_``
    arrays in EPSG:3857 (with area), the Mercator geometry kept as ``hm_g``;
    unusable geometry leaves them NULL (see :func:`usable_heights`)."""
    parsed = parse_layer(heights.select("ogc_fid", "height", "geom"), 4326)
    parsed = parsed.withColumn("hm_g", P.to_mercator(F.col("g")))
    df = prepare(parsed, "g", "h_")
    df = prepare(df, "hm_g", "hm_", measures=True)
    return df.withColumnRenamed("ogc_fid", "h_id").withColumnRenamed("height", "h_height").drop("geom", "g", "hm_cx", "hm_cy")


def buildings_geographic(bld: DataFrame) -> DataFrame:
    """Prepared buildings (``b_`` columns) converted to EPSG:4326, ``b4_`` arrays."""

    def moved(name: str, *ends: tuple[str, str]) -> Column:
        def convert(p: Column) -> Column:
            return F.struct(*[c for x, y in ends for c in (P.x_to_lon(p[x]).alias(x), P.y_to_lat(p[y]).alias(y))])

        return F.transform(f"b_{name}", convert)

    there = {
        "segs": moved("segs", ("ax", "ay"), ("bx", "by")),
        "firsts": moved("firsts", ("x", "y")),
        "verts": moved("verts", ("x", "y")),
        **{k: P.x_to_lon(F.col(f"b_{k}")) for k in ("xmin", "xmax")},
        **{k: P.y_to_lat(F.col(f"b_{k}")) for k in ("ymin", "ymax")},
    }
    as_is = F.col("b_srid") == P.WGS84
    columns = {k: F.when(as_is, F.col(f"b_{k}")).otherwise(v) for k, v in there.items()} | {"poly": F.col("b_poly")}
    return bld.select(F.col("b_id").alias("b4_id"), *[c.alias(f"b4_{k}") for k, c in columns.items()])


def usable_heights(hp: DataFrame) -> DataFrame:
    return hp.filter(F.col("h_xmin").isNotNull())


def boundaries(zp: DataFrame, name: str) -> DataFrame:
    """Prepared boundaries (any level) whose name equals ``name`` exactly."""
    return zp.filter((F.col("name") == name) & F.col("z_xmin").isNotNull())


def clip_pairs_mercator(bounds: DataFrame, layer: DataFrame, prefix: str, key: str) -> DataFrame:
    """(fid, key) for features meeting a boundary, tested in EPSG:3857."""
    return intersecting_pairs(bounds, "z_", "fid", layer, prefix, key, MERCATOR_CELL)


def clip_roads(roads_prepared: DataFrame, roads: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per (road, boundary) that touch; geometry is not cut."""
    pairs = clip_pairs_mercator(bounds, roads_prepared, "r_", "r_id")
    return pairs.join(roads.select(F.col("id").alias("r_id"), "name"), on="r_id").select(
        F.col("r_id").alias("id"), "fid", "name"
    )


def clip_buildings(bld: DataFrame, bounds: DataFrame) -> DataFrame:
    pairs = clip_pairs_mercator(bounds, bld, "b_", "b_id")
    return pairs.join(bld.select("b_id", "b_height"), on="b_id").select(
        F.col("b_id").alias("id"), "fid", F.col("b_height").alias("height")
    )


def clip_heights(hp: DataFrame, bounds: DataFrame) -> DataFrame:
    """Surveyed footprints meeting a boundary, both in EPSG:4326."""
    pairs = intersecting_pairs(bounds, "zd_", "fid", hp, "h_", "h_id", DEGREE_CELL)
    return pairs.join(hp.select("h_id", "h_height"), on="h_id").select(
        F.col("h_id").alias("id"), "fid", F.col("h_height").alias("height")
    )


def footprint_building_pairs(hp: DataFrame, bld: DataFrame) -> DataFrame:
    """(h_id, b_id) for surveyed footprints meeting mapped buildings in EPSG:3857."""
    return intersecting_pairs(hp, "hm_", "h_id", bld, "b_", "b_id", MERCATOR_CELL)


def flag_overlap(hp: DataFrame, bld: DataFrame) -> DataFrame:
    """``osm`` = the footprint meets at least one mapped building."""
    matched = footprint_building_pairs(hp, bld).select("h_id").distinct().withColumn("__m", F.lit(True))
    return usable_heights(hp).select("h_id").join(matched, on="h_id", how="left").select(
        F.col("h_id").alias("ogc_fid"), F.col("__m").isNotNull().alias("osm")
    )


def unmatched_footprints(hp: DataFrame, bld: DataFrame) -> DataFrame:
    matched = footprint_building_pairs(hp, bld).select("h_id")
    return usable_heights(hp).join(matched, on="h_id", how="left_anti")


def transfer_height(buildings: DataFrame, b4: DataFrame, hp: DataFrame) -> DataFrame:
    """Each building row takes the height of the intersecting surveyed
    footprint with the lowest ogc_fid (tested in EPSG:4326), even a NULL
    one; without a match it keeps its own."""
    pairs = intersecting_pairs(b4, "b4_", "b4_id", hp, "h_", "h_id", DEGREE_CELL)
    best = (
        pairs.join(hp.select("h_id", "h_height"), on="h_id")
        .groupBy("b4_id")
        .agg(
            F.min("h_id").alias("source_ogc_fid"),
            F.min_by("h_height", "h_id").alias("__h"),
            F.count(F.lit(1)).alias("match_count"),
        )
    )
    return buildings.select("id", "height").join(best.withColumnRenamed("b4_id", "id"), on="id", how="left").select(
        "id",
        F.when(F.col("source_ogc_fid").isNotNull(), F.col("__h")).otherwise(F.col("height")).alias("height"),
        "source_ogc_fid",
        F.coalesce(F.col("match_count"), F.lit(0)).cast("long").alias("match_count"),
    )


def append_unmatched(base: DataFrame, unmatched: DataFrame, max_id: F.Column) -> DataFrame:
    """Base rows (``id``, ``height``, ``geom`` WKT, ``area``) plus unmatched
    footprints in EPSG:3857 with new ids above ``max_id``.

    ``unmatched`` comes from :func:`unmatched_footprints`; new ids are dense
    and ordered by ogc_fid, so a rerun gives the same ids."""
    base_rows = base.select(
        "id",
        F.col("id").alias("source_id"),
        F.lit(False).alias("appended"),
        F.lit(True).alias("osm"),
        "height",
        "area",
        "geom",
    )
    new = unmatched.select(
        F.col("h_id").alias("source_id"),
        F.col("h_height").alias("height"),
        F.col("hm_area").alias("area"),
        W.geom_to_wkt(F.col("hm_g")).alias("geom"),
    )
    new = assign_ids(new, ["source_id"], out="id", start=max_id + 1)
    new = new.select(
        "id", "source_id", F.lit(True).alias("appended"), F.lit(False).alias("osm"), "height", "area", "geom"
    )
    return base_rows.unionByName(new)
