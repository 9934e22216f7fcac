"""Neighbourhood (zone) metrics and risk scores.

Zones are administrative boundaries stored in EPSG:4326; level 10 is a
neighbourhood.  Metrics keep their established definitions, units included:

* ``area``                 Mercator area / 1e6 (level 10 only)
* ``pop_area``             population per *square degree* (all levels)
* ``building_area_area``   zone area / summed area of touching footprints,
                           the inverse of built coverage (emptier zones score higher)
* ``building_height_width`` mean of avg_height / floored avg_distance over
                           the road segments crossing the zone
* ``points_area``          surviving road points per square degree
* ``num_of_points``        surviving road points, matched in degrees
* ``num_buildings``        buildings whose centroid is in or on the zone

A feature on a shared border belongs to both zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubblemap.functions import geometry as G
from rubblemap.functions import projection as P
from rubblemap.operators.ids import global_row_number
from rubblemap.operators.roads import MERCATOR_CELL
from rubblemap.operators.spatial_join import box_pairs
from rubblemap.sources.layers import parse_layer, prepare

NEIGHBOURHOOD_LEVEL = 10
# Grid cell for joins in degrees (about 100 m).
DEGREE_CELL = 0.001
# Weights of the two risk scores.
FULL_SCORE_WEIGHTS = {"population_area": 5.0, "points_area": 6.0, "building_height_width": 70000.0, "building_area_area": 40000.0}
ROAD_SCORE_WEIGHTS = {"points_area": 1.0, "building_height_width": 1000000.0}
Z_COLS = ("fid", "name", "admin_level", "population")


# Neighbourhood selection in plain SQL over an ``admin_areas`` table, used as a test.
SELECT_ZONES_SQL = "SELECT fid, name, admin_level, population, geom FROM admin_areas WHERE admin_level = 10"


def select_zones(admin: DataFrame, name: str | None = None, level: int | None = NEIGHBOURHOOD_LEVEL) -> DataFrame:
    """Boundaries by exact name and/or level (no trimming, no case folding)."""
    cond = F.lit(True)
    if level is not None:
        cond = cond & (F.col("admin_level") == level)
    if name is not None:
        cond = cond & (F.col("name") == name)
    return admin.filter(cond)


def prepare_zones(admin: DataFrame) -> DataFrame:
    """Every boundary row with both geometries' predicate arrays: ``z_``
    columns in EPSG:3857 and ``zd_`` columns in EPSG:4326, plus
    ``area_deg`` (square degrees) and ``area_merc`` (square Mercator units).
    Unusable geometry leaves them NULL."""
    parsed = parse_layer(admin.select(*Z_COLS, "geom"), 4326)
    parsed = parsed.withColumn("g3857", P.to_mercator(F.col("g")))
    df = prepare(parsed, "g", "zd_", measures=True)
    df = prepare(df, "g3857", "z_", measures=True)
    return df.withColumnRenamed("zd_area", "area_deg").withColumnRenamed("z_area", "area_merc").drop(
        "geom", "g", "g3857", "zd_cx", "zd_cy", "z_cx", "z_cy"
    )


def neighbourhoods(zp: DataFrame, level: int = NEIGHBOURHOOD_LEVEL) -> DataFrame:
    return zp.filter(F.col("admin_level") == level)


def _zone_side(zp: DataFrame, deg: bool = False) -> DataFrame:
    p = "zd_" if deg else "z_"
    cols = ["fid"] + [f"{p}{k}" for k in ("segs", "firsts", "verts", "poly", "xmin", "ymin", "xmax", "ymax")]
    return zp.select(*cols)


def zone_feature_pairs(zp: DataFrame, features: DataFrame, prefix: str, key: str, deg: bool = False) -> DataFrame:
    """(fid, key) for every zone and prepared feature (``prefix`` columns from
    :func:`rubblemap.sources.layers.prepare`) that intersect."""
    p = "zd_" if deg else "z_"
    z = _zone_side(zp, deg)
    f = features.select(key, *[f"{prefix}{k}" for k in ("segs", "firsts", "verts", "poly", "xmin", "ymin", "xmax", "ymax")])
    pairs = box_pairs(
        z,
        f,
        left_box=tuple(f"{p}{k}" for k in ("xmin", "ymin", "xmax", "ymax")),
        right_box=tuple(f"{prefix}{k}" for k in ("xmin", "ymin", "xmax", "ymax")),
        cell_size=DEGREE_CELL if deg else MERCATOR_CELL,
    )
    return pairs.filter(G.intersects(G.shape_of(p), G.shape_of(prefix))).select("fid", key)


def zone_point_pairs(zp: DataFrame, points: DataFrame, x: str, y: str, key: str, deg: bool = False) -> DataFrame:
    """(fid, key) for every zone and point lying inside or on it."""
    p = "zd_" if deg else "z_"
    z = _zone_side(zp, deg)
    pts = points.select(key, F.col(x).alias("__px"), F.col(y).alias("__py")).filter(
        F.col("__px").isNotNull() & F.col("__py").isNotNull()
    )
    pairs = box_pairs(
        z,
        pts,
        left_box=tuple(f"{p}{k}" for k in ("xmin", "ymin", "xmax", "ymax")),
        right_box=("__px", "__py", "__px", "__py"),
        cell_size=DEGREE_CELL if deg else MERCATOR_CELL,
        right_levels=[0],
    )
    return pairs.filter(G.point_in_geom(F.col("__px"), F.col("__py"), G.shape_of(p))).select("fid", key)


def _count_per_zone(zones: DataFrame, pairs: DataFrame, out: str) -> DataFrame:
    counts = pairs.groupBy("fid").agg(F.count(F.lit(1)).alias(out))
    return zones.select("fid").join(counts, on="fid", how="left").select("fid", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out))


def zone_area(zp: DataFrame) -> DataFrame:
    return neighbourhoods(zp).select("fid", (F.col("area_merc") / 1000 / 1000).alias("area"))


def zone_population_density(zp: DataFrame) -> DataFrame:
    a = F.col("area_deg")
    dens = F.when(a != 0, F.col("population") / a)
    return zp.select("fid", dens.alias("pop_area"), dens.alias("population_area"))


def zone_join(zp: DataFrame, bld: DataFrame) -> DataFrame:
    """Every (neighbourhood, building) pair that intersects, plus a NULL
    building for neighbourhoods with none."""
    zones = neighbourhoods(zp)
    pairs = zone_feature_pairs(zones, bld, "b_", "b_id")
    return zones.select("fid").join(pairs, on="fid", how="left").select("fid", F.col("b_id").alias("building_id"))


def zone_area_ratio(zp: DataFrame, bld: DataFrame) -> DataFrame:
    zones = neighbourhoods(zp)
    pairs = zone_feature_pairs(zones, bld, "b_", "b_id")
    sums = pairs.join(bld.select("b_id", "b_area"), on="b_id").groupBy("fid").agg(F.sum("b_area").alias("__s"))
    s = F.col("__s")
    return zones.select("fid", "area_merc").join(sums, on="fid", how="left").select(
        "fid", F.when(s.isNotNull() & (s != 0), F.col("area_merc") / s).alias("building_area_area")
    )


def prepare_segments(floored: DataFrame) -> DataFrame:
    """Segments with both means (rows of ``floor_road_distance``: id, geom
    WKT in EPSG:3857, avg_height, avg_distance_floored), their height-to-
    distance ratio ``s_ratio`` and ``s_`` predicate arrays.  Store the result
    before joining, so the parse stays out of the join plan."""
    segs = floored.filter(F.col("avg_height").isNotNull() & F.col("avg_distance_floored").isNotNull())
    segs = segs.withColumn("s_ratio", F.col("avg_height") / F.col("avg_distance_floored"))
    parsed = parse_layer(segs.select(F.col("id").alias("s_id"), "s_ratio", "geom"), 3857)
    return prepare(parsed, "g", "s_").drop("geom", "g")


def zone_height_width(zp: DataFrame, seg_shapes: DataFrame) -> DataFrame:
    """``seg_shapes`` from :func:`prepare_segments`: the unweighted mean of
    the ratio over segments meeting each neighbourhood."""
    zones = neighbourhoods(zp)
    pairs = zone_feature_pairs(zones, seg_shapes, "s_", "s_id")
    means = pairs.join(seg_shapes.select("s_id", "s_ratio"), on="s_id").groupBy("fid").agg(
        F.avg("s_ratio").alias("building_height_width")
    )
    return zones.select("fid").join(means, on="fid", how="left")


def zone_point_density(zp: DataFrame, points: DataFrame) -> DataFrame:
    """``points``: surviving road points with x, y in EPSG:3857."""
    zones = neighbourhoods(zp)
    keyed = points.select(F.concat_ws(":", "building_id", "road_id").alias("pt"), "x", "y")
    n = _count_per_zone(zones, zone_point_pairs(zones, keyed, "x", "y", "pt"), "__n")
    a = F.col("area_deg")
    return zones.select("fid", "area_deg").join(n, on="fid").select(
        "fid", F.when(a != 0, F.col("__n").cast("double") / a).alias("points_area")
    )


def zone_point_count(zp: DataFrame, points: DataFrame) -> DataFrame:
    """Surviving road points converted to degrees, counted per neighbourhood."""
    zones = neighbourhoods(zp)
    keyed = points.select(
        F.concat_ws(":", "building_id", "road_id").alias("pt"),
        P.x_to_lon(F.col("x")).alias("lon"),
        P.y_to_lat(F.col("y")).alias("lat"),
    )
    return _count_per_zone(zones, zone_point_pairs(zones, keyed, "lon", "lat", "pt", deg=True), "num_of_points")


def zone_building_count(zp: DataFrame, bld: DataFrame) -> DataFrame:
    zones = neighbourhoods(zp)
    cents = bld.filter(F.col("b_cx").isNotNull()).select("b_id", "b_cx", "b_cy")
    return _count_per_zone(zones, zone_point_pairs(zones, cents, "b_cx", "b_cy", "b_id"), "num_buildings")


def zone_place_count(zp: DataFrame, places: DataFrame) -> DataFrame:
    """``places``: loaded places with a unique ``id`` and x = longitude, y = latitude."""
    zones = neighbourhoods(zp)
    return _count_per_zone(zones, zone_point_pairs(zones, places, "x", "y", "id", deg=True), "place_count")


def zone_mapping_gaps(zp: DataFrame, footprints: DataFrame) -> DataFrame:
    """Machine-detected footprints whose centroid lies in or on each
    neighbourhood, and those of them that no mapped building overlaps.

    ``footprints`` has same, f_cx, f_cy (EPSG:3857) and osm; rows that agree in
    ``same`` are one footprint read several times and count once."""
    zones = neighbourhoods(zp)
    once = footprints.groupBy("same").agg(F.min("f_cx").alias("x"), F.min("f_cy").alias("y"), F.max("osm").alias("osm"))
    counts = (
        zone_point_pairs(zones, once, "x", "y", "osm")
        .groupBy("fid")
        .agg(F.count(F.lit(1)).alias("detected"), F.count_if(~F.col("osm")).alias("unmapped"))
    )
    return zones.select("fid").join(counts, on="fid", how="left").fillna(0, ["detected", "unmapped"])


def _score(weights: dict[str, float]):
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


def score_full() -> F.Column:
    return _score(FULL_SCORE_WEIGHTS)


def score_roads() -> F.Column:
    return _score(ROAD_SCORE_WEIGHTS)


def zone_metrics(zp: DataFrame, bld: DataFrame, seg_shapes: DataFrame, points: DataFrame) -> DataFrame:
    """One row per boundary with every metric and both scores; metrics other
    than the densities and scores are NULL outside level 10."""
    parts = [
        zone_area(zp),
        zone_area_ratio(zp, bld),
        zone_height_width(zp, seg_shapes),
        zone_point_density(zp, points),
        zone_point_count(zp, points),
        zone_building_count(zp, bld),
    ]
    out = zp.select(*Z_COLS).join(zone_population_density(zp), on="fid", how="left")
    for p in parts:
        out = out.join(p, on="fid", how="left")
    return out.withColumns({"calc_full": score_full(), "calc_roads": score_roads()}).select(
        "fid",
        "name",
        "admin_level",
        "population",
        "area",
        "pop_area",
        "population_area",
        "building_area_area",
        "building_height_width",
        "points_area",
        "num_of_points",
        "num_buildings",
        "calc_full",
        "calc_roads",
    )


def zone_preview(metrics: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` neighbourhoods with the smallest fid and their four score
    inputs, NULL shown as 0."""
    z = F.lit(0.0)
    return (
        metrics.filter(F.col("admin_level") == NEIGHBOURHOOD_LEVEL)
        .orderBy("fid")
        .limit(n)
        .select(
            "fid",
            "name",
            F.coalesce("population_area", z).alias("population_area"),
            F.coalesce("points_area", z).alias("points_area"),
            F.coalesce("building_height_width", z).alias("building_height_width"),
            F.coalesce("building_area_area", z).alias("building_area_area"),
        )
    )


def zone_risk_ranking(metrics: DataFrame) -> DataFrame:
    zones = metrics.filter(F.col("admin_level") == NEIGHBOURHOOD_LEVEL).select("fid", "name", "calc_full", "calc_roads")
    return global_row_number(zones, [F.col("calc_full").desc(), F.col("fid").asc()], out="rank")
