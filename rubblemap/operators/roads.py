"""Which roads could a collapsing building block?

The chain is: keep the roads a building can block (:func:`eligible_roads`),
pair each building with the roads no farther away than it is tall
(:func:`building_road_candidates`), keep the nearest ``k`` per building
(:func:`nearest_roads`), draw a sight line from each road point to the
building's centroid (:func:`sight_lines`), find lines that cross another
building (:func:`line_building_touches`, :func:`blocked_lines`) and remove
them and their points (:func:`prune_lines`, :func:`prune_points`).
Segment means (:func:`road_segment_stats`) summarise the points per road.

Planar units are those of EPSG:3857 (Mercator metres).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubblemap.functions import geometry as G
from rubblemap.operators.facing import facing_points, roads_in_reach
from rubblemap.operators.ids import global_row_number
from rubblemap.operators.spatial_join import box_pairs, segment_pairs
from rubblemap.sources.layers import parse_layer, prepare
from rubblemap.sources.tables import stored

# Highway values excluded from blocking.  'default' is the established list,
# written without commas between four names, which fuses them into one
# literal: footways, cycleways, pedestrian ways and steps stay in.
# 'intended' excludes the four types separately.
EXCLUDED_HIGHWAYS = {
    "default": ["cyclewayfootwaypedestriansteps", ""],
    "intended": ["cycleway", "footway", "pedestrian", "steps", ""],
}
# Lower-cased fragment marking tunnels in road names.
TUNNEL_WORD = "tünel"
# Grid cell for Mercator joins, in metres.
MERCATOR_CELL = 128.0
# How far from a building's centroid its nearest roads are looked for first.
FIRST_RADIUS = 128.0
# The box in which a building looks for roads.
LOOKED_AT = ("b_gxmin", "b_gymin", "b_gxmax", "b_gymax")

# The default road filter in plain SQL, used to test eligible_roads.
ELIGIBLE_ROADS_SQL = """
SELECT id, class, highway, tunnel, bridge, name, geom
FROM roads
WHERE class = 'highway'
  AND highway NOT IN ('cyclewayfootwaypedestriansteps', '')
  AND tunnel = 0
  AND bridge = 0
  AND lower(name) NOT LIKE '%tünel%'
"""


def eligible_roads(roads: DataFrame, preset: str = "default", keep_unnamed: bool = False) -> DataFrame:
    """Open highways that are neither tunnels nor bridges.

    A NULL among class, highway, tunnel, bridge or name drops the row (so
    unnamed roads are dropped unless ``keep_unnamed``)."""
    excluded = EXCLUDED_HIGHWAYS[preset]
    name_ok = ~F.lower(F.col("name")).contains(TUNNEL_WORD)
    if keep_unnamed:
        name_ok = F.col("name").isNull() | name_ok
    cond = (
        (F.col("class") == "highway")
        & ~F.col("highway").isin(*excluded)
        & (F.col("tunnel") == 0)
        & (F.col("bridge") == 0)
        & name_ok
    )
    return roads.filter(F.coalesce(cond, F.lit(False)))


def prepare_buildings(buildings: DataFrame) -> DataFrame:
    """Footprints (EPSG:3857) with predicate arrays, area, centroid and SRID label,
    columns prefixed ``b_``; unusable geometry leaves them NULL.

    Rows are not filtered here: a filter on the parsed value would be pushed
    below the parse and run it twice.  Joins skip NULL boxes by themselves."""
    parsed = parse_layer(buildings.select("id", "height", "geom"), 3857)
    df = prepare(parsed, "g", "b_", measures=True).withColumn("b_srid", F.col("g.srid"))
    return df.withColumnRenamed("id", "b_id").withColumnRenamed("height", "b_height").drop("geom", "g")


def prepare_roads(roads: DataFrame) -> DataFrame:
    """Road geometries (EPSG:3857), columns prefixed ``r_``; NULL when unusable."""
    parsed = parse_layer(roads.select("id", "geom"), 3857)
    return prepare(parsed, "g", "r_").withColumnRenamed("id", "r_id").drop("geom", "g")


def _with_height(bld: DataFrame) -> DataFrame:
    """Buildings that can reach a road: NULL, NaN, infinite or negative heights and
    footprints without a centroid (zero area) match nothing."""
    h = F.col("b_height")
    return bld.filter(h.isNotNull() & ~F.isnan(h) & (h >= 0) & (h < float("inf")) & F.col("b_cx").isNotNull())


def building_road_candidates(bld: DataFrame, rds: DataFrame, cell_size: float = MERCATOR_CELL) -> DataFrame:
    """Every (building, road) whose footprint-to-road distance is at most the
    building's height.

    ``bld`` / ``rds`` come from :func:`prepare_buildings` /
    :func:`prepare_roads`.  The building's box is grown by its height, so the
    grid join finds each candidate; the exact distance then filters.
    """
    h = F.col("b_height")
    grown = (F.col("b_xmin") - h, F.col("b_ymin") - h, F.col("b_xmax") + h, F.col("b_ymax") + h)
    return roads_in_reach(_with_height(bld).withColumns(dict(zip(LOOKED_AT, grown))), rds, LOOKED_AT, cell_size)


def roads_around(bld: DataFrame, rds: DataFrame, radius: float, cell_size: float = MERCATOR_CELL) -> DataFrame:
    """The candidates of :func:`building_road_candidates` no farther than ``radius``
    from the building's centroid.  ``bld`` has ``b_reach`` as well, how far from the
    centroid a road within its height can be."""
    away = F.least("b_reach", F.lit(radius))
    x, y = F.col("b_cx"), F.col("b_cy")
    pairs = box_pairs(
        bld.withColumns(dict(zip(LOOKED_AT, (x - away, y - away, x + away, y + away)))),
        rds,
        left_box=LOOKED_AT,
        right_box=("r_xmin", "r_ymin", "r_xmax", "r_ymax"),
        cell_size=cell_size,
    )
    return facing_points(pairs, LOOKED_AT, radius)


def search_nearest_roads(bld: DataFrame, rds: DataFrame, k: int = 2, radius: float = FIRST_RADIUS) -> DataFrame:
    """What :func:`nearest_roads` gives for all candidates, without pairing tall
    buildings with every road they could reach.

    Roads are looked for around the centroid.  A building with ``k`` candidates there
    is done, since all others are farther away; the rest look eight times as far,
    until their height sets the limit."""
    far = F.array_max(F.transform("b_verts", lambda p: F.hypot(p["x"] - F.col("b_cx"), p["y"] - F.col("b_cy"))))
    # A little more than the height, since the sum of two distances is rounded.
    waiting = _with_height(bld).withColumn("b_reach", (F.col("b_height") + far) * (1 + 1e-9))
    found = None
    while True:
        near = stored(nearest_roads(roads_around(waiting, rds, radius), k))
        full = near.filter(F.col("rank") == k).select(F.col("building_id").alias("b_id"))
        waiting = stored(waiting.filter(F.col("b_reach") > radius).join(full, "b_id", "left_anti"))
        again = waiting.select(F.col("b_id").alias("building_id"))
        near = near.join(again, "building_id", "left_anti")
        found = near if found is None else found.unionByName(near)
        if waiting.isEmpty():
            return found
        radius *= 8


def nearest_roads(candidates: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` candidates nearest each building's centroid, ties to the
    lower road id; ``rank`` runs 1..k.  Catalyst plans this as a per-group
    top-k, limiting rows before the shuffle."""
    w = Window.partitionBy("building_id").orderBy(F.col("centroid_distance").asc(), F.col("road_id").asc())
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def sight_lines(points: DataFrame, k: int = 2) -> DataFrame:
    """A line from each road point (x0, y0) to its building's centroid
    (x1, y1).  ``line_id`` is derived from (building, rank), so it is unique
    and stable without a global numbering pass."""
    return points.select(
        (F.col("building_id") * F.lit(k) + F.col("rank") - 1).alias("line_id"),
        "building_id",
        "road_id",
        F.col("x").alias("x0"),
        F.col("y").alias("y0"),
        F.col("cx").alias("x1"),
        F.col("cy").alias("y1"),
        F.hypot(F.col("cx") - F.col("x"), F.col("cy") - F.col("y")).alias("length"),
    )


def line_building_touches(lines: DataFrame, bld: DataFrame, cell_size: float = MERCATOR_CELL) -> DataFrame:
    """Every (sight line, building) pair where the closed segment meets the
    footprint, the line's own building included.

    Lines are matched through the grid cells along their path, so a long
    line from a very tall building meets only the buildings near it, not
    every building in its bounding box."""
    ln = lines.select(
        F.col("building_id").alias("l_building_id"),
        F.col("road_id").alias("l_road_id"),
        F.col("x0").alias("l_x0"),
        F.col("y0").alias("l_y0"),
        F.col("x1").alias("l_x1"),
        F.col("y1").alias("l_y1"),
    )
    b = bld.select("b_id", "b_segs", "b_poly", "b_xmin", "b_ymin", "b_xmax", "b_ymax")
    pairs = segment_pairs(
        ln,
        b,
        segment=("l_x0", "l_y0", "l_x1", "l_y1"),
        right_box=("b_xmin", "b_ymin", "b_xmax", "b_ymax"),
        cell_size=cell_size,
    )
    seg = F.struct(
        F.col("l_x0").alias("ax"), F.col("l_y0").alias("ay"), F.col("l_x1").alias("bx"), F.col("l_y1").alias("by")
    )
    lxmin, lxmax = F.least("l_x0", "l_x1"), F.greatest("l_x0", "l_x1")
    lymin, lymax = F.least("l_y0", "l_y1"), F.greatest("l_y0", "l_y1")
    near = F.filter(
        F.col("b_segs"),
        lambda e: (F.greatest(e["ax"], e["bx"]) >= lxmin)
        & (F.least(e["ax"], e["bx"]) <= lxmax)
        & (F.greatest(e["ay"], e["by"]) >= lymin)
        & (F.least(e["ay"], e["by"]) <= lymax),
    )
    meets = F.exists(near, lambda t: G.seg_intersects(seg, t)) | (
        F.col("b_poly") & G.point_in_rings(F.col("l_x0"), F.col("l_y0"), F.col("b_segs"))
    )
    return (
        pairs.filter(meets)
        .select(
            F.col("l_building_id").alias("building_id"),
            F.col("l_road_id").alias("road_id"),
            F.col("b_id").alias("touched_id"),
            F.col("l_x0").alias("x0"),
            F.col("l_y0").alias("y0"),
        )
        .dropDuplicates(["building_id", "road_id", "touched_id"])
    )


def blocked_lines(touches: DataFrame) -> DataFrame:
    """Sight lines touching more than one distinct building."""
    return (
        touches.groupBy("building_id", "road_id", "x0", "y0")
        .agg(F.count_distinct("touched_id").alias("building_count"))
        .filter(F.col("building_count") > 1)
        .select("building_id", "road_id", "building_count", "x0", "y0")
    )


def prune_lines(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    return lines.join(blocked.select("building_id", "road_id"), on=["building_id", "road_id"], how="left_anti")


def prune_points(points: DataFrame, blocked: DataFrame, match: str = "coords") -> DataFrame:
    """Remove road points of blocked lines.

    ``match='coords'`` removes every point lying exactly on the start of any
    blocked line, whoever's it is (a building in front sharing the point
    loses it too); ``match='key'`` removes only the blocked (building, road)."""
    if match == "key":
        return points.join(blocked.select("building_id", "road_id"), on=["building_id", "road_id"], how="left_anti")
    if match != "coords":
        raise ValueError(f"match must be 'coords' or 'key', not {match!r}")
    starts = blocked.select(F.col("x0").alias("x"), F.col("y0").alias("y"))
    return points.join(starts, on=["x", "y"], how="left_anti")


def road_segment_stats(roads: DataFrame, points: DataFrame) -> DataFrame:
    """Every road row with the mean height and mean footprint distance of
    the road points on it; NULL where it has none."""
    means = points.groupBy("road_id").agg(
        F.avg("height").alias("avg_height"), F.avg("distance_to_road").alias("avg_distance")
    )
    return roads.join(means.withColumnRenamed("road_id", "id"), on="id", how="left")


def floor_road_distance(stats: DataFrame, floor: float = 3.0) -> DataFrame:
    """Raise ``avg_distance`` below ``floor`` to ``floor``; NULL stays NULL."""
    d = F.col("avg_distance")
    return stats.withColumn("avg_distance_floored", F.when(d < floor, F.lit(float(floor))).otherwise(d))


def road_exposure_ranking(stats: DataFrame, floor: float = 3.0) -> DataFrame:
    """Segments ranked by mean height over floored mean distance."""
    d = F.col("avg_distance")
    ranked = stats.filter(F.col("avg_height").isNotNull() & d.isNotNull()).withColumn(
        "exposure", F.col("avg_height") / F.when(d < floor, F.lit(float(floor))).otherwise(d)
    )
    return global_row_number(ranked, [F.col("exposure").desc(), F.col("id").asc()], out="rank")


def point_ratio(points: DataFrame, floor: float = 3.0) -> DataFrame:
    """Per road point: height over its footprint distance raised to
    ``floor`` (the floor applies per point here), with the point in degrees."""
    from rubblemap.functions import projection as P

    d = F.col("distance_to_road")
    return points.select(
        "building_id",
        "road_id",
        (F.col("height") / F.when(d < floor, F.lit(float(floor))).otherwise(d)).alias("ratio"),
        P.x_to_lon(F.col("x")).alias("lon"),
        P.y_to_lat(F.col("y")).alias("lat"),
    )
