"""Buildings that were digitised more than once.

Two footprints are duplicates if they share at least half of the area that they
cover together.  Duplicates of duplicates form one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.functions.overlap import crosses_itself, overlap_area, ring_overlap_area, winding
from rubblemap.operators.components import connected_components
from rubblemap.operators.roads import MERCATOR_CELL
from rubblemap.operators.spatial_join import box_pairs
from rubblemap.sources.tables import stored

ROUNDING = 1e-9  # areas that differ by this share count as equal
SHAPE = ["id", "segs", "area", "xmin", "ymin", "xmax", "ymax"]
TURNS = "turns"  # which way a single ring runs


def _shared_enough(shared: Column, a: Column, b: Column) -> Column:
    """shared >= (a + b - shared) / 2"""
    return 3 * shared >= (a + b) * (1 - ROUNDING)


def duplicate_pairs(shapes: DataFrame) -> DataFrame:
    """(a, b), a < b, of the distinct ``shapes`` (columns SHAPE and TURNS) that are duplicates."""

    def side(prefix: str) -> DataFrame:
        return shapes.select(*(F.col(c).alias(prefix + c) for c in [*SHAPE, TURNS]))

    boxes = [tuple(prefix + c for c in SHAPE[3:]) for prefix in ("a_", "b_")]
    pairs = box_pairs(side("a_"), side("b_"), left_box=boxes[0], right_box=boxes[1], cell_size=MERCATOR_CELL)
    width = F.least("a_xmax", "b_xmax") - F.greatest("a_xmin", "b_xmin")
    height = F.least("a_ymax", "b_ymax") - F.greatest("a_ymin", "b_ymin")
    a, b = F.col("a_area"), F.col("b_area")
    # The boxes and the smaller footprint bound what can be shared.
    possible = _shared_enough(F.least(width * height, a, b), a, b)
    near = pairs.filter(F.col("a_id") < F.col("b_id")).filter(possible)
    segs, turns = (F.col("a_segs"), F.col("b_segs")), F.col("a_turns") * F.col("b_turns")
    shared = F.when(turns.isNotNull(), turns * ring_overlap_area(*segs)).otherwise(overlap_area(*segs))
    return near.filter(_shared_enough(shared, a, b)).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def duplicate_groups(bld: DataFrame) -> DataFrame:
    """(id, keep_id) for each prepared building (``b_`` columns): the lowest id of
    its group, or its own id without a duplicate.

    Footprints that are unusable, cross themselves or have no area have no duplicate.
    Equal footprints are compared once, however many there are."""
    usable = bld.filter(F.col("b_poly") & (F.col("b_area") > 0))
    columns = [F.first(f"b_{c}").alias(c) for c in SHAPE[2:]]
    shapes = usable.groupBy(F.col("b_segs").alias("segs")).agg(F.min("b_id").alias("id"), *columns)
    shapes = stored(shapes.filter(~crosses_itself(F.col("segs"))).withColumn(TURNS, winding(F.col("segs"))))
    groups = connected_components(duplicate_pairs(shapes))
    named = shapes.join(groups, shapes.id == groups.node, "left").select("segs", F.coalesce("component", "id").alias("keep_id"))
    # Hashes first, since long lists are slow to sort by.
    same = (F.xxhash64("b_segs") == F.xxhash64("segs")) & (F.col("b_segs") == F.col("segs"))
    found = bld.select("b_id", "b_segs").join(named, same, "left")
    return found.select(F.col("b_id").alias("id"), F.coalesce("keep_id", "b_id").alias("keep_id"))
