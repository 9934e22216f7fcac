"""Distributed spatial join on a multi-level grid.

Spark has no spatial index, and a join on box overlap alone plans as a
nested loop.  This join turns overlap into an equi-join:

1. Each feature gets a *level*: the coarsest power-of-two multiple of
   ``cell_size`` is chosen so that its box spans at most ``cells_per_side``
   cells per axis.  A 20 km search box and a 10 m footprint therefore both
   explode into a handful of cells instead of thousands.
2. A pair of features is compared at the coarser of their two levels.  Each
   side emits its cells at its own level and at every *coarser* level used
   by the other side (the set of levels is tiny: at most ``MAX_LEVEL + 1``
   integers, collected once).
   Two features that are both lifted to a coarser level never meet there:
   their pair belongs to a finer level.  A third key, ``_role``, sees to it.
3. Both sides are hash-partitioned on (level, cell, role) by the equi-join.
4. A pair is kept only in the cell holding the lower-left corner of the
   overlap of the two boxes (reference-point de-duplication), so no
   ``distinct`` and no second shuffle are needed.

The result holds every pair whose boxes overlap (contact included) exactly
once; callers apply the exact geometric predicate on top.  Left, semi and
anti results must be derived from these pairs by key, never by applying
those join types to exploded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.sources.tables import cut_lineage

MAX_LEVEL = 30

Box = tuple[str, str, str, str]


def grid_level(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell_size: float, cells_per_side: int) -> Column:
    span = F.greatest(xmax - xmin, ymax - ymin)
    reach = float(cell_size) * cells_per_side
    lvl = F.when(span <= reach, F.lit(0)).otherwise(F.ceil(F.log2(span / F.lit(reach))))
    return F.least(F.greatest(lvl, F.lit(0)), F.lit(MAX_LEVEL)).cast("int")


def _levels_used(left: DataFrame | None, right: DataFrame | None) -> tuple[list[int], list[int]]:
    """Grid levels present on each side, from one small aggregate.  The
    result is bounded: levels are clamped to [0, MAX_LEVEL]."""
    parts = []
    if left is not None:
        parts.append(left.select(F.lit(0).alias("side"), F.col("_lv_l").alias("lvl")))
    if right is not None:
        parts.append(right.select(F.lit(1).alias("side"), F.col("_lv_r").alias("lvl")))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    found: tuple[list[int], list[int]] = ([], [])
    for r in both.distinct().collect():
        if r["lvl"] is not None:
            found[r["side"]].append(int(r["lvl"]))
    return sorted(found[0]), sorted(found[1])


def _explode_cells(df: DataFrame, box: Box, own: str, other_levels: Sequence[int], cell_size: float) -> DataFrame:
    xmin, ymin, xmax, ymax = (F.col(c) for c in box)
    if other_levels:
        extra = F.filter(F.array(*[F.lit(int(v)) for v in other_levels]), lambda v: v > F.col(own))
        levels = F.array_union(F.array(F.col(own)), extra)
    else:
        levels = F.array(F.col(own))
    df = df.withColumn("_lvl", F.explode(levels))
    size = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    df = df.withColumn("_cs", size)
    df = df.withColumn("_cx", F.explode(F.sequence(F.floor(xmin / F.col("_cs")), F.floor(xmax / F.col("_cs")))))
    df = df.withColumn("_cy", F.explode(F.sequence(F.floor(ymin / F.col("_cs")), F.floor(ymax / F.col("_cs")))))
    return df.drop("_cs")


def _with_roles(left: DataFrame, right: DataFrame, left_levels: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Rows at their own level meet all rows of the other side, lifted rows only
    those at their own level.  Left rows have role 0 at their own level and 1 when
    lifted; right rows have role 0, and at their own level role 1 as well if
    there are finer left rows that could be lifted to it."""
    left = left.withColumn("_role", (F.col("_lvl") != F.col("_lv_l")).cast("int"))
    finest = min(left_levels, default=MAX_LEVEL)
    meets_lifted = (F.col("_lvl") == F.col("_lv_r")) & (F.col("_lvl") > finest)
    roles = F.when(meets_lifted, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return left, right.withColumn("_role", F.explode(roles))


def _dealt_out(left: DataFrame, right: DataFrame, keys: Sequence[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_deal``, so that no key joins many more than ``most`` pairs:
    left rows of a crowded cell are dealt out evenly and meet a copy of its right rows each."""
    sizes = left.groupBy(*keys).agg(F.count("*").alias("_l")).join(right.groupBy(*keys).agg(F.count("*").alias("_r")), list(keys))
    deals = F.least(F.col("_l"), F.ceil(F.col("_l") * F.col("_r") / most)).cast("int")
    crowded = cut_lineage(sizes.select(*keys, deals.alias("_deals")).filter("_deals > 1"))
    last = F.coalesce("_deals", F.lit(1)) - 1
    row = F.xxhash64(*(c for c, kind in left.dtypes if not kind.startswith("array")))
    left = left.join(crowded, list(keys), "left").withColumn("_deal", F.pmod(row, last + 1).cast("int")).drop("_deals")
    right = right.join(crowded, list(keys), "left").withColumn("_deal", F.explode(F.sequence(F.lit(0), last))).drop("_deals")
    return left, right


def box_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_box: Box,
    right_box: Box,
    cell_size: float,
    cells_per_side: int = 8,
    left_levels: Sequence[int] | None = None,
    right_levels: Sequence[int] | None = None,
    most_pairs: int | None = None,
) -> DataFrame:
    """Every (left, right) pair whose boxes overlap, exactly once.

    Column names of the two sides must be disjoint.  Rows with a NULL box
    take no part.  ``left_levels`` / ``right_levels`` may be given when the
    caller knows them (points are always level 0); otherwise they are
    computed with one small aggregate per side.

    With ``most_pairs``, cells are counted first and those in which more pairs
    would meet are dealt out to several tasks.
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"spatial join sides share column names: {sorted(overlap)}")
    lb = [F.col(c) for c in left_box]
    rb = [F.col(c) for c in right_box]
    left = left.filter(lb[0].isNotNull() & lb[1].isNotNull() & lb[2].isNotNull() & lb[3].isNotNull())
    right = right.filter(rb[0].isNotNull() & rb[1].isNotNull() & rb[2].isNotNull() & rb[3].isNotNull())
    left = left.withColumn("_lv_l", grid_level(*lb, cell_size, cells_per_side))
    right = right.withColumn("_lv_r", grid_level(*rb, cell_size, cells_per_side))
    if left_levels is None or right_levels is None:
        found_l, found_r = _levels_used(left if left_levels is None else None, right if right_levels is None else None)
        left_levels = found_l if left_levels is None else left_levels
        right_levels = found_r if right_levels is None else right_levels
    le = _explode_cells(left, left_box, "_lv_l", right_levels, cell_size)
    re = _explode_cells(right, right_box, "_lv_r", left_levels, cell_size)
    le, re = _with_roles(le, re, left_levels)
    size = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    keep = (
        (lb[0] <= rb[2])
        & (rb[0] <= lb[2])
        & (lb[1] <= rb[3])
        & (rb[1] <= lb[3])
        & (F.col("_lvl") == F.greatest(F.col("_lv_l"), F.col("_lv_r")))
        & (F.floor(F.greatest(lb[0], rb[0]) / size) == F.col("_cx"))
        & (F.floor(F.greatest(lb[1], rb[1]) / size) == F.col("_cy"))
    )
    keys = ["_lvl", "_cx", "_cy", "_role"]
    if most_pairs is not None:
        le, re = _dealt_out(le, re, keys, most_pairs)
        keys.append("_deal")
    return le.join(re, on=keys, how="inner").filter(keep).drop(*keys, "_lv_l", "_lv_r")



def _path_cells(x0: Column, y0: Column, x1: Column, y1: Column, size: Column) -> Column:
    """array<struct<cx, cy>> of grid cells a segment passes through: the
    segment is cut into pieces no longer than half a cell and the cells of
    each piece's (slightly widened) box are taken, so a long diagonal line
    covers O(length / cell) cells instead of its whole bounding box."""
    dx, dy = x1 - x0, y1 - y0
    n = F.greatest(F.ceil(F.hypot(dx, dy) / (size / 2)), F.lit(1)).cast("int")
    eps = size * F.lit(1e-9)

    def piece(i: Column) -> Column:
        ax = F.when(i == 0, x0).otherwise(x0 + dx * i / n)
        ay = F.when(i == 0, y0).otherwise(y0 + dy * i / n)
        bx = F.when(i == n - 1, x1).otherwise(x0 + dx * (i + 1) / n)
        by = F.when(i == n - 1, y1).otherwise(y0 + dy * (i + 1) / n)
        xs = F.sequence(F.floor((F.least(ax, bx) - eps) / size), F.floor((F.greatest(ax, bx) + eps) / size))
        ys = F.sequence(F.floor((F.least(ay, by) - eps) / size), F.floor((F.greatest(ay, by) + eps) / size))
        return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), piece)))


def segment_pairs(
    lines: DataFrame,
    right: DataFrame,
    *,
    segment: tuple[str, str, str, str],
    right_box: Box,
    cell_size: float,
    cells_per_side: int = 8,
) -> DataFrame:
    """Candidate (segment, feature) pairs where the feature's box meets the
    cells along the segment and the two boxes overlap.

    Features keep their own grid level; each segment emits the cells along
    its path at every level the features use.  A pair can meet in several
    cells, so callers de-duplicate after the exact test (on the few pairs
    that pass it)."""
    overlap = set(lines.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"spatial join sides share column names: {sorted(overlap)}")
    x0, y0, x1, y1 = (F.col(c) for c in segment)
    rb = [F.col(c) for c in right_box]
    lines = lines.filter(x0.isNotNull() & y0.isNotNull() & x1.isNotNull() & y1.isNotNull())
    right = right.filter(rb[0].isNotNull() & rb[1].isNotNull() & rb[2].isNotNull() & rb[3].isNotNull())
    right = right.withColumn("_lv_r", grid_level(*rb, cell_size, cells_per_side))
    _, levels = _levels_used(None, right)
    re = _explode_cells(right, right_box, "_lv_r", [], cell_size).drop("_lv_r")
    le = lines.withColumn("_lvl", F.explode(F.array(*[F.lit(int(v)) for v in levels]) if levels else F.array().cast("array<int>")))
    size = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("_lvl"))
    le = le.withColumn("_c", F.explode(_path_cells(x0, y0, x1, y1, size)))
    le = le.withColumn("_cx", F.col("_c.cx")).withColumn("_cy", F.col("_c.cy")).drop("_c")
    keep = (F.least(x0, x1) <= rb[2]) & (rb[0] <= F.greatest(x0, x1)) & (F.least(y0, y1) <= rb[3]) & (rb[1] <= F.greatest(y0, y1))
    return le.join(re, on=["_lvl", "_cx", "_cy"], how="inner").filter(keep).drop("_lvl", "_cx", "_cy")
