"""Intersection pairs between two prepared layers.

A *prepared* layer carries, under a column prefix, the predicate arrays and
box written by :func:`rubblemap.sources.layers.prepare`.  Both layers must
be in the same coordinate system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rubblemap.functions import geometry as G
from rubblemap.operators.spatial_join import box_pairs

SHAPE_KEYS = ("segs", "firsts", "verts", "poly", "xmin", "ymin", "xmax", "ymax")


def shape_columns(prefix: str) -> list[str]:
    return [f"{prefix}{k}" for k in SHAPE_KEYS]


def intersecting_pairs(
    left: DataFrame,
    left_prefix: str,
    left_key: str,
    right: DataFrame,
    right_prefix: str,
    right_key: str,
    cell_size: float,
) -> DataFrame:
    """(left_key, right_key) for every pair of geometries that intersect
    (boundary contact included), each pair once."""
    lcols = [left_key, *shape_columns(left_prefix)]
    rcols = [right_key, *shape_columns(right_prefix)]
    pairs = box_pairs(
        left.select(*lcols),
        right.select(*rcols),
        left_box=tuple(f"{left_prefix}{k}" for k in ("xmin", "ymin", "xmax", "ymax")),
        right_box=tuple(f"{right_prefix}{k}" for k in ("xmin", "ymin", "xmax", "ymax")),
        cell_size=cell_size,
    )
    return pairs.filter(G.intersects(G.shape_of(left_prefix), G.shape_of(right_prefix))).select(left_key, right_key)
