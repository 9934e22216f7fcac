"""Distances from buildings to all roads within their reach.

A very tall building can reach every road for kilometres, so pairs are many and each
must be cheap.  Neighbouring buildings of like reach are packed into one row, and so are
neighbouring roads.  The grid join pairs packs whose boxes overlap, and each task
measures all pairs of two packs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.operators.spatial_join import box_pairs, grid_level

PACKED = 64  # buildings or roads in one row, about
MOST_PACKS = 2_000  # pairs of packs that one task measures in a crowded grid cell
AT_ONCE = 200_000  # pairs that a task holds at once
SHAPE = ("xmin", "ymin", "xmax", "ymax", "poly", "segs")
FOUND = "building_id long, road_id long, distance_to_road double, centroid_distance double, x double, y double, height double, cx double, cy double"


def _packs(rows: DataFrame, item: Column, box: tuple[Column, ...], key: str, out: str, cell_size: float) -> DataFrame:
    """Neighbouring ``rows`` of like size as one row each: the list ``out`` of their
    ``item`` and its box ``{out}0`` to ``{out}3``."""
    sides = [f"{out}{i}" for i in range(4)]
    level = grid_level(*box, cell_size, 2)
    size = F.pow(F.lit(2.0), level) * cell_size
    cell = {"_level": level, "_x": F.floor(box[0] / size), "_y": F.floor(box[1] / size)}
    columns = dict(zip(sides, box)) | cell | {"_key": F.col(key), "_item": item}
    rows = rows.filter(box[0].isNotNull()).select(*[c.alias(n) for n, c in columns.items()])
    parts = rows.groupBy(*cell).agg(F.ceil(F.count("*") / PACKED).alias("_parts")).filter("_parts > 1")
    part = F.pmod(F.xxhash64("_key"), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(parts, list(cell), "left").withColumn("_part", part)
    ends = [(F.min if i < 2 else F.max)(s).alias(s) for i, s in enumerate(sides)]
    return dealt.groupBy(*cell, "_part").agg(F.collect_list("_item").alias(out), *ends).drop(*cell, "_part")


class _Items:
    """The items of all packs in a batch, and their edges, as flat arrays."""

    def __init__(self, packs: pa.ListArray):
        self.many = packs.value_lengths().to_numpy()
        self.first = np.cumsum(self.many) - self.many
        items = packs.flatten()
        segs = items.field("segs")
        self.edges = segs.value_lengths().to_numpy()
        self.edge = np.cumsum(self.edges) - self.edges
        self.at = [segs.flatten().field(k).to_numpy() for k in range(4)]
        names = [f.name for f in items.type if f.name != "segs"]
        self.of = {n: items.field(n).to_numpy(zero_copy_only=False) for n in names}


def _counted(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For n = [2, 3]: [0, 0, 1, 1, 1] and [0, 1, 0, 1, 2]."""
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) - (np.cumsum(n) - n)[owner]


def _nearest(px, py, ax, ay, bx, by):
    """The point of each edge nearest to px, py."""
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    r = ((px - ax) * dx + (py - ay) * dy) / np.where(length > 0, length, 1.0)
    r = np.where(length > 0, r, 0.0)
    # On an upright or level edge the free coordinate is the point's own.
    x = np.where(r <= 0, ax, np.where(r >= 1, bx, np.where(dx == 0, ax, np.where(dy == 0, px, ax + r * dx))))
    y = np.where(r <= 0, ay, np.where(r >= 1, by, np.where(dy == 0, ay, np.where(dx == 0, py, ay + r * dy))))
    return x, y


def _apart(px, py, ax, ay, dx, dy, length):
    """Squared distance from px, py to the edge from ax, ay along dx, dy."""
    ox, oy = px - ax, py - ay
    r = np.clip((ox * dx + oy * dy) / length, 0.0, 1.0)
    ox -= r * dx
    oy -= r * dy
    return ox * ox + oy * oy


def _turn(s, px, py):
    return np.sign((s[2] - s[0]) * (py - s[1]) - (s[3] - s[1]) * (px - s[0]))


def _holds(s, px, py):
    return (px >= np.minimum(s[0], s[2])) & (px <= np.maximum(s[0], s[2])) & (py >= np.minimum(s[1], s[3])) & (py <= np.maximum(s[1], s[3]))


def _cross(s, t):
    """Closed edges share a point."""
    o = _turn(s, t[0], t[1]), _turn(s, t[2], t[3]), _turn(t, s[0], s[1]), _turn(t, s[2], s[3])
    touch = ((o[0] == 0) & _holds(s, t[0], t[1])) | ((o[1] == 0) & _holds(s, t[2], t[3]))
    touch |= ((o[2] == 0) & _holds(t, s[0], s[1])) | ((o[3] == 0) & _holds(t, s[2], s[3]))
    return (o[0] * o[1] < 0) & (o[2] * o[3] < 0) | touch


def _inside(px, py, s, point):
    """For each pair of point and edge: whether the polygon that the edges of the
    ``point`` (a number) make holds it."""
    over = ((s[1] > py) != (s[3] > py)) & (((px - s[0]) * (s[3] - s[1]) - (s[2] - s[0]) * (py - s[1])) * (s[3] - s[1]) < 0)
    return (np.bincount(point, weights=over) % 2 == 1)[point]


def _distances(b: _Items, r: _Items, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Planar distance of buildings ``i`` and roads ``j``, 0 if they share a point."""
    nb, nr = b.edges[i], r.edges[j]
    pair, q = _counted(nb * nr)
    e, f = np.divmod(q, nr[pair])
    s, t = [c[b.edge[i][pair] + e] for c in b.at], [c[r.edge[j][pair] + f] for c in r.at]
    sx, sy, tx, ty = s[2] - s[0], s[3] - s[1], t[2] - t[0], t[3] - t[1]
    sl, tl = sx * sx + sy * sy, tx * tx + ty * ty
    sl[sl == 0], tl[tl == 0] = 1.0, 1.0
    # Each corner of a building starts an edge, since its rings are closed.
    least = _apart(s[0], s[1], t[0], t[1], tx, ty, tl)
    for px, py in ((t[0], t[1]), (t[2], t[3])):
        np.minimum(least, _apart(px, py, s[0], s[1], sx, sy, sl), out=least)
    away = np.sqrt(np.minimum.reduceat(least, np.cumsum(nb * nr) - nb * nr))
    p, o = b.of, r.of
    close = (p["xmin"][i] <= o["xmax"][j]) & (o["xmin"][j] <= p["xmax"][i]) & (p["ymin"][i] <= o["ymax"][j]) & (o["ymin"][j] <= p["ymax"][i])
    k = np.flatnonzero(close[pair])
    if len(k):
        pair, e, f, s, t = pair[k], e[k], f[k], [c[k] for c in s], [c[k] for c in t]
        meet = _cross(s, t)
        meet |= p["poly"][i][pair] & _inside(t[0], t[1], s, (np.cumsum(nr) - nr)[pair] + f)
        meet |= o["poly"][j][pair] & _inside(s[0], s[1], t, (np.cumsum(nb) - nb)[pair] + e)
        away[pair[meet]] = 0.0
    return away


def _facing(b: _Items, r: _Items, i: np.ndarray, j: np.ndarray, radius: float) -> pa.RecordBatch:
    """The rows of FOUND for buildings ``i`` and roads ``j``."""
    p = b.of
    pair, f = _counted(r.edges[j])
    px, py = p["cx"][i][pair], p["cy"][i][pair]
    x, y = _nearest(px, py, *[c[r.edge[j][pair] + f] for c in r.at])
    d = np.hypot(px - x, py - y)
    least = np.minimum.reduceat(d, np.cumsum(r.edges[j]) - r.edges[j])
    best = np.flatnonzero(d == least[pair])
    best = best[np.diff(pair[best], prepend=-1) > 0]  # the first edge, if several are equally near
    near = least <= radius
    i, j, d, x, y = i[near], j[near], least[near], x[best][near], y[best][near]
    away = _distances(b, r, i, j) if len(i) else d
    ok = away <= p["height"][i]
    i, j = i[ok], j[ok]
    columns = [p["id"][i], r.of["id"][j], away[ok], d[ok], x[ok], y[ok], p["height"][i], p["cx"][i], p["cy"][i]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in FOUND.split(", ")])


def _building(box: tuple[str, str, str, str]) -> Column:
    reach = [F.col(c).alias(f"g{k}") for k, c in enumerate(box)]
    own = {"b_id": "id", "b_cx": "cx", "b_cy": "cy"} | {f"b_{c}": c for c in SHAPE}
    return F.struct(*[F.col(c).alias(n) for c, n in own.items()], F.col("b_height").cast("double").alias("height"), *reach)


def _road() -> Column:
    return F.struct(F.col("r_id").alias("id"), *[F.col(f"r_{c}").alias(c) for c in SHAPE])


def _measured(packs: DataFrame, radius: float) -> DataFrame:
    """The rows of FOUND for every building in ``b`` and road in ``r`` of the same row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b, r = _Items(batch.column("b")), _Items(batch.column("r"))
            ends = np.cumsum(b.many.astype("int64") * r.many)
            start = 0
            while start < len(ends):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + AT_ONCE, side="right")))
                row, q = _counted(np.diff(ends[start:stop], prepend=done))
                i, j = np.divmod(q, r.many[start:stop][row])
                i, j = i + b.first[start:stop][row], j + r.first[start:stop][row]
                p, o = b.of, r.of
                k = (p["g0"][i] <= o["xmax"][j]) & (o["xmin"][j] <= p["g2"][i]) & (p["g1"][i] <= o["ymax"][j]) & (o["ymin"][j] <= p["g3"][i])
                if k.any():
                    yield _facing(b, r, i[k], j[k], radius)
                start = stop

    return packs.select("b", "r").mapInArrow(measure, FOUND)


def facing_points(pairs: DataFrame, box: tuple[str, str, str, str], radius: float) -> DataFrame:
    """Pairs of a prepared building and road no farther apart than the building is tall,
    with both distances and the road point nearest to the centroid, unless that is
    farther from it than ``radius``.  ``box`` is where a building looks for roads."""
    return _measured(pairs.select(F.array(_building(box)).alias("b"), F.array(_road()).alias("r")), radius)


def roads_in_reach(bld: DataFrame, rds: DataFrame, box: tuple[str, str, str, str], cell_size: float) -> DataFrame:
    """What :func:`facing_points` gives, at any radius, for all prepared buildings and roads."""
    blocks = _packs(bld, _building(box), tuple(F.col(c) for c in box), "b_id", "b", cell_size)
    tiles = _packs(rds, _road(), tuple(F.col(f"r_{c}") for c in SHAPE[:4]), "r_id", "r", cell_size)
    sides = [tuple(f"{s}{i}" for i in range(4)) for s in "br"]
    packs = box_pairs(blocks, tiles, left_box=sides[0], right_box=sides[1], cell_size=cell_size, most_pairs=MOST_PACKS)
    return _measured(packs, float("inf"))
