"""Brute-force answers computed with JTS, the geometry library bundled with
Spark, pair by pair on the driver.  Only for small test tables."""

from __future__ import annotations

import math
import re

R = 6378137.0
_PAIR = re.compile(r"(-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)\s+(-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)")


def to_mercator(wkt):
    def conv(m):
        lon, lat = float(m.group(1)), float(m.group(2))
        return f"{R * math.radians(lon)!r} {R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))!r}"

    return None if wkt is None else _PAIR.sub(conv, wkt)


def to_geographic(wkt):
    def conv(m):
        x, y = float(m.group(1)), float(m.group(2))
        return f"{math.degrees(x / R)!r} {math.degrees(2 * math.atan(math.exp(y / R)) - math.pi / 2)!r}"

    return None if wkt is None else _PAIR.sub(conv, wkt)


EXCLUDED_DEFAULT = {"cyclewayfootwaypedestriansteps", ""}


class Jts:
    def __init__(self, spark):
        self.jts = spark.sparkContext._jvm.org.locationtech.jts
        self.reader = self.jts.io.WKTReader()
        self.factory = self.jts.geom.GeometryFactory()

    def read(self, wkt):
        if wkt is None:
            return None
        try:
            g = self.reader.read(wkt)
        except Exception:
            return None
        return None if g.isEmpty() else g

    def point(self, x, y):
        return self.factory.createPoint(self.jts.geom.Coordinate(float(x), float(y)))

    def closest(self, geom, x, y):
        pts = self.jts.operation.distance.DistanceOp(geom, self.point(x, y)).nearestPoints()
        return pts[0].getX(), pts[0].getY()


def _env(g):
    e = g.getEnvelopeInternal()
    return e.getMinX(), e.getMinY(), e.getMaxX(), e.getMaxY()


def eligible(row, excluded=EXCLUDED_DEFAULT):
    name = row["name"]
    return (
        row["class"] == "highway"
        and row["highway"] is not None
        and row["highway"] not in excluded
        and row["tunnel"] == 0
        and row["bridge"] == 0
        and name is not None
        and "tünel" not in name.lower()
    )


def candidates(j: Jts, buildings, roads):
    """{(building_id, road_id): (distance, centroid_distance)} by brute force."""
    rds = [(r["id"], j.read(r["geom"])) for r in roads if eligible(r)]
    rds = [(i, g, _env(g)) for i, g in rds if g is not None]
    out = {}
    for b in buildings:
        h = b["height"]
        if h is None or math.isnan(h) or h < 0 or math.isinf(h):
            continue
        g = j.read(b["geom"])
        if g is None or g.getArea() == 0:
            continue
        c = g.getCentroid()
        bx0, by0, bx1, by1 = _env(g)
        for rid, rg, (rx0, ry0, rx1, ry1) in rds:
            if rx0 > bx1 + h or rx1 < bx0 - h or ry0 > by1 + h or ry1 < by0 - h:
                continue
            d = g.distance(rg)
            if d <= h:
                out[(b["id"], rid)] = (d, rg.distance(c))
    return out


def road_points(j: Jts, buildings, roads):
    """{(building_id, road_id): (x, y, height, distance, cx, cy)} of the two roads nearest to each building."""
    shapes = {r["id"]: j.read(r["geom"]) for r in roads}
    heights = {b["id"]: b["height"] for b in buildings}
    centres = {b["id"]: j.read(b["geom"]) for b in buildings}
    by_building = {}
    for (b, r), (d, near) in candidates(j, buildings, roads).items():
        by_building.setdefault(b, []).append((near, r, d))
    out = {}
    for b, found in by_building.items():
        c = centres[b].getCentroid()
        for _, r, d in sorted(found)[:2]:
            x, y = j.closest(shapes[r], c.getX(), c.getY())
            out[b, r] = (x, y, heights[b], d, c.getX(), c.getY())
    return out


def blocked(j: Jts, points, buildings):
    """Keys of the road points whose line to the building's centroid meets another building."""
    shapes = [(b["id"], j.read(b["geom"])) for b in buildings]
    shapes = [(i, g, _env(g)) for i, g in shapes if g is not None]
    out = set()
    for key, (x, y, _, _, cx, cy) in points.items():
        line = j.read(f"LINESTRING ({x!r} {y!r}, {cx!r} {cy!r})")
        x0, x1, y0, y1 = min(x, cx), max(x, cx), min(y, cy), max(y, cy)
        near = (g for _, g, e in shapes if e[0] <= x1 and e[2] >= x0 and e[1] <= y1 and e[3] >= y0)
        if sum(g.intersects(line) for g in near) > 1:
            out.add(key)
    return out
