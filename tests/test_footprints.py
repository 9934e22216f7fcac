"""Footprint lines parsed by Spark against Python's json module."""

from __future__ import annotations

import json
import os
from collections import Counter

from rubblemap.plans import ingest


def _valid(body):
    try:
        f = json.loads(body)
    except (ValueError, TypeError):
        return None
    g = f.get("geometry") if isinstance(f, dict) else None
    if not isinstance(g, dict) or g.get("type") not in ("Polygon", "MultiPolygon"):
        return None
    polys = [g.get("coordinates")] if g["type"] == "Polygon" else g.get("coordinates")
    if not isinstance(polys, list) or not polys:
        return None
    pts = []
    for poly in polys:
        if not isinstance(poly, list) or not poly:
            return None
        for ring in poly:
            if not isinstance(ring, list) or len(ring) < 4:
                return None
            for p in ring:
                if not isinstance(p, list) or len(p) < 2 or not all(isinstance(v, (int, float)) for v in p[:2]):
                    return None
                pts.append(p)
    kind = "polygon" if g["type"] == "Polygon" else "multipolygon"
    xs = [float(p[0]) for p in pts]
    ys = [float(p[1]) for p in pts]
    return kind, len(polys), min(xs), min(ys), max(xs), max(ys)


def test_read_footprints_matches_json(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = spark.read.parquet(f"{folder}/footprint_lines.parquet").collect()
    manifest = spark.read.parquet(f"{folder}/dataset_links.parquet").collect()
    listed = Counter(m["Url"] for m in manifest if m["Location"] == "Turkey")
    want = Counter()
    for ln in lines:
        v = _valid(ln["body"])
        if v is not None and ln["url"] in listed:
            want[(ln["url"], ln["line_no"], *v)] += listed[ln["url"]]
    got = Counter(
        (r["url"], r["line_no"], r["kind"], r["n_parts"], r["xmin"], r["ymin"], r["xmax"], r["ymax"])
        for r in ingest.read_footprints_job(spark, folder).collect()
    )
    assert got == want
