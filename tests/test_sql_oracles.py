"""Queries that plain SQL can state, checked against DuckDB over the same
tables (views named after the tables)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from rubblemap.operators.roads import ELIGIBLE_ROADS_SQL
from rubblemap.operators.zones import SELECT_ZONES_SQL
from rubblemap.plans import blockage, ingest, zones
from rubblemap.sources.footprints import SELECT_MANIFEST_SQL
from rubblemap.sources.places import CLEAN_PLACES_SQL, FILTER_BBOX_SQL, PLACES_TO_POINTS_SQL, SCAN_PLACES_SQL

CASES = [
    ("eligible_roads", ELIGIBLE_ROADS_SQL, blockage.eligible_roads_job),
    ("filter_bbox", FILTER_BBOX_SQL, ingest.filter_bbox_job),
    ("clean_places", CLEAN_PLACES_SQL, ingest.clean_places_job),
    ("places_to_points", PLACES_TO_POINTS_SQL, ingest.places_to_points_job),
    ("scan_places", SCAN_PLACES_SQL, ingest.scan_places_job),
    ("select_manifest", SELECT_MANIFEST_SQL, ingest.select_manifest_job),
    ("select_zones", SELECT_ZONES_SQL, zones.select_zones_job),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("roads", "places", "dataset_links", "admin_areas"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, sql, job, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, path).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(path, sql)), key=repr)
    assert got == want
