"""Merging a release of places that was loaded on its own."""

from __future__ import annotations

from datetime import date

from rubblemap.plans import ingest
from rubblemap.sources.tables import TableStore

COLUMNS = "id long, fsq_place_id string, date_refreshed date, name string, x double"


def test_release_gets_ids_of_its_own_and_a_second_merge_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old, new = date(2020, 1, 1), date(2025, 1, 1)
    store.replace(spark.createDataFrame([(0, "a", old, "A", 1.0), (1, "b", old, "B", 2.0), (2, "d", None, None, None)], COLUMNS), "places")
    release = spark.createDataFrame([(0, "b", new, "B2", 3.0), (1, "c", new, "C", 4.0), (2, "c", new, "C", 4.0), (3, "a", old, "A", 1.0)], COLUMNS)
    once = sorted(map(tuple, ingest.upsert_release(store, "places", release).collect()))
    assert once == [(0, "a", old, "A", 1.0), (2, "d", None, None, None), (3, "b", new, "B2", 3.0), (4, "c", new, "C", 4.0)]
    assert sorted(map(tuple, ingest.upsert_release(store, "places", release).collect())) == once
