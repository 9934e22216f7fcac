"""Streaming loaders: a restart on the same checkpoint picks up only the
new files, and the target ends equal to the batch load."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from rubblemap.plans import ingest, streams
from rubblemap.sources import places as PL
from rubblemap.sources.tables import TableStore
from rubblemap.streaming import loaders as S


def _key(r):
    return (r["fsq_place_id"], r["name"], r["x"], r["y"])


def test_place_stream_restart_loads_each_file_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    src = PL.scan_places(spark, f"{folder}/places.parquet").withColumn("__part", F.abs(F.hash("fsq_place_id")) % 4)
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = [src.filter(F.col("__part") == i).drop("__part") for i in range(4)]
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(f"{incoming}/part{i}")
    store = TableStore(spark, spark.conf.get("rubblemap.table_root") + "/stream_restart")
    pattern = f"{incoming}/part*/*.parquet"
    S.run_places_stream(spark, pattern, store, "places", max_files_per_trigger=1).awaitTermination()
    first = S.read_target(store, "places").count()
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(f"{incoming}/part{i}")
    S.run_places_stream(spark, pattern, store, "places", max_files_per_trigger=1).awaitTermination()
    streamed = S.read_target(store, "places").collect()
    batch = ingest.load_places(PL.scan_places(spark, f"{folder}/places.parquet")).collect()
    assert 0 < first < len(streamed)
    assert Counter(map(_key, streamed)) == Counter(map(_key, batch))
    assert len({r["id"] for r in streamed}) == len(streamed)


def test_streamed_footprints_equal_the_batch_load(spark, small_dir):
    def loaded(rows):
        assert len({r["id"] for r in rows}) == len(rows) > 0
        return Counter((r["url"], r["line_no"], r["osm"], r["area"]) for r in rows)

    streamed = streams.ingest_footprints_stream_job(spark, small_dir).collect()
    assert loaded(streamed) == loaded(ingest.ingest_footprints_job(spark, small_dir).collect())
