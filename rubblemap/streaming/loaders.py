"""Structured Streaming versions of the two loaders.

New source files are picked up as they arrive and each micro-batch goes
through the same filter, cleaning and parsing as the batch loaders.  Every
attempt at a batch is written to its own ``batch_id=<n>/attempt=<t>``
folder and readers keep the newest attempt per batch, so when a query
restarts from its checkpoint and replays the last uncommitted batch, the
replay supersedes the earlier attempt instead of adding rows twice.  Ids are ``batch_id * 2**40 + n`` with ``n``
numbered inside the batch, unique across batches without any shared
counter.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.operators.ids import number_stored_rows
from rubblemap.operators.overlay import intersecting_pairs
from rubblemap.operators.roads import MERCATOR_CELL
from rubblemap.sources import footprints as FP
from rubblemap.sources import places as PL
from rubblemap.sources.tables import TableStore, stored

BATCH_ID_SPACE = 1 << 40


def _batch_start(batch_id: int) -> int:
    return int(batch_id) * BATCH_ID_SPACE


def _write_batch(df: DataFrame, store: TableStore, target: str, batch_id: int) -> None:
    """Each attempt at a batch goes to its own folder; readers keep the
    newest attempt per batch, so a replay after a restart replaces the
    batch without deleting anything."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{store.path(target)}/batch_id={int(batch_id)}/attempt={attempt}")


def _checkpoint(store: TableStore, target: str) -> str:
    """The stream's progress lies beside its target, where a new application
    finds it again."""
    return f"{store.path(target)}_progress"


def files_of(folder: str, table: str) -> str:
    """A file-source pattern that matches the stored table ``<table>.parquet``
    only, be it a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{table}[.]parquet"


def places_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PL.PLACES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_places_stream(
    spark: SparkSession, source: str, store: TableStore, target: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Start the place stream from ``source`` into ``target``.  With
    ``available_now`` it stops once every file present has been loaded."""

    def load(batch: DataFrame, batch_id: int) -> None:
        cleaned = PL.clean_places(PL.filter_bbox(batch))
        rows = number_stored_rows(stored(cleaned), start=_batch_start(batch_id))
        rows = rows.select("id", *PL.PLACE_COLUMNS, F.col("longitude").alias("x"), F.col("latitude").alias("y"))
        _write_batch(rows, store, target, batch_id)

    writer = places_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(load).option(
        "checkpointLocation", _checkpoint(store, target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_footprints_stream(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    buildings_prepared: DataFrame,
    store: TableStore,
    target: str,
    location: str = "Turkey",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream footprint lines (Parquet files with url, line_no, body) into
    ``target``; manifest and mapped buildings are static.  Lines that do not
    parse go to ``{target}_quarantine``, partitioned by batch as well."""
    selected = FP.select_manifest(manifest, location)
    reader = spark.readStream.schema("url string, line_no long, body string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def load(batch: DataFrame, batch_id: int) -> None:
        staged = store.replace(FP.stage_rows(batch, selected), f"{target}_stage_{int(batch_id)}")
        _write_batch(FP.quarantined(staged), store, target + "_quarantine", batch_id)
        staged = number_stored_rows(FP.usable(staged), start=_batch_start(batch_id))
        hits = intersecting_pairs(staged, "f_", "f_key", buildings_prepared, "b_", "b_id", MERCATOR_CELL).select("f_key").distinct()
        flagged = staged.join(hits.withColumn("__hit", F.lit(True)), on="f_key", how="left").withColumn(
            "osm", F.coalesce(F.col("__hit"), F.lit(False))
        )
        _write_batch(flagged.select("id", "url", "line_no", "osm", "area", "geom"), store, target, batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", _checkpoint(store, target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_target(store: TableStore, target: str) -> DataFrame:
    """The streamed target: the newest attempt of every batch."""
    rows = store.spark.read.parquet(store.path(target))
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(newest, on=["batch_id", "attempt"], how="left_semi").drop("batch_id", "attempt")
