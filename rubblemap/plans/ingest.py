"""Loaders for points of interest and machine-detected footprints.

Both loaders are single scan-filter-project plans that append to a target
table; ids follow the partitions or files that rows lie in, so no row moves to get one.  The footprint loader records which files are
complete in the target, so a stopped run can be resumed without loading any
file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubblemap.functions import wkt as W
from rubblemap.operators.ids import number_rows, number_stored_rows
from rubblemap.operators.overlay import intersecting_pairs
from rubblemap.operators.roads import MERCATOR_CELL
from rubblemap.plans.blockage import dataset_store, prepared_buildings
from rubblemap.sources import footprints as FP
from rubblemap.sources import places as PL
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import TableStore

# Country whose files the footprint loader selects by default.
DEFAULT_LOCATION = "Turkey"

FOOTPRINT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("osm", T.BooleanType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("geom", T.StringType()),
    ]
)
FOOTPRINT_COLUMNS = [f.name for f in FOOTPRINT_SCHEMA.fields]


# ------------------------------------------------------------------ places


def load_places(places: DataFrame, start: int | F.Column = 0) -> DataFrame:
    """Box filter, cleaning, ids from ``start`` and the EPSG:4326 point.
    One row per surviving input row; repeated rows stay.  Ids are unique, not
    dense; storing the result fixes them."""
    cleaned = PL.clean_places(PL.filter_bbox(places.select(*PL.PLACE_COLUMNS)))
    with_ids = number_rows(cleaned, out="id", start=start)
    return with_ids.select("id", *PL.PLACE_COLUMNS, F.col("longitude").alias("x"), F.col("latitude").alias("y"))


def ingest_places(places: DataFrame, store: TableStore, target: str) -> DataFrame:
    """Append the loaded places to ``target`` (created if missing), with ids
    above those already there, and return the target."""
    rows = load_places(places, start=_current_max_id(store, target) + 1)
    return store.append(rows, target, PL.LOADED_PLACES_SCHEMA)


def ingest_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = dataset_store(spark, data_dir)
    src = PL.scan_places(spark, f"{data_dir.rstrip('/')}/places.parquet")
    return ingest_places(src, store, store.unique_name("places_loaded"))


def scan_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.scan_places(spark, f"{data_dir.rstrip('/')}/places.parquet")


def filter_bbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.filter_bbox(scan_places_job(spark, data_dir)).select("fsq_place_id", "name", "latitude", "longitude", "country")


def clean_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.clean_places(scan_places_job(spark, data_dir))


def places_to_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.places_to_points(scan_places_job(spark, data_dir)).select("fsq_place_id", "x", "y", "srid")


def zone_place_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from rubblemap.operators.zones import zone_place_count
    from rubblemap.plans.zones import prepared_zones

    store = dataset_store(spark, data_dir)
    loaded = load_places(scan_places_job(spark, data_dir))
    zp = prepared_zones(read_table(spark, data_dir, "admin_areas"), store)
    return zone_place_count(zp, loaded)


def upsert_release(store: TableStore, target: str, release: DataFrame) -> DataFrame:
    """Merge a release of loaded places into ``target`` in one rewrite: one
    current row per place id (see :func:`rubblemap.sources.places.upsert_places`).
    Places that the release adds or renews get ids above those in ``target``."""
    above = release.withColumn("id", F.col("id") + (_current_max_id(store, target) + 1))
    merged = PL.upsert_places(store.read(target), above)
    return store.rewrite(merged, target)


# ------------------------------------------------------------------ footprints


def stage_footprints(
    lines: DataFrame, manifest: DataFrame, store: TableStore, name: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Parse the lines of the selected files into EPSG:3857 footprint rows
    (url, line_no, area, geom WKT, predicate arrays) stored as ``name``;
    lines that do not parse go to ``{name}_quarantine`` with url and line_no."""
    staged = store.replace(FP.stage_rows(lines, FP.select_manifest(manifest, location)), name)
    store.replace(FP.quarantined(staged), f"{name}_quarantine")
    return FP.usable(staged)


def flag_staged(staged: DataFrame, bld: DataFrame) -> DataFrame:
    """``osm`` = the staged footprint meets at least one mapped building."""
    hits = intersecting_pairs(staged, "f_", "f_key", bld, "b_", "b_id", MERCATOR_CELL).select("f_key").distinct()
    flagged = staged.join(hits.withColumn("__hit", F.lit(True)), on="f_key", how="left")
    return flagged.withColumn("osm", F.coalesce(F.col("__hit"), F.lit(False)))


def _current_max_id(store: TableStore, name: str) -> int:
    if not store.exists(name):
        return -1
    top = store.read(name).agg(F.max("id")).first()[0]
    return -1 if top is None else int(top)


def load_footprint_files(
    lines: DataFrame, manifest: DataFrame, bld: DataFrame, store: TableStore, target: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Load every line of the selected files into ``target`` (created when
    missing): parse and stage them, flag overlap with mapped buildings, give
    ids above those already in the target, append, and record which files
    the target now holds completely."""
    staged = stage_footprints(lines, manifest, store, f"{target}_stage", location)
    rows = flag_staged(number_stored_rows(staged, start=_current_max_id(store, target) + 1), bld)
    store.append(rows.select(*FOOTPRINT_COLUMNS), target, FOOTPRINT_SCHEMA)
    expected = staged.groupBy("url").agg(F.count(F.lit(1)).alias("expected"))
    record_complete_files(store, target, _selected_urls(manifest, location).join(expected, on="url", how="left"))
    return store.read(target)


def load_listed_footprints(
    spark: SparkSession, manifest_csv: str, bld: DataFrame, store: TableStore, target: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Load the files that a manifest CSV lists for ``location`` into ``target``,
    reading them from the paths it gives (see :func:`load_footprint_files`)."""
    manifest = FP.read_manifest_csv(spark, manifest_csv)
    lines = FP.read_listed_files(spark, FP.select_manifest(manifest, location))
    return load_footprint_files(lines, manifest, bld, store, target, location)


def footprint_file_report(
    spark: SparkSession, manifest_csv: str, store: TableStore, target: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """What each file gave to a load by :func:`load_listed_footprints` into a new
    ``target``: how often the manifest lists it, its lines (blank ones too), and
    how many of them were loaded and rejected."""
    listed = FP.select_manifest(FP.read_manifest_csv(spark, manifest_csv), location)
    listed = listed.groupBy(F.col("Url").alias("url")).agg(F.count(F.lit(1)).alias("listed"))
    # A file that is listed several times was staged as often.
    staged = store.read(f"{target}_stage").groupBy("url").agg(F.count(F.lit(1)).alias("all"), F.count("f_xmin").alias("good"))
    found = listed.join(staged, on="url", how="left").fillna(0, ["all", "good"])
    lines, loaded = (F.expr(f"{c} div listed") for c in ("all", "good"))
    return found.select("url", "listed", lines.alias("lines"), loaded.alias("loaded"), (lines - loaded).alias("rejected"))


def _selected_urls(manifest: DataFrame, location: str) -> DataFrame:
    return FP.select_manifest(manifest, location).select(F.col("Url").alias("url")).distinct()


def expected_rows_per_file(lines: DataFrame, manifest: DataFrame, location: str) -> DataFrame:
    """Rows a complete load holds per selected url: valid lines × manifest
    listings (0 for a listed file without valid lines)."""
    good, _ = FP.read_footprints(lines, FP.select_manifest(manifest, location))
    counts = good.groupBy("url").agg(F.count(F.lit(1)).alias("expected"))
    return _selected_urls(manifest, location).join(counts, on="url", how="left")


def file_status(store: TableStore, target: str, expected: DataFrame) -> DataFrame:
    """Per selected url: expected and present row counts and whether the
    target holds the file completely."""
    status = expected
    if store.exists(target):
        present = store.read(target).groupBy("url").agg(F.count(F.lit(1)).alias("present"))
        status = status.join(present, on="url", how="left")
    else:
        status = status.withColumn("present", F.lit(0).cast("long"))
    status = status.withColumns(
        {"expected": F.coalesce("expected", F.lit(0).cast("long")), "present": F.coalesce("present", F.lit(0).cast("long"))}
    )
    return status.withColumn("complete", F.col("expected") == F.col("present"))


def record_complete_files(store: TableStore, target: str, expected: DataFrame) -> DataFrame:
    """Write ``{target}_files``: per url, expected and present rows and
    whether the file is complete in the target."""
    return store.replace(file_status(store, target, expected), f"{target}_files")


def resume_footprints(
    lines: DataFrame, manifest: DataFrame, bld: DataFrame, store: TableStore, target: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Finish a stopped load: files whose rows are all present stay as they
    are (ids kept), partly loaded files are replaced, missing files are
    appended."""
    expected = store.replace(expected_rows_per_file(lines, manifest, location), f"{target}_expected")
    status = record_complete_files(store, target, expected)
    complete = status.filter("complete").select("url")
    store.rewrite(store.read(target).join(complete, on="url", how="left_semi"), target)
    todo_manifest = manifest.join(complete.select(F.col("url").alias("Url")), on="Url", how="left_anti")
    load_footprint_files(lines, todo_manifest, bld, store, target, location)
    record_complete_files(store, target, expected)
    return store.read(target)


def _footprint_inputs(spark: SparkSession, data_dir: str):
    store = dataset_store(spark, data_dir)
    lines = read_table(spark, data_dir, "footprint_lines")
    manifest = read_table(spark, data_dir, "dataset_links")
    bld = prepared_buildings(read_table(spark, data_dir, "buildings"), store)
    return store, lines, manifest, bld


def ingest_footprints_job(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    store, lines, manifest, bld = _footprint_inputs(spark, data_dir)
    return load_footprint_files(lines, manifest, bld, store, store.unique_name("footprints_loaded"), location)


def select_manifest_job(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    return FP.select_manifest(read_table(spark, data_dir, "dataset_links"), location)


def read_footprints_job(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    store = dataset_store(spark, data_dir)
    lines = read_table(spark, data_dir, "footprint_lines")
    manifest = read_table(spark, data_dir, "dataset_links")
    good, bad = FP.read_footprints(lines, FP.select_manifest(manifest, location))
    store.replace(bad, "footprints_quarantine")
    g = F.col("g")
    return good.select(
        "url",
        "line_no",
        F.col("fp_kind").alias("kind"),
        W.n_parts(g).alias("n_parts"),
        W.n_vertices(g).alias("n_vertices"),
        g["xmin"].alias("xmin"),
        g["ymin"].alias("ymin"),
        g["xmax"].alias("xmax"),
        g["ymax"].alias("ymax"),
    )


def zone_mapping_gaps_job(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Where the map lacks buildings that aerial images show."""
    from rubblemap.operators.zones import zone_mapping_gaps
    from rubblemap.plans.zones import prepared_zones

    store, lines, manifest, bld = _footprint_inputs(spark, data_dir)
    flagged = flag_staged(stage_footprints(lines, manifest, store, "gaps_stage", location), bld)
    return zone_mapping_gaps(prepared_zones(read_table(spark, data_dir, "admin_areas"), store), flagged)
