"""Conflation jobs: clip layers to a city and merge the two footprint sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.operators import conflation as C
from rubblemap.operators.duplicates import duplicate_groups
from rubblemap.operators.ids import assign_ids
from rubblemap.plans.blockage import dataset_store, prepared_buildings
from rubblemap.plans.zones import prepared_zones
from rubblemap.operators import roads as R
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import TableStore

# Metro of the bundled data set; pass ``city=`` for any other boundary name.
DEFAULT_CITY = "Ortakent"


def prepared_heights(heights: DataFrame, store: TableStore) -> DataFrame:
    return store.once("heights_prepared", lambda: C.prepare_heights(heights), heights)


def prepared_buildings_geographic(buildings: DataFrame, store: TableStore) -> DataFrame:
    return store.once("buildings_prepared_4326", lambda: C.buildings_geographic(prepared_buildings(buildings, store)), buildings)


class Layers:
    """Stored inputs and their prepared forms for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.store = dataset_store(spark, data_dir)
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _get(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    @property
    def zones(self) -> DataFrame:
        return self._get("zones", lambda: prepared_zones(self.raw("admin_areas"), self.store))

    @property
    def buildings(self) -> DataFrame:
        return self._get("bld", lambda: prepared_buildings(self.raw("buildings"), self.store))

    @property
    def buildings_geographic(self) -> DataFrame:
        return self._get("b4", lambda: prepared_buildings_geographic(self.raw("buildings"), self.store))

    @property
    def heights(self) -> DataFrame:
        return self._get("hp", lambda: prepared_heights(self.raw("height_footprints"), self.store))

    @property
    def all_roads(self) -> DataFrame:
        """Every usable road geometry, eligible or not."""
        return self._get("roads", lambda: self.store.replace(R.prepare_roads(self.raw("roads")), "roads_prepared_all"))


def clip_roads_job(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    ly = Layers(spark, data_dir)
    return C.clip_roads(ly.all_roads, ly.raw("roads"), C.boundaries(ly.zones, city))


def clip_buildings_job(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    ly = Layers(spark, data_dir)
    return C.clip_buildings(ly.buildings, C.boundaries(ly.zones, city))


def clip_heights_job(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    ly = Layers(spark, data_dir)
    return C.clip_heights(ly.heights, C.boundaries(ly.zones, city))


def unmatched_footprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ly = Layers(spark, data_dir)
    return C.unmatched_footprints(ly.heights, ly.buildings).select(
        F.col("h_id").alias("ogc_fid"), F.col("h_height").alias("height")
    )


def flag_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ly = Layers(spark, data_dir)
    return C.flag_overlap(ly.heights, ly.buildings)


def transfer_height_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ly = Layers(spark, data_dir)
    return C.transfer_height(ly.raw("buildings"), ly.buildings_geographic, ly.heights)


def _base_with_area(buildings: DataFrame, bld: DataFrame) -> DataFrame:
    return buildings.select("id", "height", "geom").join(
        bld.select(F.col("b_id").alias("id"), F.col("b_area").alias("area")), on="id", how="left"
    )


def append_unmatched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ly = Layers(spark, data_dir)
    buildings = ly.raw("buildings")
    unmatched = C.unmatched_footprints(ly.heights, ly.buildings)
    max_id = buildings.agg(F.max("id")).scalar()
    out = C.append_unmatched(_base_with_area(buildings, ly.buildings), unmatched, F.coalesce(max_id, F.lit(0)))
    return out.select("id", "source_id", "appended", "osm", "height", "area")


def conflate_buildings(ly: Layers, city: str = DEFAULT_CITY) -> DataFrame:
    """The city's building layer: mapped buildings meeting the boundary (each
    once) with surveyed heights transferred, plus surveyed footprints meeting
    the boundary that overlap no kept building.  Written as
    ``buildings_conflated``, replacing an earlier run, so the transfer and
    the append happen once however often the job runs."""
    bounds = C.boundaries(ly.zones, city)
    bld_pairs = C.clip_pairs_mercator(bounds, ly.buildings, "b_", "b_id")
    # Later joins start from the stored ids, so each layer is clipped once.
    base_ids = ly.store.replace(bld_pairs.select(F.col("b_id").alias("id")).distinct(), "city_building_ids")
    base = ly.raw("buildings").join(base_ids, on="id", how="left_semi")
    base_bld = ly.buildings.join(base_ids.withColumnRenamed("id", "b_id"), on="b_id", how="left_semi")
    base_b4 = ly.buildings_geographic.join(base_ids.withColumnRenamed("id", "b4_id"), on="b4_id", how="left_semi")
    surveyed_ids = C.clip_heights(ly.heights, bounds).select(F.col("id").alias("h_id")).distinct()
    surveyed_ids = ly.store.replace(surveyed_ids, "city_survey_ids")
    surveyed = ly.heights.join(surveyed_ids, on="h_id", how="left_semi")
    heights = C.transfer_height(base, base_b4, surveyed).select("id", F.col("height").alias("new_height"))
    base_rows = base.join(heights, on="id", how="left").select("id", F.col("new_height").alias("height"), "geom")
    base_rows = base_rows.join(base_bld.select(F.col("b_id").alias("id"), F.col("b_area").alias("area")), on="id", how="left")
    unmatched = C.unmatched_footprints(surveyed, base_bld)
    max_id = base.agg(F.max("id")).scalar()
    out = C.append_unmatched(base_rows, unmatched, F.coalesce(max_id, F.lit(0)))
    return ly.store.replace(out.select("id", "source_id", "appended", "height", "geom"), "buildings_conflated")


def conflate_buildings_job(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return conflate_buildings(Layers(spark, data_dir), city)


def merge_duplicate_buildings(buildings: DataFrame, store: TableStore, name: str = "buildings_merged") -> DataFrame:
    """(id, keep_id) for every building: which one of its duplicates stays.  The
    buildings that stay are stored as ``name``, as they were."""
    groups = store.replace(duplicate_groups(prepared_buildings(buildings, store)), f"{name}_groups")
    store.replace(buildings.join(groups.filter("id = keep_id").select("id"), "id", "left_semi"), name)
    return groups


def merge_duplicate_buildings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_duplicate_buildings(read_table(spark, data_dir, "buildings"), dataset_store(spark, data_dir))


def assign_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_table(spark, data_dir, "buildings").select(F.col("id").alias("source_id"))
    return assign_ids(b, ["source_id"], out="new_id")
