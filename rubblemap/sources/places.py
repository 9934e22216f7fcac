"""Points of interest: scan, box filter, cleaning and points.

The source is a set of Parquet files with a fixed 24-column schema.  The
loader keeps places inside the country's bounding box, drops rows without
usable coordinates and turns empty values into NULL, the way a JavaScript
truthiness test treats them: a coordinate of 0, NaN or NULL drops the row,
and '' becomes NULL in the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("fsq_place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("admin_region", T.StringType()),
        T.StructField("post_town", T.StringType()),
        T.StructField("po_box", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("date_refreshed", T.DateType()),
        T.StructField("date_closed", T.DateType()),
        T.StructField("tel", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("facebook_id", T.StringType()),
        T.StructField("instagram", T.StringType()),
        T.StructField("twitter", T.StringType()),
        T.StructField("fsq_category_ids", T.ArrayType(T.StringType())),
        T.StructField("fsq_category_labels", T.ArrayType(T.StringType())),
        T.StructField("placemaker_url", T.StringType()),
    ]
)
PLACE_COLUMNS = [f.name for f in PLACES_SCHEMA.fields]

# Schema of the loaded place table: an id, the source columns and the point.
LOADED_PLACES_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + list(PLACES_SCHEMA.fields)
    + [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)

# Bounding box of Turkey used by the loader, inclusive, in degrees.
TURKEY_BOX = {
    "lat_min": 35.71056077182571,
    "lat_max": 42.237869676245595,
    "lon_min": 25.283581252371732,
    "lon_max": 45.21968507382431,
}


# The place queries in plain SQL over a ``places`` table, used as tests.
SCAN_PLACES_SQL = "SELECT * FROM places"
FILTER_BBOX_SQL = """
SELECT fsq_place_id, name, latitude, longitude, country
FROM places
WHERE latitude BETWEEN 35.71056077182571 AND 42.237869676245595
  AND longitude BETWEEN 25.283581252371732 AND 45.21968507382431
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""
PLACES_TO_POINTS_SQL = """
SELECT fsq_place_id, longitude AS x, latitude AS y, 4326 AS srid
FROM places
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
"""
CLEAN_PLACES_SQL = """
SELECT NULLIF(fsq_place_id, '') AS fsq_place_id, NULLIF(name, '') AS name, latitude, longitude, NULLIF(address, '') AS address,
  NULLIF(locality, '') AS locality, NULLIF(region, '') AS region, NULLIF(postcode, '') AS postcode,
  NULLIF(admin_region, '') AS admin_region, NULLIF(post_town, '') AS post_town, NULLIF(po_box, '') AS po_box,
  NULLIF(country, '') AS country, date_created, date_refreshed, date_closed, NULLIF(tel, '') AS tel,
  NULLIF(website, '') AS website, NULLIF(email, '') AS email, NULLIF(facebook_id, '') AS facebook_id,
  NULLIF(instagram, '') AS instagram, NULLIF(twitter, '') AS twitter, fsq_category_ids, fsq_category_labels,
  NULLIF(placemaker_url, '') AS placemaker_url
FROM places
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude <> 0 AND longitude <> 0
"""


def scan_places(spark: SparkSession, path: str) -> DataFrame:
    """All place files under ``path`` (a file, folder or glob) as one table."""
    return spark.read.schema(PLACES_SCHEMA).parquet(path)


def filter_bbox(places: DataFrame, box: dict = TURKEY_BOX) -> DataFrame:
    """Rows whose latitude and longitude lie in the box, edges included;
    NULL or NaN fails.  Written as plain comparisons so Parquet can skip
    row groups."""
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = (
        (lat >= box["lat_min"])
        & (lat <= box["lat_max"])
        & (lon >= box["lon_min"])
        & (lon <= box["lon_max"])
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )
    return places.filter(cond)


def _truthy(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (c != 0)


def clean_places(places: DataFrame) -> DataFrame:
    """Drop rows whose latitude or longitude is NULL, NaN or 0; in the other
    columns '' becomes NULL and everything else is copied unchanged."""
    kept = places.filter(_truthy(F.col("latitude")) & _truthy(F.col("longitude")))
    out = []
    for f in places.schema.fields:
        if f.name in ("latitude", "longitude") or not isinstance(f.dataType, T.StringType):
            out.append(F.col(f.name))
        else:
            out.append(F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name))
    return kept.select(*out)


def places_to_points(places: DataFrame) -> DataFrame:
    """x = longitude, y = latitude (EPSG:4326) for rows with both present."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return places.filter(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)).withColumns(
        {"x": lon, "y": lat, "srid": F.lit(4326)}
    )


def upsert_places(target: DataFrame, release: DataFrame) -> DataFrame:
    """One current row per fsq_place_id from the loaded table and a new
    release: the latest date_refreshed wins, then the greater name (NULL
    lowest, byte order); exact repeats collapse and keep the smallest id.

    Written as a grouped ``max`` over an ordered struct, so Spark combines
    rows map-side and a place id repeated very often never piles up in one
    task."""
    cols = [c for c in target.columns if c not in ("id", "fsq_place_id", "date_refreshed", "name")]
    both = target.unionByName(release.select(*target.columns))
    best = both.groupBy("fsq_place_id").agg(
        F.max(F.struct("date_refreshed", "name", *cols, (-F.col("id")).alias("__id"))).alias("__best")
    )
    return best.select("fsq_place_id", "__best.*").withColumn("id", -F.col("__id")).select(*target.columns)
