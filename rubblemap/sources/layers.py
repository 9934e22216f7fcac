"""Geometry layers: scanning, validation, SRID labels and reprojection.

Layers are stored with their geometry as WKT text.  ``parse_layer`` turns
that text into the struct of :mod:`rubblemap.functions.wkt` once, right after
the scan, so every later stage works on typed coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.functions import geometry as G
from rubblemap.functions import projection as P
from rubblemap.functions import wkt as W

# Coordinate system of each stored layer.
LAYER_SRID = {"buildings": 3857, "roads": 3857, "height_footprints": 4326, "admin_areas": 4326}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before costly per-row work: files may be few, and
    large shapes often lie together in one of them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def parse_layer(df: DataFrame, srid: int, text_col: str = "geom", out: str = "g", problem: str | None = None) -> DataFrame:
    return W.parse_wkt_columns(spread(df), text_col, srid, out=out, problem=problem)


def scan_layer(df: DataFrame, layer: str, srid: int | None = None, id_col: str | None = None) -> DataFrame:
    """One row per stored row: kind, SRID, part and vertex counts and box."""
    srid = srid if srid is not None else LAYER_SRID[layer]
    id_col = id_col or df.columns[0]
    parsed = parse_layer(df.select(id_col, "geom"), srid)
    g = F.col("g")
    return parsed.select(
        F.lit(layer).alias("layer"),
        F.col(id_col).cast("long").alias("row_id"),
        g["kind"].alias("kind"),
        F.coalesce(g["srid"], F.lit(srid)).alias("srid"),
        W.n_parts(g).alias("n_parts"),
        W.n_vertices(g).alias("n_vertices"),
        g["xmin"].alias("xmin"),
        g["ymin"].alias("ymin"),
        g["xmax"].alias("xmax"),
        g["ymax"].alias("ymax"),
    )


def split_usable(df: DataFrame, layer: str, srid: int | None = None, id_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(usable rows with parsed ``g``, quarantined rows with their reason)."""
    srid = srid if srid is not None else LAYER_SRID[layer]
    id_col = id_col or df.columns[0]
    parsed = parse_layer(df, srid, problem="__problem")
    usable = parsed.filter(F.col("__problem").isNull()).drop("__problem")
    bad = parsed.filter(F.col("__problem").isNotNull()).select(
        F.lit(layer).alias("layer"), F.col(id_col).cast("long").alias("row_id"), F.col("__problem").alias("reason")
    )
    return usable, bad


def quarantine_bad_geometries(layers: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split each named layer into usable rows and one quarantine table
    (layer, row_id, reason) with reason 'null', 'empty' or 'unparseable'."""
    usable = {}
    bad = None
    for name, df in layers.items():
        ok, q = split_usable(df, name)
        usable[name] = ok.drop("g")
        bad = q if bad is None else bad.unionByName(q)
    return usable, bad


def set_layer_srid(parsed: DataFrame, srid: int, geom_col: str = "g") -> DataFrame:
    """Label every geometry with ``srid`` without moving coordinates.

    Rows that already carry another label make the job fail rather than be
    silently relabelled."""
    g = F.col(geom_col)
    fits = g.isNull() | g["srid"].isNull() | (g["srid"] == srid)
    fail = F.raise_error(F.concat(F.lit(f"mixed SRIDs: expected {srid}, found "), g["srid"].cast("string")))
    # A filter runs even if no column of the result is read.
    checked = parsed.filter(F.when(fits, F.lit(True)).otherwise(fail.cast("boolean")))
    return checked.withColumn(geom_col, F.when(g.isNotNull(), g.withField("srid", F.lit(srid))))


def reproject_layer(parsed: DataFrame, srid: int, geom_col: str = "g", out: str | None = None) -> DataFrame:
    """Convert a parsed layer between EPSG:4326 and EPSG:3857."""
    return parsed.withColumn(out or geom_col, P.reproject(F.col(geom_col), srid))


def prepare(df: DataFrame, geom_col: str, prefix: str, measures: bool = False) -> DataFrame:
    """Add the predicate arrays (``{prefix}segs`` ...) and the box columns
    ``{prefix}xmin`` ... of a parsed geometry; with ``measures`` also
    ``{prefix}area`` and centroid ``{prefix}cx``/``{prefix}cy``."""
    g = F.col(geom_col)
    df = G.add_shape(df, geom_col, prefix)
    df = df.withColumns({f"{prefix}{k}": g[k] for k in ("xmin", "ymin", "xmax", "ymax")})
    if measures:
        df = G.add_area_centroid(df, geom_col, f"{prefix}area", f"{prefix}cx", f"{prefix}cy")
    return df
