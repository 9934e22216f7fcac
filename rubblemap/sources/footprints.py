"""Machine-detected footprints: manifest selection and GeoJSON parsing.

Footprints come as files of GeoJSON features, one per line, listed in a
manifest by country.  Only the paths selected from the manifest are read,
and every line is parsed on the executors with ``from_json``: lines that
are not valid Polygon or MultiPolygon features are set aside with their
file and line number instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubblemap.sources.tables import qualified_path

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("Location", T.StringType()),
        T.StructField("QuadKey", T.StringType()),
        T.StructField("Url", T.StringType()),
        T.StructField("Size", T.StringType()),
        T.StructField("UploadDate", T.StringType()),
    ]
)

# Outer shape of a feature; coordinates are kept as JSON text first because
# their nesting depends on the geometry type.
_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
        ),
    ]
)
_POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTIPOLYGON = T.ArrayType(_POLYGON)


# Manifest selection in plain SQL over a ``dataset_links`` table, used as a test.
SELECT_MANIFEST_SQL = "SELECT Location, QuadKey, Url FROM dataset_links WHERE Location = 'Turkey'"


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The manifest CSV with every column as text (a tile key keeps its
    leading zero)."""
    return spark.read.schema(MANIFEST_SCHEMA).option("header", True).csv(path)


def select_manifest(manifest: DataFrame, location: str) -> DataFrame:
    """Manifest rows whose Location equals ``location`` exactly; repeated
    rows stay repeated."""
    return manifest.filter(F.col("Location") == location).select("Location", "QuadKey", "Url")


def read_listed_files(spark: SparkSession, selected: DataFrame) -> DataFrame:
    """(url, line_no, body) for every line of the files that ``selected`` (Url)
    names, by any path that Spark can read; compressed files are unpacked.

    Only these files are opened, however often they are listed, and a missing one
    fails the read.  Lines are numbered from 1; empty ones count.  Spark splits large
    files, so lines are numbered within each split, after those of the splits before."""
    urls = [r["Url"] for r in selected.select("Url").dropna().distinct().collect()]
    if not urls:
        return spark.createDataFrame([], "url string, line_no long, body string")
    files = spark.createDataFrame([(u, qualified_path(spark, u)) for u in urls], "url string, file string")

    def plain(path: F.Column) -> F.Column:
        return F.regexp_replace(path, "^file:/+", "file:/")

    lines = spark.read.text(urls).select(
        F.col("value").alias("body"),
        plain(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    # One task reads a split from end to end, so its places follow each other.
    splits = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(splits, ["file", "block"]).withColumn("line_no", F.col("before") + F.col("place") - F.col("first") + 1)
    return numbered.join(files.withColumn("file", plain(F.col("file"))), "file").select("url", "line_no", "body")


def _ring(r: F.Column) -> F.Column:
    pts = F.transform(r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    # An open ring (last position unlike the first) is closed by repeating the first.
    return F.when(F.element_at(r, 1) == F.element_at(r, -1), pts).otherwise(F.concat(pts, F.slice(pts, 1, 1)))


def parse_features(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``g`` (the feature's geometry in EPSG:4326, NULL when the line
    is not a valid Polygon or MultiPolygon feature) and ``fp_kind``."""
    df = lines.withColumn("__f", F.from_json(F.col(body), _FEATURE))
    gtype = F.col("__f.geometry.type")
    coords = F.col("__f.geometry.coordinates")
    polys = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON))
    )
    df = df.withColumn("__c", polys)
    well_formed = (
        (F.col("__f.type") == "Feature")
        & F.col("__c").isNotNull()
        & (F.size(F.col("__c")) > 0)
        & F.forall(
            F.col("__c"),
            lambda poly: poly.isNotNull()
            & (F.size(poly) > 0)
            & F.forall(
                poly,
                lambda ring: ring.isNotNull()
                & (F.size(ring) >= 4)
                & F.forall(ring, lambda p: p.isNotNull() & (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull()),
            ),
        )
    )
    df = df.withColumn("__ok", F.coalesce(well_formed, F.lit(False)))
    parts = F.transform(F.col("__c"), lambda poly: F.transform(poly, _ring))
    df = df.withColumn("__parts", F.when(F.col("__ok"), parts))
    verts = F.flatten(F.flatten(F.col("__parts")))
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    g = F.when(
        F.col("__ok"),
        F.struct(
            F.lit("polygon").alias("kind"),
            (gtype == "MultiPolygon").alias("multi"),
            F.lit(4326).alias("srid"),
            F.col("__parts").alias("parts"),
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )
    kind = F.when(F.col("__ok"), F.when(gtype == "MultiPolygon", F.lit("multipolygon")).otherwise(F.lit("polygon")))
    return df.withColumn("g", g).withColumn("fp_kind", kind).drop("__f", "__c", "__ok", "__parts")


def selected_lines(lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Lines of the files a manifest selection names, once per manifest row
    (a file listed twice loads twice).  The manifest side is small, and
    adaptive execution broadcasts it when its measured size allows."""
    return lines.join(selected.select(F.col("Url").alias("url")), on="url", how="inner")


def read_footprints(lines: DataFrame, selected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid features with parsed ``g``, quarantined lines with url and line_no)."""
    parsed = parse_features(selected_lines(lines, selected))
    good = parsed.filter(F.col("g").isNotNull())
    bad = parsed.filter(F.col("g").isNull()).select("url", "line_no", F.lit("not a polygon feature").alias("reason"))
    return good, bad


def stage_rows(lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Every line of the selected files, parsed once and converted to
    EPSG:3857: url, line_no, area, geom (WKT), ``f_key``, the centroid
    ``f_cx``/``f_cy``, ``same`` (equal for equal source coordinates) and the
    predicate arrays with prefix ``f_``.  Lines that are not valid features keep NULL
    geometry; split them off only after the rows are stored, since a filter
    on the parsed value would be pushed below the parse and run it twice."""
    from rubblemap.functions import projection as P
    from rubblemap.functions import wkt as W
    from rubblemap.sources.layers import prepare

    parsed = parse_features(selected_lines(lines, selected))
    source = W.vertices_digest(F.col("g"))
    parsed = parsed.withColumn("same", source)
    merc = prepare(parsed.withColumn("g", P.to_mercator(F.col("g"))), "g", "f_", measures=True)
    merc = merc.withColumns(
        {"area": F.col("f_area"), "geom": W.geom_to_wkt(F.col("g")), "f_key": F.concat_ws("#", "url", "line_no")}
    )
    shape = [f"f_{k}" for k in ("segs", "firsts", "verts", "poly", "xmin", "ymin", "xmax", "ymax")]
    return merc.select("url", "line_no", "area", "geom", "f_key", "f_cx", "f_cy", "same", *shape)


def quarantined(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("f_xmin").isNull()).select("url", "line_no", F.lit("not a polygon feature").alias("reason"))


def usable(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("f_xmin").isNotNull())
