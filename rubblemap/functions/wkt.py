"""Well-known text (WKT) parsing and printing as Spark column expressions.

Geometry layers arrive as WKT strings.  Parsing them with regular
expressions, ``split`` and higher-order array functions keeps the work
inside the JVM: no Python worker is involved and Catalyst can prune and
reorder around it like any other projection.

A parsed geometry is a plain struct (see :data:`GEOM_TYPE`)::

    kind   'point' | 'line' | 'polygon'  (multi-geometries keep their base kind)
    multi  true for MULTI* input
    srid   coordinate system label
    parts  part -> ring or path -> vertex; ring 0 of a polygon part is its shell
    xmin, ymin, xmax, ymax   box of all vertices

Text that is NULL, EMPTY or malformed parses to a NULL geometry;
:func:`wkt_problem` says which of the three it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

GEOM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("multi", T.BooleanType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

# What the brackets of a text may hold.  Of these characters alone, a cast to double
# accepts nothing but decimal numbers, optionally with an exponent.
_BODY = r"^[-+.0-9eE(),\s]*$"
_SPACE = " \t\n\x0b\f\r"
# WKT keyword -> (base kind, is multi)
_KINDS = {
    "POINT": ("point", False),
    "LINESTRING": ("line", False),
    "POLYGON": ("polygon", False),
    "MULTIPOINT": ("point", True),
    "MULTILINESTRING": ("line", True),
    "MULTIPOLYGON": ("polygon", True),
}


def _kind_of(keyword: Column) -> Column:
    expr = None
    for kw, (kind, _) in _KINDS.items():
        expr = (F.when(keyword == kw, F.lit(kind))) if expr is None else expr.when(keyword == kw, F.lit(kind))
    return expr


def _path(text: Column) -> Column:
    """Vertices separated by commas.  Each has x and y, and possibly z and m, which are
    not used; one that has not is NULL."""
    numbers = F.transform(F.split(text, ","), lambda v: F.split(F.btrim(v, F.lit(_SPACE)), r"\s+").try_cast("array<double>"))
    fits = lambda n: F.size(n).between(2, 4) & ~F.exists(n, lambda c: c.isNull())
    return F.transform(numbers, lambda n: F.when(fits(n), F.struct(n[0].alias("x"), n[1].alias("y"))))


def parse_wkt_columns(df: DataFrame, text_col: str, srid: int, out: str = "geom", problem: str | None = None) -> DataFrame:
    """Add a parsed geometry column ``out`` for the WKT in ``text_col``.

    ``srid`` labels the layer; an EWKT prefix ``SRID=n;`` overrides it per row.
    With ``problem`` set, also add that column holding 'null', 'empty',
    'unparseable' or NULL for usable rows.
    """
    tmp = [f"__w{i}" for i in range(4)]
    t_raw, kw, body, ring_sk = tmp
    df = df.withColumn(t_raw, F.btrim(F.col(text_col), F.lit(_SPACE)))
    labelled = F.left(F.col(t_raw), F.lit(1)).isin("S", "s") & F.col(t_raw).rlike(r"^(?i)SRID=[0-9]+;")
    given = F.regexp_extract(F.col(t_raw), r"^(?i)SRID=([0-9]+);", 1).cast("int")
    text = F.when(labelled, F.regexp_replace(F.col(t_raw), r"^(?i)SRID=[0-9]+;\s*", "")).otherwise(F.col(t_raw))
    df = df.withColumns({"__srid": F.when(labelled, given).otherwise(F.lit(srid)), t_raw: text})
    df = df.withColumn(kw, F.regexp_extract(F.col(t_raw), r"^([A-Za-z]+)", 1))
    # Changing case is slow, and keywords are mostly upper case already.
    df = df.withColumn(kw, F.when(F.col(kw).isin(*_KINDS), F.col(kw)).otherwise(F.upper(F.col(kw))))
    df = df.withColumn(body, F.regexp_replace(F.col(t_raw), r"^[A-Za-z]+\s*(?:(?i:ZM|Z|M)(?=[\s(])\s*)?", ""))
    # Skeleton of brackets: every innermost (...) becomes R, so that the
    # nesting can be checked on a short string.
    skeleton = F.regexp_replace(F.col(body), r"[^(),]+", "")
    df = df.withColumn(ring_sk, F.regexp_replace(skeleton, r"\(,*\)", "R"))
    poly_sk = F.regexp_replace(F.col(ring_sk), r"\(R(?:,R)*\)", "P")
    k = F.col(kw)
    rs = F.col(ring_sk)
    structure = (
        F.when(k.isin("POINT", "LINESTRING"), rs == "R")
        .when(k.isin("POLYGON", "MULTILINESTRING"), rs.rlike(r"^\(R(?:,R)*\)$"))
        .when(k == "MULTIPOLYGON", poly_sk.rlike(r"^\(P(?:,P)*\)$"))
        .when(k == "MULTIPOINT", (rs == "R") | rs.rlike(r"^\(R(?:,R)*\)$"))
        .otherwise(F.lit(False))
    )

    # Separators: ')),((' between polygons, '),(' between rings or paths.
    s = F.when(k == "MULTIPOLYGON", F.regexp_replace(F.col(body), r"\)\s*\)\s*,\s*\(\s*\(", "|")).otherwise(F.col(body))
    s = F.regexp_replace(F.regexp_replace(s, r"\)\s*,\s*\(", ";"), r"[()]", "")
    rings = F.transform(F.split(s, r"\|"), lambda part: F.transform(F.split(part, ";"), _path))
    parts = (
        F.when(k == "MULTILINESTRING", F.transform(F.flatten(rings), lambda r: F.array(r)))
        .when(k == "MULTIPOINT", F.transform(F.flatten(F.flatten(rings)), lambda v: F.array(F.array(v))))
        .otherwise(rings)
    )
    df = df.withColumn("__parts", F.when(structure & F.col(body).rlike(_BODY), parts))
    rings = F.flatten(F.col("__parts"))
    ring_ok = (
        F.when(k.isin("POLYGON", "MULTIPOLYGON"), F.forall(rings, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1))))
        .when(k.isin("LINESTRING", "MULTILINESTRING"), F.forall(rings, lambda r: F.size(r) >= 2))
        .otherwise(F.forall(rings, lambda r: F.size(r) == 1))
    )
    df = df.withColumn("__verts", F.flatten(rings))
    usable = ring_ok & ~F.exists("__verts", lambda v: v.isNull())
    df = df.withColumn("__parts", F.when(usable, F.col("__parts")))
    xs = F.transform(F.col("__verts"), lambda p: p["x"])
    ys = F.transform(F.col("__verts"), lambda p: p["y"])
    geom = F.when(
        F.col("__parts").isNotNull(),
        F.struct(
            _kind_of(k).alias("kind"),
            k.startswith("MULTI").alias("multi"),
            F.col("__srid").alias("srid"),
            F.col("__parts").alias("parts"),
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )
    df = df.withColumn(out, geom)
    if problem:
        df = df.withColumn(
            problem,
            F.when(F.col(text_col).isNull(), F.lit("null"))
            .when(F.col(kw).isin(*_KINDS) & (F.upper(F.col(body)) == "EMPTY"), F.lit("empty"))
            .when(F.col(out).isNull(), F.lit("unparseable")),
        )
    return df.drop(*tmp, "__srid", "__parts", "__verts")


def geom_to_wkt(g: Column, digits: int | None = None) -> Column:
    """Print a parsed geometry as WKT (MULTI* when the geometry is multi)."""

    def num(c: Column) -> Column:
        c = F.round(c, digits) if digits is not None else c
        return c.cast("string")

    def vertex(p: Column) -> Column:
        return F.concat(num(p["x"]), F.lit(" "), num(p["y"]))

    def seq(path: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(path, vertex), ", "), F.lit(")"))

    def poly(part: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(part, seq), ", "), F.lit(")"))

    parts = g["parts"]
    single = (
        F.when(g["kind"] == "polygon", F.concat(F.lit("POLYGON "), poly(parts[0])))
        .when(g["kind"] == "line", F.concat(F.lit("LINESTRING "), seq(parts[0][0])))
        .otherwise(F.concat(F.lit("POINT "), seq(parts[0][0])))
    )
    multi = (
        F.when(g["kind"] == "polygon", F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(parts, poly), ", "), F.lit(")")))
        .when(g["kind"] == "line", F.concat(F.lit("MULTILINESTRING ("), F.array_join(F.transform(parts, lambda p: seq(p[0])), ", "), F.lit(")")))
        .otherwise(F.concat(F.lit("MULTIPOINT ("), F.array_join(F.transform(parts, lambda p: seq(p[0])), ", "), F.lit(")")))
    )
    return F.when(g.isNotNull(), F.when(g["multi"], multi).otherwise(single))


def n_vertices(g: Column) -> Column:
    """All vertices of all rings or paths, closing vertices counted."""
    return F.when(g.isNotNull(), F.size(F.flatten(F.flatten(g["parts"]))))


def n_parts(g: Column) -> Column:
    return F.when(g.isNotNull(), F.size(g["parts"]))


def vertices_digest(g: Column) -> Column:
    """128 bits that agree for geometries with the same vertices in the same order."""
    vertices = F.flatten(F.flatten(g["parts"]))
    return F.when(g.isNotNull(), F.struct(F.xxhash64(vertices).alias("a"), F.xxhash64(F.lit(1), vertices).alias("b")))
