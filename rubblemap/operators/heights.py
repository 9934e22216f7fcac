"""Filling in missing building heights from the buildings around."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TALLEST = 1000.0
CELLS = (60.0, 120.0, 240.0, 480.0, 960.0, 3840.0, 15360.0)  # cell edges, in planar units
ENOUGH = 4  # known heights that make a cell's median count


def estimate_heights(buildings: DataFrame) -> DataFrame:
    """(id, height, estimated) for every building.

    ``buildings`` has id, height and a position x, y (NULL if it has none).  A
    height above 0 and up to ``TALLEST`` is known and stays; any other is missing
    and becomes the median of the known ones in the smallest surrounding grid cell
    with ``ENOUGH`` of them, or else of all.  It stays NULL only if none is known."""
    h = F.col("height")
    known = F.coalesce((h > 0) & (h <= TALLEST), F.lit(False))
    rows = buildings.select("id", "x", "y", F.when(known, h).alias("height"))
    cells = F.array(
        *(F.struct(F.lit(i).alias("level"), F.floor(F.col("x") / c).alias("cx"), F.floor(F.col("y") / c).alias("cy")) for i, c in enumerate(CELLS)),
        F.struct(F.lit(len(CELLS)).alias("level"), F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy")),
    )
    placed = rows.withColumn("cell", F.explode(cells)).select("id", "height", "cell.*").dropna(subset=["cx", "cy"])
    everywhere = F.col("level") == len(CELLS)
    medians = (
        placed.filter("height IS NOT NULL")
        .groupBy("level", "cx", "cy")
        .agg(F.percentile_approx("height", 0.5).alias("median"), F.count(F.lit(1)).alias("n"))
        .filter(everywhere | (F.col("n") >= ENOUGH))
    )
    guessed = (
        placed.filter("height IS NULL")
        .join(medians, ["level", "cx", "cy"])
        .groupBy("id")
        .agg(F.min_by("median", "level").alias("guess"))
    )
    return rows.join(guessed, "id", "left").select("id", F.coalesce("height", "guess").alias("height"), F.col("height").isNull().alias("estimated"))
