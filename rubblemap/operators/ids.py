"""Surrogate keys and global ranks without a single-partition window.

``Window.orderBy(...)`` with no partitioning pulls every row into one task.
Both helpers here split the work instead: rows are numbered inside many
partitions in parallel, and only a table of per-partition counts (one row
per bucket or partition, so its size is bounded by that count) is combined
into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubblemap.sources.tables import cut_lineage


def _offsets(counts: DataFrame, part: str, n: str) -> DataFrame:
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("__offset", F.coalesce(F.sum(n).over(w), F.lit(0)))


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "new_id",
    start: int | Column = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Add a dense, unique, never-NULL id ``start, start+1, ...``.

    Exact copies are first collapsed into one row with a count (combined
    map-side, so a row repeated a billion times never gathers in one task),
    the distinct rows are spread over ``buckets`` hash buckets of
    ``order_by`` (by default 16 for each shuffle partition) and numbered within each bucket, and every row then expands
    back into its copies, each taking one id of its range.  The same input
    gives the same ids: distinct rows are ordered by ``order_by`` and then by
    every other column, and copies are interchangeable."""
    buckets = buckets or 16 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = list(df.columns)
    rest = [c for c in cols if c not in order_by]
    order = [F.col(c) for c in order_by] + [F.col(c) for c in rest]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    b = distinct.withColumn("__bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets)).cast("int"))
    counts = b.groupBy("__bucket").agg(F.sum("__n").alias("__total"))
    offsets = F.broadcast(_offsets(counts, "__bucket", "__total").select("__bucket", "__offset"))
    before = Window.partitionBy("__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = (
        b.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .join(offsets, on="__bucket", how="inner")
        .withColumn("__first", (start_col + F.col("__offset") + F.col("__before")).cast("long"))
    )
    expanded = numbered.withColumn(
        out, F.explode(F.sequence(F.col("__first"), F.col("__first") + F.col("__n") - 1))
    )
    return expanded.select(*cols, out)


def number_rows(df: DataFrame, out: str = "id", start: int | Column = 0) -> DataFrame:
    """Add a unique id from ``start`` on, with gaps between partitions.

    Nothing is shuffled.  Ids follow the partitions, so write the result before
    reading it more than once."""
    first = start if isinstance(start, Column) else F.lit(int(start))
    return df.withColumn(out, (first + F.monotonically_increasing_id()).cast("long"))


def number_stored_rows(table: DataFrame, out: str = "id", start: int | Column = 0) -> DataFrame:
    """Add a unique id from ``start`` on to a frame read straight from Parquet.

    A row's id is its place in its file, after the rows of the files before; filters
    on the stored table leave gaps.  No row is moved or sorted, and each reading of
    the same files gives the same ids."""
    first = start if isinstance(start, Column) else F.lit(int(start))
    placed = table.withColumns({"__file": F.col("_metadata.file_path"), "__row": F.col("_metadata.row_index")})
    sizes = placed.groupBy("__file").agg((F.max("__row") + 1).alias("__n"))
    joined = placed.join(_offsets(sizes, "__file", "__n").select("__file", "__offset"), on="__file", how="inner")
    return joined.withColumn(out, (first + F.col("__offset") + F.col("__row")).cast("long")).drop("__file", "__row", "__offset")


def global_row_number(df: DataFrame, order_by: Sequence[Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_by`` order over the whole frame.

    The frame is range-partitioned on the order and stored once (so that the
    partition a row landed in is fixed), each partition is numbered in
    parallel, and per-partition counts become offsets."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order_by).withColumn("__part", F.spark_partition_id()))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = F.broadcast(_offsets(counts, "__part", "__n").select("__part", "__offset"))
    local = Window.partitionBy("__part").orderBy(*order_by)
    return (
        ranged.withColumn("__rn", F.row_number().over(local))
        .join(offsets, on="__part", how="inner")
        .withColumn(out, (F.col("__offset") + F.col("__rn")).cast("long"))
        .drop("__part", "__rn", "__offset")
    )
