"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times.  The number follows a
Poisson distribution whose mean is what its source needs to reach its target
weight, and it is drawn by a hash of the document, so a repeated run, or a task
that runs again, draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.sources.layers import read_table

SOURCES = 10_000  # sources whose rates are sent to every task; more are joined
ALPHA = 0.7


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) from the hash of ``key``."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def tempered_weights(sizes: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Target weights in proportion to size ** alpha, from (source, size)."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(alpha)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size in characters); an empty text counts as one character."""
    size = F.greatest(F.lit(1), F.coalesce(F.length("text"), F.lit(0)))
    return docs.groupBy("source").agg(F.sum(size.cast("double")).alias("size"))


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 ... far into the tail."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24)
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_factorial = state["log_factorial"] + F.when(k > 0, F.log(k.cast("double"))).otherwise(0.0)
        total = state["sum"] + F.exp(k * F.log(rate) - rate - log_factorial)
        return F.struct(
            log_factorial.alias("log_factorial"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps")
        )

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0).cast("long"), last), start, step)["steps"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Repeat and shuffle documents so that sources reach their target weights.

    ``docs`` has doc_id, text and source; ``weights`` has (source, weight) with
    unique sources, by default tempered ones.  Weights count characters, and the
    total stays about the same.  NULL is a source like any other; a source
    without a weight, or with one of 0 or less, is left out.  The result has the columns of
    ``docs`` and ``copy``, numbered from 0 within a document (a column of that
    name is replaced).  Rows that are equal in doc_id and text are repeated
    equally often.  Rows come in random order over all partitions."""
    sizes = source_sizes(docs)
    wanted = (tempered_weights(sizes) if weights is None else weights.select("source", "weight")).filter("weight > 0")
    both = sizes.withColumnRenamed("source", "own").join(wanted, F.col("own").eqNullSafe(F.col("source")))
    total = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rates = both.join(F.broadcast(total)).select(
        F.col("source").alias("__source"),
        _poisson_steps(F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).alias("__steps"),
    )
    few = rates.limit(SOURCES + 1).collect()
    if len(few) <= SOURCES:
        rates = F.broadcast(docs.sparkSession.createDataFrame(few, rates.schema))
    kept = [c for c in docs.columns if c != "copy"]
    draw = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.size(F.filter("__steps", lambda step: F.col("__draw") >= step))
    repeated = (
        docs.select(*kept, draw.alias("__draw"))
        .join(rates, F.col("source").eqNullSafe(F.col("__source")))
        .select(*kept, "__draw", copies.alias("__copies"))
        .filter("__copies > 0")
        .select(*kept, "__draw", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("copy"))
        .withColumn("__place", F.xxhash64(F.lit(seed), "__draw", "copy"))
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repeated.repartition(parts, "__place").sortWithinPartitions("__place").select(*kept, "copy")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents, mixed to tempered weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def mix_kept_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents, mixed to tempered weights, with their own columns."""
    return mix_sources(docs).select(*docs.columns)
