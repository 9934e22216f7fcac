"""Storage and batch settings that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rubblemap.sources.tables import stored


def small_batches(spark: SparkSession, rows: int = 1000, mb: int = 16) -> None:
    """Bound what Spark hands to Python at a time, since one text can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(mb << 20))


__all__ = ["small_batches", "stored"]
