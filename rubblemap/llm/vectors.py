"""Reading embedding vectors into numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, *columns: str) -> DataFrame:
    """(vec_id, embedding as doubles, columns) of the rows that can be compared."""
    vector = F.col("embedding").cast("array<double>")
    return df.select("vec_id", vector.alias("embedding"), *columns).filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of an array column whose arrays all have ``width`` elements."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [np.asarray(p.flatten(), np.float64) for p in parts]
    return np.concatenate(flat or [np.zeros(0)]).reshape(-1, width)
