"""Nearest vectors by inner product through multi-index hashing.

Vectors become binary codes: signs after rotations that are learned so that
they lose little.  A code is cut into substrings and each has an index.  If two
codes differ in at most r bits, some substring differs in at most its share of
r, so looking up all nearby substrings misses no code within r.  Those codes
are then ranked by the vectors themselves.

The radius is measured, not guessed: exact neighbours of a few audited queries
show how far apart the codes of neighbours lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubblemap.llm.frames import small_batches, stored
from rubblemap.llm.vectors import matrix, usable_vectors
from rubblemap.sources.layers import read_table

BITS = 256
PART = 16  # bits of a substring
SAMPLE = 20_000  # vectors that the rotations are learned from at most
AUDITED = 200  # queries that are answered exactly to set the radius
COVERED = 0.98  # share of their neighbours that the radius must reach
ROWS = 65_536  # vectors that one task indexes
QUERIES = 65_536  # queries that one task answers

FOUND = "query_id long, vec_id long, score double, bits int"


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose angles to a query follow the
    inner product even if lengths differ."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - (x * x).sum(axis=1)))
    return np.column_stack([x, rest]) / longest


def learn_rotations(x: np.ndarray, bits: int = BITS, rounds: int = 20) -> np.ndarray:
    """Columns onto which vectors are projected for their bits.  Each rotation is
    turned until the signs are as close to the projections as they get."""
    random, width = np.random.default_rng(0), x.shape[1]
    found = []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(rounds if len(x) >= width else 0):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
            turn = u @ v
        found.append(turn)
    return np.column_stack(found)[:, :bits]


def encode(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings."""
    return np.packbits(x @ rotation > 0, axis=1).view(np.uint16)


class SubstringIndex:
    """Rows by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.tables.append((order, values, np.append(starts, len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits.

        With radius = share * substrings + rest, either one of the first rest + 1
        substrings differs in at most ``share`` bits or another one in fewer."""
        share, rest = divmod(radius, len(self.tables))
        near = np.zeros(len(self.codes), bool)
        for k, (order, values, starts) in enumerate(self.tables):
            hit = np.bitwise_count(values ^ code[k]) <= share - (k > rest)
            near[order[np.repeat(hit, np.diff(starts))]] = True
        rows = np.flatnonzero(near)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int32) <= radius]


def _best(ids: np.ndarray, x: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k largest inner products, ties by id."""
    scores = (x * query).sum(axis=1)
    scores[ids == own] = -np.inf
    if len(ids) > 4 * k:
        least = np.partition(scores, -k)[-k]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(ids))
    rows = rows[np.lexsort((ids[rows], -scores[rows]))][:k]
    rows = rows[ids[rows] != own]
    return rows, scores[rows]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product.

    Both frames have vec_id and embedding; a vector with the query's own id is no
    candidate.  Vectors that are NULL, zero or hold NULL or non-finite components
    take no part.  Vectors of each length are searched among themselves.  Ties go to
    the smaller vec_id.  A query with fewer than k codes within the radius is compared
    with all vectors, so it gets k neighbours if there are so many."""
    spark = vectors.sparkSession
    small_batches(spark, rows=10_000)
    good, asked = usable_vectors(vectors), usable_vectors(queries)
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in good.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect():
        same = F.size("embedding") == size["width"]
        found = found.unionByName(_nearest_of_length(good.filter(same), asked.filter(same), k, size["width"], size["count"]))
    return found


def _nearest_of_length(good: DataFrame, asked: DataFrame, k: int, width: int, total: int) -> DataFrame:
    """:func:`nearest` for ``total`` usable vectors that all have ``width`` components."""
    spark = good.sparkSession
    longest = good.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0] ** 0.5
    sample = matrix(good.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()["embedding"], width)
    rotation = learn_rotations(_lifted(sample, longest))

    audit = asked.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(AUDITED).toArrow()
    audit_ids, audit_x = audit["vec_id"].to_numpy(), matrix(audit["embedding"], width)
    norms = np.sqrt((audit_x * audit_x).sum(axis=1, keepdims=True))
    audit_codes = encode(np.column_stack([audit_x / norms, np.zeros(len(audit_x))]), rotation) if len(audit_x) else []

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch["vec_id"].to_numpy(), matrix(batch["embedding"], width)
            codes = encode(_lifted(x, longest), rotation)
            rows = []
            for own, query, code in zip(audit_ids, audit_x, audit_codes):
                best, scores = _best(ids, x, own, query, k)
                apart = np.bitwise_count(codes[best] ^ code).sum(axis=1, dtype=np.int32)
                rows += zip([int(own)] * len(best), ids[best].tolist(), scores.tolist(), apart.tolist())
            yield _batch(rows)

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    apart = [r["bits"] for r in ranked(good.mapInArrow(answer, FOUND)).select("bits").collect()]
    radius = int(np.ceil(np.quantile(apart, COVERED))) if apart else BITS

    blocks = max(spark.sparkContext.defaultParallelism, -(-total // ROWS))
    chunks = -(-asked.count() // QUERIES) or 1

    def search(asked: DataFrame, radius: int) -> DataFrame:
        """Each block of vectors meets each chunk of queries in a task of its own."""

        def tile(left: pa.Table, right: pa.Table) -> pa.Table:
            ids, x = left["vec_id"].to_numpy(), matrix(left["embedding"], width)
            index = SubstringIndex(encode(_lifted(x, longest), rotation)) if len(ids) else None
            rows = []
            for own, query in zip(right["vec_id"].to_numpy(), matrix(right["embedding"], width)) if index else ():
                code = encode(np.append(query / np.sqrt(query @ query), 0.0)[None], rotation)[0]
                near = index.within(code, radius)
                best, scores = _best(ids[near], x[near], own, query, k)
                rows += zip([int(own)] * len(best), ids[near][best].tolist(), scores.tolist(), [0] * len(best))
            return pa.Table.from_batches([_batch(rows)])

        def every(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        rows = good.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("chunk", every(chunks))
        wanted = asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")).withColumn("block", every(blocks))
        tiles = rows.groupBy("block", "chunk").cogroup(wanted.groupBy("block", "chunk"))
        return ranked(tiles.applyInArrow(tile, FOUND))

    found = stored(search(asked, radius))
    full = found.groupBy("query_id").agg(F.count("*").alias("n")).filter(F.col("n") >= min(k, total - 1))
    short = stored(asked.join(full, asked.vec_id == full.query_id, "left_anti"))
    if not short.isEmpty():
        again = short.select(F.col("vec_id").alias("query_id"))
        found = found.join(again, "query_id", "left_anti").unionByName(search(short, BITS))
    return found.select("query_id", "rank", "vec_id", "score")


def _batch(rows: list[tuple[int, int, float, int]]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32()]
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "bits"])


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
