"""Quality grades by ordinal regression on hashed text.

Ratings are grades 0, 1, 2 ...  A cumulative-link model has one weight per
hashed feature, shared by all grades, and one threshold between neighbouring
grades: ``P(grade > k) = sigmoid(score - threshold[k])``.  It is fitted on a
bounded sample of rated documents and then grades every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.llm.frames import small_batches
from rubblemap.sources.layers import read_table

BITS = 18
SAMPLE = 16_000  # rated documents that the fit reads at most
RARE = 8
TELLING = 8.0

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_UPPER = np.array([65 <= c <= 90 for c in range(256)])
_LETTER = np.array([65 <= c <= 90 or 97 <= c <= 122 or c >= 128 for c in range(256)])
_MARK = np.isin(np.arange(256), list(_PUNCTUATION))


def features(text: str | None) -> np.ndarray:
    """Sorted feature numbers of a text: each distinct word, and how much of
    the text is upper case, punctuation or repetition, in steps."""
    data = (text or "").encode()
    words = data.translate(_TO_SPACE).split()
    distinct = set(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters, size = max(1, counts[_LETTER].sum()), max(1, len(data))
    distinct.add(b"upper %d" % (20 * counts[_UPPER].sum() // letters))
    distinct.add(b"marks %d" % (40 * counts[_MARK].sum() // size))
    distinct.add(b"twice %d" % (20 * sum(map(eq, words, words[1:])) // max(1, len(words))))
    distinct.add(b"new %d of %d" % (10 * len(distinct) // (len(words) + 1), len(words).bit_length()))
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, distinct), np.uint32, len(distinct))
    return np.unique(hashes >> (32 - BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature number and increasing ``thresholds``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        """P(grade > k) for each row of feature numbers and each threshold k."""
        score = np.array([self.weights[r].sum(dtype=np.float64) for r in rows])
        return _sigmoid(score[:, None] - self.thresholds)


def _telling(flat: np.ndarray, owner: np.ndarray, grades: np.ndarray, levels: int, size: int) -> np.ndarray:
    """Features in at least ``RARE`` rows whose grades differ from the average
    by ``TELLING`` standard errors; the others would only add noise."""
    seen = np.bincount(flat, minlength=size)
    found = np.zeros(size, bool)
    for k in range(levels):
        over = (grades > k).astype(np.float64)
        p = over.mean() if len(over) else 0.0
        excess = np.bincount(flat, (over - p)[owner], size)
        found |= np.abs(excess) > TELLING * np.sqrt(seen * p * (1 - p))
    return found & (seen >= RARE)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 200, penalty: float = 3e-5) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by full-batch Adam.

    With no rows, or one grade only, every weight is zero."""
    levels = int(grades.max()) if len(grades) else 1
    levels = max(levels, 1)
    size = 1 << BITS
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(rows)), sizes)
    common = _telling(flat, owner, grades, levels, size)
    keep = common[flat]
    flat, owner = flat[keep], owner[keep]
    share = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(levels)]).clip(0.01, 0.99)
    # thresholds = first + running sum of exp(gap), which keeps them in order
    theta = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(theta), 1e-2))
    params = np.concatenate([np.zeros(size), theta[:1], gaps])
    first, second = np.zeros_like(params), np.zeros_like(params)
    one = np.arange(len(rows))
    for step in range(1, steps + 1 if len(rows) else 1):
        w, base, gaps = params[:size], params[size], params[size + 1 :]
        cuts = base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        score = np.bincount(owner, w[flat], len(rows))
        above = _sigmoid(score[:, None] - np.concatenate([[-np.inf], cuts, [np.inf]]))
        upper, lower = above[one, grades], above[one, grades + 1]
        p = np.maximum(upper - lower, 1e-9)
        du, dl = upper * (1 - upper) / p, lower * (1 - lower) / p
        slope = (dl - du) / len(rows)
        dcut = np.bincount(grades, du, levels + 2)[1 : levels + 1] - np.bincount(grades + 1, dl, levels + 2)[1 : levels + 1]
        dcut /= len(rows)
        grad = np.concatenate([
            np.bincount(flat, slope[owner], size) + penalty * w,
            [dcut.sum()],
            np.exp(gaps) * np.cumsum(dcut[::-1])[::-1][1:],
        ])
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad * grad
        params = params - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    cuts = params[size] + np.concatenate([[0.0], np.cumsum(np.exp(params[size + 1 :]))])
    return OrdinalModel(np.where(common, params[:size], 0).astype(np.float32), cuts)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` rated documents, drawn by a hash of their id.

    ``docs`` has doc_id and text, ``ratings`` doc_id and an integer grade from 0;
    rows without an id or grade are left out, a NULL text counts as empty."""
    small_batches(docs.sparkSession)
    drawn = (
        ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(sample)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([batch["grade"], found], ["grade", "features"])

    rated = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("grade", "text")
    table = rated.mapInArrow(encode, "grade int, features array<int>").toArrow()
    rows = [np.asarray(x.values) for x in table["features"].combine_chunks()] if len(table) else []
    return fit_ordinal(rows, table["grade"].to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add expected_grade (the sum of P(grade > k)) and tail_probability (of the
    highest grade) to every row; columns of these names are replaced.  A NULL
    text is graded as an empty one."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("expected double, tail double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        above = model.above([features(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected": above.sum(axis=1), "tail": above[:, -1]})

    kept = [c for c in docs.columns if c not in ("expected_grade", "tail_probability")]
    g = docs.select(*kept, graded("text").alias("__graded"))
    return g.select(*kept, F.col("__graded.expected").alias("expected_grade"), F.col("__graded.tail").alias("tail_probability"))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic text, 1 for low quality, 2 for good text."""
    return labels.select(
        "doc_id",
        F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"),
    )


LEAST_TAIL = 0.4


def quality_grades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its probability of the best grade, and
    whether that is high enough to select it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_ratings(docs, grades_from_labels(read_table(spark, data_dir, "labels")))
    return grade_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= LEAST_TAIL).alias("selected")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents likely enough to have the best grade, with their columns."""
    model = fit_on_ratings(docs, grades_from_labels(read_table(spark, data_dir, "labels")))
    graded = grade_documents(docs.withColumn("__row", F.struct(*docs.columns)).select("__row", "text"), model)
    return graded.filter(F.col("tail_probability") >= LEAST_TAIL).select("__row.*")
