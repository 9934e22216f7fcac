"""Finding passages that repeat with a fixed period, and cutting the repeats.

A run is a stretch of words in which words ``period`` apart are equal, at least
three periods and 24 words long.  At each power of two, a text is cut into blocks
of so many words.  The sum of squared differences between a block and every
place of the window behind it is one convolution, taken exactly by a number
theoretic transform; where it is zero, the block occurs again.  A run whose period
lies between this power of two and the next holds such a block, so its period
is found, and comparing words at that distance gives both ends of the run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubblemap.llm.frames import small_batches
from rubblemap.llm.simhash import word_lists

LEAST_WORDS = 24
LEAST_PERIODS = 3
SMALLEST = 8  # words of the shortest blocks; a run of 24 words holds a whole one, repeated
PRIME = (3 << 30) + 1  # has roots of unity for transforms of up to 2**30 words
GENERATOR = 5
CELLS = 1 << 20  # numbers that are transformed at a time

FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"


@lru_cache(maxsize=64)
def _root_powers(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number theoretic transform of every row; its result is in bit-reversed
    order, which the inverse takes."""
    size = rows.shape[1]
    halves = [1 << i for i in range(size.bit_length() - 1)]
    for half in halves if inverse else reversed(halves):
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high, powers = pairs[:, :, 0], pairs[:, :, 1], _root_powers(half, inverse)
        if inverse:
            high = high * powers % PRIME
            pairs = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2)
        else:
            pairs = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME * powers % PRIME], axis=2)
        rows = pairs.reshape(len(rows), size)
    return rows * np.uint64(pow(size, -1, PRIME)) % PRIME if inverse else rows


def block_matches(words: np.ndarray, starts: np.ndarray, size: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) where the ``size`` words from ``start`` occur again
    ``after`` to ``after + size`` words later.  Numbers in ``words`` are positive."""
    found = []
    padded = np.concatenate([words, np.zeros(after + 2 * size, words.dtype)]).astype(np.uint64)
    for first in range(0, len(starts), max(1, CELLS // size)):
        part = starts[first : first + max(1, CELLS // size), None]
        block, window = padded[part + np.arange(size)], padded[part + after + np.arange(2 * size)]
        turned = np.zeros_like(window)
        turned[:, -np.arange(size)] = block
        products = _transform(_transform(turned) * _transform(window) % PRIME, inverse=True)[:, : size + 1]
        squares = np.zeros((len(part), 2 * size + 1), np.uint64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        own = (block * block % PRIME).sum(axis=1, keepdims=True)
        differences = (own + squares[:, size:] - squares[:, : size + 1] + 2 * (PRIME - products)) % PRIME
        row, shift = np.nonzero(differences == 0)
        found.append((part[row, 0], shift + after))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two equally long arrays have in common from their start."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(a)


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of an array of positive word numbers, by
    start and period.  The period is the smallest one and a run is as long as it
    can be."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][same]] = np.diff(order)[same]
    runs: list[tuple[int, int, int]] = []
    # Where known runs of shorter periods end; repeats inside them are theirs.
    covered = np.zeros(n, int)
    size = SMALLEST
    while n >= max(LEAST_WORDS, LEAST_PERIODS * size):
        blocks = n // size
        # Every word of a block that occurs again within reach does so itself.
        starts = np.flatnonzero(gap[: blocks * size].reshape(blocks, size).max(axis=1) < 2 * size) * size
        starts = starts[covered[starts] < np.minimum(n, starts + 3 * size)]
        start, distance = block_matches(words, starts, size, size)
        if size == SMALLEST:
            near = block_matches(words, starts, size, 0)
            start, distance = np.concatenate([start, near[0]]), np.concatenate([distance, near[1]])
        wanted = (distance > 0) & (distance < 2 * size)
        start, distance = start[wanted], distance[wanted]
        later = []
        for period in np.unique(distance).tolist():
            seeds = np.unique(start[distance == period])
            until = 0
            for i in seeds[seeds + size + period > covered[seeds]].tolist():
                if i < until or i + size + period <= covered[i]:
                    continue
                until = i + _agreeing(words[i : n - period], words[i + period :])
                begin = i - _agreeing(words[:i][::-1], words[period : i + period][::-1])
                length = until + period - begin
                if until < i + size or length < max(LEAST_WORDS, LEAST_PERIODS * period):
                    continue
                runs.append((begin, length, period))
                if period <= size:
                    np.maximum(covered[begin : begin + length], begin + length, out=covered[begin : begin + length])
                else:
                    later.append((begin, begin + length))
        for begin, end in later:
            np.maximum(covered[begin:end], end, out=covered[begin:end])
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None) -> dict:
    """Runs of a text, and its words without all but the first period of each."""
    data = (text or "").encode()
    numbers: dict[bytes, int] = {}
    parts = [np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64) for words in word_lists(data)]
    words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    runs = periodic_runs(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept, at, pieces = edges.cumsum() == 0, 0, []
    for part in word_lists(data):
        own = [w for w, keep in zip(part, kept[at : at + len(part)]) if keep] if runs else part
        pieces += [b" ".join(own)] if own else []
        at += len(part)
    return {
        "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
        "text": b" ".join(pieces).decode(),
    }


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` for each row's ``text``.

    ``runs`` lists start, length and period, counted in words from 0.  Words are what
    lies between ASCII white space.  ``collapsed`` has them without those that a
    run repeats, joined by single spaces.  A NULL text has no words.  Columns of
    these names are replaced; all rows stay."""
    small_batches(docs.sparkSession)
    kind = pa.struct(
        [("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), ("text", pa.string())]
    )

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([_collapse(t.as_py()) for t in texts], kind)

    others = [F.col(c) for c in docs.columns if c not in ("runs", "collapsed")]
    searched = docs.select(F.struct(*others).alias("row"), found("text").alias("found"))
    return searched.select("row.*", F.col("found.runs").alias("runs"), F.col("found.text").alias("collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run with the greatest length / period; of equal ones the first, then
    that with the smaller period.  NULL if there is none."""

    def better(best: Column, run: Column) -> Column:
        return F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of runs, the strongest one, and
    digests of all runs and of the collapsed text."""
    found = collapse_repetition(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{k}").alias(k) for k in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
