"""Near-duplicate documents by SimHash, found through a Golay code.

A 64-bit fingerprint is cut into four segments of 16 bits.  If two fingerprints
differ in at most three bits, then some segment is equal in both and the next
one (in a circle) differs in at most one bit.  The next segment is read as a
word of the perfect (23, 12) Golay code, whose every word lies within three
bits of one codeword.  Decoding a segment and the segments one bit away from it
gives a few codeword indices, and two segments at most one bit apart always
share one.  Fingerprints meet under (segment, codeword index), and their exact
distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubblemap.llm.frames import small_batches, stored
from rubblemap.operators.components import connected_components
from rubblemap.sources.layers import read_table

SEED = 42
MAX_BITS = 3
PART = 1 << 20  # bytes of a long text that are hashed at a time
BLOCK = 8192  # fingerprints under one key that are compared at a time


def word_lists(data: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, part by part, so that few are held at a time."""
    start = 0
    while start < len(data):
        end = start + PART
        while end < len(data) and data[end] not in b" \t\n\r\x0b\f":
            end += 1
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the ``shingle``-word passages of a text, repeats included.

    A to Z count as lower case and words end at ASCII white space.  A bit is set
    if more than half of the passages' hashes have it.  A shorter text is one
    passage; a text without words has the fingerprint 0."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_lists((text or "").encode().lower()):
        tail += words
        if len(tail) < shingle:
            continue
        passages = map(b" ".join, zip(*(tail[i:] for i in range(shingle))))
        count = len(tail) - shingle + 1
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, passages, repeat(SEED)), np.uint64, count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        total += count
        tail = tail[count:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


@lru_cache(maxsize=1)
def _codeword_index() -> np.ndarray:
    """Index of the Golay codeword nearest to each 16-bit word."""
    generator = 0b101011100011
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ (generator << shift)])
    index = np.full(1 << 23, -1, np.int16)
    flips = [0, *(1 << i for i in range(23))]
    near = {a ^ b ^ c for a in flips for b in flips for c in flips}
    for error in near:
        index[codewords ^ error] = np.arange(len(codewords))
    return index[: 1 << 16].copy()


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs for an array of fingerprints (uint64)."""
    index = _codeword_index()
    segments = [(prints >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    flips = np.array([0, *(1 << i for i in range(16))])
    rows, keys = [], []
    for i in range(4):
        near = np.sort(index[segments[(i + 1) % 4][:, None] ^ flips], axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 28) | (segments[i][row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _stars(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(fingerprint, first fingerprint of its group) for those that chains of
    close fingerprints connect.  Found ones leave the search, so a dense group
    takes about one pass for each of its members that still finds others."""
    found = []
    rest = np.unique(prints)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            close = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= max_bits
            if close.any():
                queue += list(rest[close])
                found += [(int(x), int(first)) for x in rest[close]]
                rest = rest[~close]
    return found


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, distinct longs)
    lying within ``max_bits`` of each other, possibly through others.

    Keys shared by more than ``BLOCK`` fingerprints are dealt out as pairs of
    blocks, so that no task holds more than two blocks and none is left out."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            row, key = segment_keys(fp.view(np.uint64))
            yield pa.record_batch([pa.array(key), pa.array(fp[row])], ["key", "fp"])

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _stars(np.asarray(g, np.int64), max_bits)] for g in groups])

    keys = prints.mapInArrow(keyed, "key long, fp long")
    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    tiled = shared.withColumn("own", F.pmod(F.xxhash64("fp"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    )
    groups = tiled.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("fp").alias("group")
    )
    return groups.select(F.explode(linked("group")).alias("link")).select("link.a", "link.b").distinct()


def _prints_and_groups(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, version, fp) for each row of ``docs`` (doc_id, text), with a hash of
    the text and its fingerprint; and (fp, first, group) for each fingerprint, with the
    smallest doc_id and version and a fingerprint that names its group."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("version"), hashed("text").alias("fp")))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))
    first = stored(prints.groupBy("fp").agg(F.min(named).alias("first")))
    groups = connected_components(link_fingerprints(first.select("fp"), max_bits))
    placed = first.join(groups, first.fp == groups.node, "left")
    return prints, placed.select("fp", "first", F.coalesce("component", "fp").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links lead to, the own one
    included.  Documents without words share the fingerprint 0.  A NULL doc_id
    names no component, but the row stays."""
    prints, placed = _prints_and_groups(docs, shingle, max_bits)
    named = placed.groupBy("group").agg(F.min("first.doc_id").alias("component_id"))
    places = placed.join(named, "group").select("fp", "component_id")
    return prints.join(places, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without their near duplicates: of each group the one with the
    smallest doc_id stays, once.  Rows without a doc_id stay, and so do different
    documents that share one."""
    _, placed = _prints_and_groups(docs, 3, MAX_BITS)
    first = placed.groupBy("group").agg(F.min("first").alias("first"))
    kept = first.select(F.col("first.doc_id").alias("__id"), F.col("first.version").alias("__version"))
    keyed = docs.withColumns({"__id": F.col("doc_id"), "__version": F.xxhash64("text")})
    copy = F.row_number().over(Window.partitionBy("__id", "__version").orderBy("__id"))
    once = keyed.filter("__id IS NOT NULL").join(kept, ["__id", "__version"], "left_semi").withColumn("__copy", copy).filter("__copy = 1")
    return once.select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))
