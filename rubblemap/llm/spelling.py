"""Grouping spelling variants of words under their most frequent form.

Two words differ by one inserted, deleted or replaced letter exactly if their common
prefix and common suffix together reach the longer length minus one.  One of the
two is then at least half as long as the longer word, so words are compared only
with those that share such a prefix or suffix.  They are dealt into tiles, each a
padded matrix of code points, and whole tiles are compared at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubblemap.llm.frames import small_batches, stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
TIMES = 2  # a form is at least so many times as frequent as its variant
TILE = 1024  # words of one side of a tile
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NEAR = "array<struct<word: string, near: long, best_n: long, best: string>>"


def words_in(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the texts; only A to Z are put in
    lower case.  A NULL text has none."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # Words of ASCII letters take the faster function.
    plain = F.length("word") == F.octet_length("word")
    return words.select(
        "doc_id", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITALS, CAPITALS.lower())).alias("word")
    )


def _common(columns: np.ndarray) -> np.ndarray:
    """How many first columns each pair of rows shares."""
    alike = np.ones((len(columns), len(columns)), bool)
    shared = np.zeros(alike.shape, np.uint8 if columns.shape[1] < 256 else np.int32)
    for column in columns.T:
        alike &= column[:, None] == column[None, :]
        if not alike.any():
            break
        shared += alike
    return shared


def _near_in_tile(codes: np.ndarray, lengths: np.ndarray, longer: int, by_suffix: bool) -> np.ndarray:
    """Pairs of distinct words one edit apart, the longer of them with ``longer``
    letters.  Pairs that share half a prefix count under that and not by suffix."""
    places = lengths[:, None] - 1 - np.arange(longer)
    turned = np.where(places >= 0, np.take_along_axis(codes, places.clip(min=0), 1), 0)
    prefix, suffix = _common(codes[:, :longer]), _common(turned)
    near = prefix.astype(np.int32) + suffix >= longer - 1
    near &= (lengths[:, None] == longer) | (lengths[None, :] == longer)
    near &= (prefix < longer // 2) == by_suffix
    np.fill_diagonal(near, False)
    return near


def _tile_results(words: list[str], counts: np.ndarray, own: np.ndarray, longer: int, by_suffix: bool, same: bool) -> list[dict]:
    """For each word with near ones in its tile: how many, and the most frequent.
    Unless both sides of the tile are the ``same`` block, pairs within one are left out."""
    text = np.array(words)
    codes = text.view(np.uint32).reshape(len(words), -1)
    codes = np.pad(codes, ((0, 0), (0, max(0, longer - codes.shape[1]))))
    near = _near_in_tile(codes.astype(np.uint8) if codes.max() < 256 else codes, np.char.str_len(text), longer, by_suffix)
    if not same:
        near &= own[:, None] != own[None, :]
    row, column = np.nonzero(near)
    order = np.lexsort((text, -counts))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(words), len(words))
    np.minimum.at(best, row, rank[column])
    found = np.bincount(row, minlength=len(words))
    return [
        {"word": words[i], "near": int(found[i]), "best_n": int(counts[order[best[i]]]), "best": words[order[best[i]]]}
        for i in np.flatnonzero(found).tolist()
    ]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for each of ``words`` (word, n; distinct) that
    has near ones.  ``best`` is the most frequent; of equal ones the first in
    code-point order.  Words under one prefix or suffix that exceed a tile are dealt
    out as pairs of blocks, so none is left out."""
    small_batches(words.sparkSession)

    @F.arrow_udf(NEAR)
    def compared(longer: pa.Array, by_suffix: pa.Array, same: pa.Array, groups: pa.Array) -> pa.Array:
        out = []
        members, ends = groups.flatten(), np.cumsum(groups.value_lengths().to_numpy())
        words, counts, own = (members.field(i) for i in range(3))
        words, counts, own = words.to_pylist(), counts.to_numpy(), own.to_numpy()
        keys = zip(longer.to_pylist(), by_suffix.to_pylist(), same.to_pylist())
        for key, end, start in zip(keys, ends, [0, *ends]):
            out.append(_tile_results(words[start:end], counts[start:end], own[start:end], *key))
        kind = pa.struct([("word", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
        return pa.array(out, pa.list_(kind))

    length = F.length("word")
    keys = [
        F.struct((length + more).alias("longer"), F.lit(by_suffix).alias("by_suffix"), part.alias("part"))
        for more in (0, 1)
        for half in [F.floor((length + more) / 2).cast("int")]
        for by_suffix, part in ((False, F.substr("word", F.lit(1), half)), (True, F.substr("word", length - half + 1, half)))
    ]
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / TILE).cast("int")
    tiled = (
        keyed.join(sizes, "key")
        .withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    tiles = tiled.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("word", "n", "own")).alias("group")
    )
    near = compared("key.longer", "key.by_suffix", F.col("i") == F.col("j"), "group")
    found = tiles.filter(F.size("group") > 1).select(F.explode(near).alias("w"))
    best = F.min(F.struct((-F.col("w.best_n")).alias("less"), F.col("w.best").alias("word")))
    return found.groupBy("w.word").agg(F.sum("w.near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("best_n"), F.col("best.word").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends.

    Each round doubles how far a word has followed.  Frequencies at least double
    from form to form, so there are few rounds."""
    done = forms.filter("form IS NULL").select("word", F.col("word").alias("root"))
    rising = stored(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while not rising.isEmpty():
        above = done.withColumn("last", F.lit(True)).unionByName(rising.withColumn("last", F.lit(False)))
        above = above.select(F.col("word").alias("root"), F.col("root").alias("next"), "last")
        risen = stored(rising.join(above, "root").select("word", F.col("next").alias("root"), "last"))
        done = done.unionByName(risen.filter("last").drop("last"))
        rising = risen.filter("NOT last").drop("last")
    return done


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word that is long and
    frequent enough.

    ``words`` has one row per occurrence (word).  ``n_near`` counts the words one edit
    away.  ``form`` is the most frequent of them if it occurs at least twice as often,
    else NULL, and ``root`` is where following the forms ends, the word itself if it
    has none.  Ties go to the first word in code-point order.  NULL is no word."""
    counted = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.filter(F.col("n") >= least_count))
    frequent = F.col("best_n") >= TIMES * F.col("n")
    forms = stored(
        counted.join(near_words(counted), "word", "left").select(
            "word",
            F.when(frequent, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best_n")).alias("form_n"),
        )
    )
    return forms.join(_roots(forms.select("word", "form")), "word").select("word", "form", "root", "n", "n_near", "form_n")
