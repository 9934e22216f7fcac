"""Packing tokenised documents into training sequences of several lengths.

A document longer than the longest window first fills whole windows; what is
left of it goes to the shortest window it fits.  Tiers are packed from the
longest down.  The gap behind a document is filled with the longest pieces of
shorter tiers that fit, and closed by a cut, so every window is full.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from rubblemap.llm.frames import small_batches
from rubblemap.sources.layers import read_table

WINDOWS = (512, 1024, 2048)
END_ID = 1
BLOCK_TOKENS = 1 << 21  # tokens that are packed together
STEP_TOKENS = 1 << 15  # tokens of one step group
# Where byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "window int, step_group long"
)


class TextEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    ``path`` is a byte-level vocabulary whose ids follow the order of its merges.
    The ids are those of its own tokenizer, which also takes over the few texts
    with longer runs of white space than the faster one can split."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        # The vocabulary writes bytes that do not print as characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(printed))
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte.__getitem__, word)): i for word, i in vocabulary.items() if word not in special}
        self.fast = Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)

    def __call__(self, text: str) -> bytes:
        try:
            if any(s in text for s in self.special):
                ids = self.fast.encode(text, allowed_special="all")
            else:
                ids = self.fast.encode_ordinary(text)
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _close(window: int, pool: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Take pieces (length, document, start) that fill ``window`` exactly from
    ``pool``, which is sorted and holds at least that many tokens."""
    taken, gap = [], window
    while gap:
        i = bisect_right(pool, gap, key=lambda piece: piece[0])
        if i:
            piece = pool.pop(i - 1)
        else:
            length, doc, start = pool.pop()
            insort(pool, (length - gap, doc, start + gap))
            piece = (gap, doc, start)
        taken.append(piece)
        gap -= piece[0]
    return taken


def pack(
    pieces: list[tuple[int, int, int]], windows: tuple[int, ...] = WINDOWS, last: bool = True
) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], list[tuple[int, int, int]]]:
    """Sequences (window, pieces) and the pieces left over.

    Pieces are (length, document, start).  With ``last`` nothing is left over:
    the end is packed into ever smaller powers of two, so it needs no padding."""
    longest = windows[-1]
    sequences, pool = [], []
    for length, doc, start in pieces:
        whole = length // longest * longest
        sequences += [(longest, [(longest, doc, start + i)]) for i in range(0, whole, longest)]
        if length > whole:
            pool.append((length - whole, doc, start + whole))
    pool.sort()
    total = sum(piece[0] for piece in pool)
    for window, shorter in zip(reversed(windows), (*reversed(windows[:-1]), 0)):
        while total >= window and pool[-1][0] > shorter:
            first = pool.pop()
            if first[0] > window:
                insort(pool, (first[0] - window, first[1], first[2] + window))
                first = (window, *first[1:])
            sequences.append((window, [first, *_close(window - first[0], pool)]))
            total -= window
    while last and total:
        window = 1 << (total.bit_length() - 1)
        sequences.append((window, _close(window, pool)))
        total -= window
    return sequences, pool


def step_groups(sequences: list[tuple[int, list[tuple[int, int, int]]]]) -> list[int]:
    """A group number for each sequence.  Groups hold windows of one length and
    about ``STEP_TOKENS`` tokens; the costliest sequences for attention (by the
    sum of squared lengths) are dealt out first, back and forth."""
    tiers = defaultdict(list)
    for i, (window, pieces) in enumerate(sequences):
        tiers[window].append((-sum(p[0] ** 2 for p in pieces), i))
    groups, first = [0] * len(sequences), 0
    for window in sorted(tiers):
        count = -(-len(tiers[window]) * window // STEP_TOKENS)
        for rank, (_, i) in enumerate(sorted(tiers[window])):
            lap, place = divmod(rank, count)
            groups[i] = first + (count - 1 - place if lap % 2 else place)
        first += count
    return groups


def pack_documents(docs: DataFrame, tokenizer: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``docs`` has doc_id and text; every row counts as a document of its own and a
    NULL text as an empty one.  Each document ends with the id 1.  ``ids`` holds
    the piece's token ids as little-endian 32-bit integers, ``start`` how many ids
    of the document come before it, ``offset`` its place in the sequence.  Each
    task packs the rows it reads, so texts are not shuffled."""
    small_batches(docs.sparkSession, rows=200)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        base = TaskContext.get().partitionId() << 33
        next_sequence = next_group = base
        held: list[tuple[int, int, int]] = []
        texts: dict[int, tuple[int | None, bytes]] = {}
        row = tokens = 0

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_group, held, texts, tokens
            sequences, held = pack(held, windows, last)
            groups = step_groups(sequences)
            rows = []
            for k, (window, pieces) in enumerate(sequences):
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids = texts[doc]
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, part, len(ids) // 4, next_sequence + k, offset, window, next_group + groups[k]))
                    offset += length
            next_sequence += len(sequences)
            next_group += max(groups, default=-1) + 1
            texts = {doc: texts[doc] for _, doc, _ in held}
            tokens = sum(piece[0] for piece in held)
            for i in range(0, len(rows), 4096):
                columns = [pa.array(c, t) for c, t in zip(zip(*rows[i : i + 4096]), kinds)]
                yield pa.record_batch(columns, names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = encode(text.as_py() or "")
                texts[row] = (doc_id, found + END_ID.to_bytes(4, "little"))
                held.append((len(found) // 4 + 1, row, 0))
                tokens += len(found) // 4 + 1
                row += 1
                if tokens >= BLOCK_TOKENS:
                    yield from close(last=False)
        yield from close(last=True)

    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in PIECES.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(packed, PIECES)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the stored documents into sequences of at most 2048 tokens."""
    return piece_digests(read_table(spark, data_dir, "documents"), tokenizer_file())


def pack_kept_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the given documents in their order, with their token ids."""
    return pack_documents(docs, tokenizer_file())
