"""Secrets in texts: known shapes, and strings that look random.

Known shapes are found by patterns.  Beyond them, every long unbroken string is
measured by the Shannon entropy of a sliding window.  Random strings of few
different characters reach less of it, so each class of characters has its own
limit.  Strings on the allow-list (plain words, numbers, UUIDs and the like) are
not reported.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.sources.layers import read_table


class Kind(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more;
    with ``entropy``, also a window with that many bits per character."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    entropy: float | None = None


KNOWN = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
WINDOW = 20
# Of random strings of 20 characters, 3 % (hexadecimal) or under 1 % stay below.
RANDOM = (
    Kind("random_hex", r"[0-9A-Fa-f]{20,}", entropy=3.0),
    Kind("random_lower", r"[a-z0-9]{20,}", entropy=3.3),
    Kind("random_upper", r"[A-Z0-9]{20,}", entropy=3.3),
    Kind("random_base64", r"[A-Za-z0-9+/_=-]{20,}", entropy=3.6),
)
# Words and paths of words, numbers, UUIDs, alphabets in order.
ALLOWED = (
    r"^[A-Za-z/_=-]+$|^[0-9/_=-]+$|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
    r"|(?i:0123456789|abcdefghij)|^[a-z]+([/_-][a-z0-9]{1,12})+$"
)
MARK = "[secret]"
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"
PART = 16  # spans that are listed together
GAPS = "array<struct<start:int,end:int>>"
BLOCK = 2048  # characters of a text that are cut together


def peak_entropy(word: Column, window: int = WINDOW, enough: float = math.inf) -> Column:
    """Largest Shannon entropy, in bits per character, of ``window`` characters
    in a row of an ASCII string; 0 for shorter strings.

    The sum of n * log2(n) over the counts follows the window: one character
    leaves and one enters at each step, and only these two are counted.  Once a
    window has ``enough`` entropy the rest is not measured."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"), F.lit(0).alias("i"))
    # What one more character adds to the sum if it is there n times already.
    weights = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    added = F.array(*(F.lit(b - a) for a, b in zip(weights, weights[1:])))

    def moved(codes: Column) -> Column:
        def step(state: Column, enters: Column) -> Column:
            i = state["i"] + 1
            stay = F.slice(codes, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))

            def gain(code: Column) -> Column:
                return F.get(added, F.size(stay) - F.size(F.array_remove(stay, code)))

            total = state["sum"] + gain(enters) - F.when(i > window, gain(F.get(codes, i - window - 1))).otherwise(0.0)
            reached = F.when(i >= window, F.greatest(state["peak"], math.log2(window) - total / window)).otherwise(state["peak"])
            moved = F.struct(total.alias("sum"), reached.alias("peak"), i.alias("i"))
            return F.when(state["peak"] >= enough, state).otherwise(moved)

        return F.aggregate(codes, start, step, lambda state: state["peak"])

    return F.element_at(F.transform(F.array(codes), moved), 1)


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Sorted array of (start, order, kind, end) in code points, end exclusive."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else found
    # Between the matches lie the gaps; both together give the positions.
    steps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("last"), F.array().cast(f"array<{SPANS}>").alias("full"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        holds = part["match"].isNotNull() & (F.length(part["value"]) >= kind.least)
        if kind.entropy is not None:
            holds = holds & ~part["value"].rlike(ALLOWED) & (peak_entropy(part["value"], enough=kind.entropy) >= kind.entropy)
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), end.alias("end"))
        # Arrays are copied when they grow, so long lists are kept in parts.
        is_full = F.size(state["last"]) >= PART
        return F.struct(
            end.alias("at"),
            F.when(holds, F.concat(F.when(is_full, none).otherwise(state["last"]), F.array(span)))
            .when(is_full, none)
            .otherwise(state["last"])
            .alias("last"),
            F.when(is_full, F.concat(state["full"], F.array(state["last"]))).otherwise(state["full"]).alias("full"),
        )

    found = F.aggregate(steps, start, step, lambda state: F.concat(F.flatten(state["full"]), state["last"]))
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add the array columns ``known_spans`` and ``random_spans`` to every row.

    A span has start, order, kind and end, counted in code points of ``text``
    with the end exclusive.  Matches of one kind do not overlap; those of two
    kinds may.  A NULL text has no spans.  Columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    known = F.array_sort(F.concat(*(_spans(text, kind, i) for i, kind in enumerate(KNOWN))))
    random = F.array_sort(F.concat(*(_spans(text, kind, len(KNOWN) + i) for i, kind in enumerate(RANDOM))))
    return docs.withColumns({"known_spans": known, "random_spans": random})


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the known ones, all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("known_spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind.name))).cast("long").alias(f"n_{kind.name}") for kind in KNOWN
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("known_spans")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known_spans", "random_spans"))).alias("spans"),
    )


def without_secrets(text: Column, spans: Column, mark: str = MARK) -> Column:
    """``text`` with every span, or run of overlapping spans, put as ``mark``.

    ``spans`` are sorted by start.  A text may hold tens of thousands of them."""
    none = F.array().cast(GAPS)
    start = F.struct(F.lit(0).alias("at"), none.alias("last"), F.array().cast(f"array<{GAPS}>").alias("full"))

    def step(state: Column, span: Column) -> Column:
        apart = (span["start"] >= state["at"]) & (span["end"] > span["start"])
        gap = F.array(F.struct(state["at"].alias("start"), span["start"].alias("end")))
        # Arrays are copied when they grow, so long lists are kept in parts.
        is_full = F.size(state["last"]) >= PART
        last = F.when(is_full, none).otherwise(state["last"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(last, gap)).otherwise(last).alias("last"),
            F.when(is_full, F.concat(state["full"], F.array(state["last"]))).otherwise(state["full"]).alias("full"),
        )

    def gaps(state: Column) -> Column:
        rest = F.array(F.struct(state["at"].alias("start"), F.length(text).alias("end")))
        return F.concat(F.flatten(state["full"]), state["last"], rest)

    # Finding a position means counting from the start, so it is done in short blocks.
    def block(i: Column) -> Column:
        return F.substr(text, i * BLOCK + 1, F.lit(BLOCK))

    def cut(blocks: Column) -> Column:
        def piece(gap: Column) -> Column:
            def part(i: Column) -> Column:
                first = F.greatest(gap["start"] - i * BLOCK, F.lit(0))
                return F.substr(F.get(blocks, i), first + 1, F.least(gap["end"] - i * BLOCK, F.lit(BLOCK)) - first)

            across = F.sequence(F.floor(gap["start"] / BLOCK).cast("int"), F.floor((gap["end"] - 1) / BLOCK).cast("int"))
            return F.when(gap["end"] > gap["start"], F.array_join(F.transform(across, part), "")).otherwise("")

        return F.array_join(F.transform(F.aggregate(spans, start, step, gaps), piece), mark)

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")), block)
    return F.when(F.size(spans) > 0, F.element_at(F.transform(F.array(blocks), cut), 1)).otherwise(text)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with every secret replaced by a mark; all rows stay."""
    found = find_secrets(docs)
    text = without_secrets(F.col("text"), F.array_sort(F.concat("known_spans", "random_spans")))
    masked = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)
