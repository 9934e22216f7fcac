"""Judging URLs by rules and by a list of canonical URLs.

Listed entries are put into a blocked Bloom filter, one 64-bit word per block,
which grows with the list.  Only what passes it is joined to the exact entries, so
nothing is judged by a false positive.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY = 12


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Canonical parts of a URL: the host in lower case (A to Z only) and the path
    without query and fragment; both empty if it is NULL or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def _bits(key: Column) -> Column:
    """Three bits of a 64-bit word, chosen by the upper part of the hash."""
    word = F.lit(0).cast("long")
    for shift in (40, 46, 52):
        place = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63))
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int")))
    return word


def bloom_filter(entries: DataFrame) -> tuple[DataFrame, int]:
    """(block, word) rows of the filter over ``entries`` (key: long), and the
    number of blocks."""
    blocks = entries.count() * BITS_PER_ENTRY // 64 + 1
    hashed = entries.select(F.pmod("key", F.lit(blocks)).alias("block"), _bits(F.col("key")).alias("bits"))
    return hashed.groupBy("block").agg(F.bit_or("bits").alias("word")), blocks


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has (host, path, verdict).  A rule holds for its host and all
    subdomains if the page's path starts with the rule's; the longest one wins,
    and of equally long ones the one that sorts first.  Without a rule, the
    verdict is ``block`` if ``listed`` (url) has the same canonical URL, else
    ``allow``, and ``rule`` is NULL.  Rules with a NULL part are left out."""
    rules = rules.select("host", "path", "verdict").dropna()
    labels = F.size(F.split("host", r"\."))
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    own = [F.struct(F.lit(False).alias("by_rule"), F.col("host").alias("h"), F.col("path").alias("p"))]
    parts = [
        F.struct(
            F.lit(True).alias("by_rule"),
            F.substring_index("host", ".", -s["labels"]).alias("h"),
            F.substring("path", 1, s["chars"]).alias("p"),
        )
        for s in shapes
    ]
    asked = (
        addresses.filter("host <> ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.array_distinct(F.array(*own, *parts))).alias("part"))
        .select("host", "path", "part.*")
        .withColumn("key", F.xxhash64("by_rule", "h", "p"))
    )
    of_rules = rules.select(F.lit(True).alias("by_rule"), F.col("host").alias("h"), F.col("path").alias("p"), "verdict")
    h, p = host_and_path(F.col("url"))
    of_list = listed.select(F.lit(False).alias("by_rule"), h.alias("h"), p.alias("p"), F.lit("block").alias("verdict"))
    entries = of_rules.unionByName(of_list.filter("h <> ''")).distinct()
    words, blocks = bloom_filter(entries.select(F.xxhash64("by_rule", "h", "p").alias("key")))
    possible = (
        asked.withColumn("block", F.pmod("key", F.lit(blocks)))
        .join(words, "block")
        .filter(F.col("word").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
        .select("host", "path", "by_rule", "h", "p")
    )
    rule = F.concat("h", "p")
    rank = F.struct((~F.col("by_rule")).alias("listed"), (-F.length(rule)).alias("length"), rule.alias("rule"), "verdict")
    judged = possible.join(entries, ["by_rule", "h", "p"]).groupBy("host", "path").agg(F.min(rank).alias("best"))
    return addresses.join(judged, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(~F.col("best.listed"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
