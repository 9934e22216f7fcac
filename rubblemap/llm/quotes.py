"""Conversations from messages that quote each other.

Lines that start with ``>`` quote; the number of marks is the level.  What a
message quotes at one level are paragraphs of an earlier message's own text, so
the two are joined by hashes of paragraphs.  A short text such as "Thanks" occurs
in many conversations; there, what the quoted message itself quotes tells them
apart, which is the next level of the reply.  The messages of a conversation are then
put in the order of the replies, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubblemap.llm.frames import stored

MARKS = r"^(?:\x20?>)+\x20?"
SPANS = 64  # stretches of message ids in which a paragraph is looked for separately


def _passages(lines: Column, level: Column) -> Column:
    """Hashes of the paragraphs of one level, without regard to case, white space
    or line breaks.  Lines of other levels and empty ones end a paragraph."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")
    parts = F.transform(F.split(text, r"\n\s*\n"), lambda p: F.lower(F.trim(F.regexp_replace(p, r"\s+", " "))))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, text, passages): the own text of each message, and the hashes of
    the paragraphs at each level, its own being level 0.  ``below`` is a hash of all
    paragraphs one level down."""
    marked = F.transform(
        F.split(F.coalesce("text", F.lit("")), r"\r?\n", -1),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\x20", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("text"),
        ),
    )
    lines = messages.select("message_id", marked.alias("lines"))
    levels = F.array_union(F.array(F.lit(0)), F.transform("lines", lambda x: x["level"]))
    hashed = F.transform(levels, lambda n: F.struct(n.alias("level"), _passages(F.col("lines"), n).alias("hashes")))

    def with_below(all_levels: Column) -> Column:
        def below(x: Column) -> Column:
            down = F.filter(all_levels, lambda y: y["level"] == x["level"] + 1)
            return F.xxhash64(F.array_sort(F.coalesce(F.get(down, F.lit(0))["hashes"], F.array().cast("array<long>"))))

        return F.transform(all_levels, lambda x: F.struct(x["level"], x["hashes"], below(x).alias("below")))

    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"]), "\n")
    return lines.select(
        "message_id", F.trim(own).alias("text"), F.element_at(F.transform(F.array(hashed), with_below), 1).alias("passages")
    )


def _last_before(asked: DataFrame, sources: DataFrame, limits: list[float]) -> DataFrame:
    """``asked`` (key, message_id, others) with ``source_id``, the last message of
    ``sources`` (key, message_id) that has the key and an earlier id.

    Ids are cut into stretches at ``limits``, so that a frequent key is spread."""
    span = F.lit(0)
    for limit in limits:
        span = span + (F.col("message_id") >= limit).cast("int")
    asked, sources = asked.withColumn("span", span), sources.withColumn("span", span)
    ends = sources.groupBy("key", "span").agg(F.max("message_id").alias("end"))
    ends = ends.unionByName(asked.select("key", "span").distinct(), allowMissingColumns=True).groupBy("key", "span").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "span", F.max("end").over(earlier).alias("carried"))
    within = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    both = asked.withColumn("own", F.lit(None).cast("long")).unionByName(
        sources.withColumn("own", F.col("message_id")), allowMissingColumns=True
    )
    seen = both.withColumn("seen", F.max("own").over(within)).filter("own IS NULL")
    return seen.join(carried, ["key", "span"]).withColumn("source_id", F.coalesce("seen", "carried")).filter("source_id IS NOT NULL")


def find_parents(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id, level) for the messages that quote an earlier one.

    The lowest level that is found counts.  There, messages found together with what
    they quote come first, then those that share most paragraphs, then the latest."""
    found = parsed.select("message_id", F.explode("passages").alias("p")).select("message_id", "p.level", "p.below", F.explode("p.hashes").alias("hash"))
    keys = F.explode(
        F.array(
            F.struct(F.lit(0).alias("loose"), F.xxhash64("hash", "below").alias("key")),
            F.struct(F.lit(1).alias("loose"), F.col("hash").alias("key")),
        )
    )
    keyed = stored(found.select("message_id", "level", keys.alias("k")).select("message_id", "level", "k.*"))
    quotes = keyed.filter("level > 0").distinct()
    limits = parsed.approxQuantile("message_id", [i / SPANS for i in range(1, SPANS)], 0.005)
    linked = _last_before(quotes, keyed.filter("level = 0").select("key", "message_id").distinct(), sorted(set(limits)))
    shared = linked.groupBy("message_id", "level", "loose", "source_id").agg(F.count("*").alias("n"))
    rank = F.struct("level", "loose", (-F.col("n")).alias("fewer"), (-F.col("source_id")).alias("late"))
    best = shared.groupBy("message_id").agg(F.min(rank).alias("best"))
    return best.select("message_id", (-F.col("best.late")).alias("parent_id"), F.col("best.level").cast("long").alias("level"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text), in this order.

    ``messages`` has message_id (long, growing with time) and text.  The parent is
    the message quoted at the lowest level that is found, see :func:`find_parents`;
    only earlier messages than the reply count.  A message that quotes nothing known
    starts a conversation and names it.  ``depth`` counts replies from there.  A NULL
    text is empty, an empty text is no one's quote and rows without an id are left
    out.  Rows with the same id all stay and have one place in the conversation."""
    parsed = stored(parse_quotes(messages.select("message_id", "text").filter("message_id IS NOT NULL")))
    replies = stored(parsed.select("message_id").distinct().join(find_parents(parsed), "message_id", "left"))
    # Each round doubles how far up a message looks, until it sees the first one.
    tops = replies.filter("parent_id IS NULL").select("message_id", F.col("message_id").alias("top"), F.lit(0).cast("long").alias("depth"))
    rising = replies.filter("parent_id IS NOT NULL").select("message_id", F.col("parent_id").alias("top"), F.col("level").alias("depth"))
    while not rising.isEmpty():
        above = tops.withColumn("first", F.lit(True)).unionByName(rising.withColumn("first", F.lit(False)))
        above = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "first")
        risen = stored(
            rising.join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "first")
        )
        tops = tops.unionByName(risen.filter("first").drop("first"))
        rising = risen.filter("NOT first").drop("first")
    return (
        tops.join(replies.select("message_id", "parent_id"), "message_id")
        .join(parsed.select("message_id", "text"), "message_id")
        .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
        .orderBy("conversation_id", "depth", "message_id")
    )
