"""Removing lines that many documents repeat, such as menus and notices.

Documents are taken in batches, those with the largest ids first.  The hashes of
all lines seen so far lie in sorted runs.  A merge anti join of a batch with the
runs leaves the lines that are new, whose largest document is therefore known,
and these form a run of their own.  Runs of one level are merged into one of the
next, so there are never many.  Only lines that came up again are counted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.llm.frames import stored
from rubblemap.sources.layers import read_table
from rubblemap.sources.tables import ensure_checkpoint_dir

LEAST_CHARS = 40
LEAST_DOCS = 5
BATCHES = 8
FAN_IN = 4  # runs of a level that are merged into one of the next
HOT_LINES = 50_000  # at most so many lines are frequent enough to be broadcast

HASH = ["high", "low"]
SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Lines seen so far (high, low, doc_id), as runs sorted by hash.

    A run is a table in buckets of the hash, so joins read it as it lies.  No line
    is in two runs."""

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written: list[str] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        # The runs leave the catalogue; what was read from them stays readable.
        for name in self.written:
            self.spark.sql(f"DROP TABLE {name}")

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash is in no run."""
        for run in self.tables():
            lines = lines.join(run.select(*HASH).hint("merge"), HASH, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Write ``lines``, none of them seen before, as a run and merge full levels."""
        self.levels[0].append(self._write(lines))
        for i, level in enumerate(self.levels):
            if len(level) < self.fan_in:
                break
            merged = self.spark.table(level[0])
            for name in level[1:]:
                merged = merged.unionByName(self.spark.table(name))
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._write(merged.repartition(self.buckets, *HASH)))
            level.clear()

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        where = f"{ensure_checkpoint_dir(self.spark)}/{name}"
        lines.write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", where).saveAsTable(name)
        self.written.append(name)
        return name


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """(doc_id, version, place, high, low) for each line that is long enough."""
    key = F.translate(F.btrim("line", F.lit(SPACE)), CAPITALS, CAPITALS.lower())
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("place", "line")
    )
    keyed = lines.select("doc_id", "version", "place", key.alias("key")).filter(F.length("key") >= least_chars)
    return keyed.select("doc_id", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def _repeated_lines(docs: DataFrame, least_chars: int, batches: int) -> DataFrame:
    """The rows of ``_long_lines`` whose line a document with a larger id has too."""
    limits = set(docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else [])
    batch = F.lit(0)
    for limit in limits:
        batch = batch + (F.col("doc_id").cast("double") < limit).cast("int")
    where = f"{ensure_checkpoint_dir(docs.sparkSession)}/{uuid.uuid4().hex}"
    found = _long_lines(docs, least_chars).withColumn("batch", batch)
    found.write.partitionBy("batch").parquet(where)
    lines = docs.sparkSession.read.schema(found.schema).parquet(where)
    with LineRuns(docs.sparkSession) as runs:
        for i in range(len(limits) + 1):
            own = lines.filter(F.col("batch") == i).groupBy(*HASH).agg(F.max("doc_id").alias("doc_id"))
            runs.add(runs.unseen(own))
        again = lines.drop("batch")
        for run in runs.tables():
            again = again.join(run, [*HASH, "doc_id"], "left_anti")
        return stored(again)


def drop_repeated_lines(
    docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` (doc_id, text, others) without the lines that at least ``least_docs``
    documents share; the document with the largest id keeps them.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z; shorter ones than ``least_chars`` then always stay.
    ``n_lines`` counts the lines of the text before, ``n_dropped`` those removed;
    columns of these names are replaced.  A NULL text is one empty line and becomes
    an empty text.  Rows with the same doc_id are one document.  Those without one
    count for no line and stay as they are."""
    again = _repeated_lines(docs.select("doc_id", "text"), least_chars, batches)
    counts = again.select(*HASH, "doc_id").distinct().groupBy(*HASH).agg(F.count("*").alias("docs"))
    counts = stored(counts.filter(F.col("docs") >= least_docs - 1))
    # No more than HOT_LINES lines can each have more than this share of the total.
    share = (counts.agg(F.sum("docs")).first()[0] or 0) / HOT_LINES
    hot = counts.filter(F.col("docs") > share).select(*HASH, F.lit(True).alias("hot"))
    marked = again.join(F.broadcast(hot), HASH, "left")
    others = marked.filter("hot IS NULL").join(counts.filter(F.col("docs") <= share).select(*HASH), HASH, "left_semi")
    places = marked.filter("hot").unionByName(others).groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct(*docs.columns).alias("row"))
    lines = _lines(F.col("row.text"))
    text = F.transform(
        F.array(lines),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places")), lambda i: F.get(lines, i)
            ),
            "\n",
        ),
    )[0]
    others = [F.col(f"row.{c}").alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return rows.join(places, ["doc_id", "version"], "left").select(
        *others,
        F.when(F.col("places").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(text).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: its lines, those dropped and a digest of the rest."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
