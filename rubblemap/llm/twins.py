"""Near-duplicate embeddings by small-world graphs.

Vectors with one label are dealt to shards and each shard gets a graph.  Every
vector searches every shard of its label.  The beam of a graph widens until an
audit finds nearly all sampled vectors again.  What a search finds is checked
by its cosine, and the links are joined to groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubblemap.llm.frames import small_batches, stored
from rubblemap.llm.smallworld import BATCH, SmallWorld
from rubblemap.llm.vectors import matrix, usable_vectors
from rubblemap.operators.components import connected_components
from rubblemap.sources.layers import read_table

LEAST = 0.93
RECALL = 0.995
SHARD = 20_000  # vectors of a graph, about
SLACK = 0.05  # how much less similar vectors a search for links passes through

FOUND = "a long, b long, links long"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _shard_links(members: pa.Table, queries: pa.Table, least: float) -> pa.Table:
    """Rows (a, b, links): a query, a member it is connected to, and how many
    vectors it links to here; or two connected members and 0."""
    rows: list[tuple[int, int, int]] = []
    if len(members) and len(queries):
        width = len(members["embedding"][0])
        ids, copies = members["vec_id"].to_numpy(), members["copies"].to_numpy()
        x = _unit(matrix(members["embedding"], width))
        graph = SmallWorld(x)
        graph.audit(RECALL, least)
        group = np.arange(len(ids))
        asked, q = queries["vec_id"].to_numpy(), _unit(matrix(queries["embedding"], width))
        reached = np.full(len(asked), -1)
        sorter = np.argsort(ids)
        place = sorter[np.searchsorted(ids, asked, sorter=sorter).clip(max=len(ids) - 1)]
        inside = ids[place] == asked
        for start in range(0, len(asked), BATCH):
            found, sims = graph.search(q[start : start + BATCH])
            for k, (near, close) in enumerate(zip(found, sims >= least - SLACK), start):
                near = near[close]
                if inside[k]:
                    near = np.union1d(near, place[k])
                if inside[k] or close.all():
                    near = graph.around(q[k].astype(np.float32), near, least - SLACK)
                near = near[x[near] @ q[k] >= least]
                if len(near):
                    reached[k] = near[0]
                    groups = np.unique(group[near])
                    if len(groups) > 1:
                        group[np.isin(group, groups)] = groups[0]
        # Links lead to the own group only, whose members are now all compared.
        order = np.argsort(group, kind="stable")
        for k in np.flatnonzero(reached >= 0):
            root = group[reached[k]]
            own = order[np.searchsorted(group, root, "left", order) : np.searchsorted(group, root, "right", order)]
            rows.append((int(asked[k]), int(ids[root]), int(copies[own[x[own] @ q[k] >= least]].sum())))
        rows += [(int(ids[i]), int(ids[g]), 0) for i, g in enumerate(group) if i != g]
    return pa.table([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["a", "b", "links"])


def similar_vectors(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    ``vectors`` has vec_id, embedding and label.  Two vectors with the same label
    and length link if a search finds them and their cosine is at least ``least``;
    n_links counts the others linked to, component_id is the smallest vec_id that
    links lead to, and ``kept`` marks the row that it names.  Vectors without a
    label, and NULL, zero or non-finite ones, link to nothing.  Equal vectors are
    searched once and count as often as they occur."""
    small_batches(vectors.sparkSession, rows=10_000)
    good = usable_vectors(vectors, "label").filter("label IS NOT NULL")
    good = good.withColumn("place", F.struct("label", F.size("embedding").alias("width")))
    classes = stored(
        good.groupBy("place", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    shards = F.ceil(F.count("*") / SHARD).cast("int")
    sizes = classes.groupBy("place").agg(shards.alias("shards"), F.ceil(shards / 4).cast("int").alias("chunks"))
    sized = classes.join(sizes, "place")

    def dealt(n: str, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["place", "shard", "chunk", "vec_id", "embedding", "copies"]
    members = sized.withColumn("shard", dealt("shards", 0)).withColumn("chunk", every("chunks")).select(*columns)
    queries = sized.withColumn("chunk", dealt("chunks", 1)).withColumn("shard", every("shards"))
    queries = queries.select(*(F.col(c).alias(c) for c in columns))
    keys = ["place", "shard", "chunk"]
    found = stored(
        members.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInArrow(lambda left, right: _shard_links(left, right, least), FOUND)
    )
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, F.col("vec_id") == F.col("a"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "place",
            "embedding",
            F.greatest(F.coalesce("links", F.lit(0)), F.col("copies")).alias("links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = good.join(named, ["place", "embedding"]).select("vec_id", (F.col("links") - 1).alias("n_links"), "component_id")
    alone = vectors.select("vec_id", "embedding", "label").join(good.select("vec_id").distinct(), "vec_id", "left_anti")
    everything = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return everything.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate stored embeddings."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
