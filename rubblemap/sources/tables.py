"""Named tables: replace, append with a fixed schema, keyed write-back.

A :class:`TableStore` maps table names to Parquet folders under one root.
The root comes from the ``rubblemap.table_root`` setting, else from the
session's warehouse folder, so on a cluster the tables land on the shared
storage the cluster already uses.  Each write is a plain Spark write, so a
job that is stopped part-way leaves either the old table or the new one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_ROOT_KEY = "rubblemap.table_root"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files it reads."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toUri().toString()


def configure_session(spark: SparkSession) -> None:
    """Runtime settings the jobs rely on.

    Constraint propagation is turned off: on wide rows with many derived
    columns (the place table, geometry arrays) Catalyst spends seconds per
    plan inferring constraints that never prune anything.  Adaptive
    execution and its skew-join splitting stay on, so a hot grid cell is
    split across tasks at run time."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Geometry rows are costly per byte; keep shuffle partitions of a few
    # hundred kilobytes instead of merging a whole small layer into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")


def table_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLE_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rubblemap"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one next to the tables only when
    the session has none (a cluster names its shared folder itself)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or (table_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared checkpoint folder and
    return it as read from there.  Later steps start from this table, so a lost
    executor costs them only the tasks it ran."""
    where = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)


class _Stage(NamedTuple):
    sources: tuple[DataFrame, ...]
    settings: dict
    files: list[tuple]
    where: str
    schema: T.StructType


# Stages that this process has stored, by application, root folder and table name.
_STAGES: dict[tuple[str, str, str], list[_Stage]] = {}


def file_state(df: DataFrame) -> list[tuple]:
    """For each folder that ``df`` reads from: when it changed, its files and bytes."""
    state = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in df.inputFiles()}):
        p, fs = _hadoop_path(df.sparkSession, folder)
        held = fs.getContentSummary(p)
        state.append((folder, fs.getFileStatus(p).getModificationTime(), held.getFileCount(), held.getLength()))
    return state


class TableStore:
    """Parquet tables addressed by name under ``root``.

    Every replacement is written as a new version folder
    ``<root>/<name>/v=<time>-<token>`` and readers take the newest version
    whose write finished (it has a ``_SUCCESS`` marker).  Nothing is ever
    deleted: a half-written version is simply not read, and a job that
    rewrites a table it is reading never reads the folder it writes."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or table_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        p, fs = _hadoop_path(self.spark, self.path(name))
        if not fs.exists(p):
            return []
        done = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith("v=") and fs.exists(child.suffix("/_SUCCESS")):
                done.append(child.getName())
        return sorted(done)

    def latest(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.path(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        where = self.latest(name)
        if where is None:
            raise FileNotFoundError(f"table {name!r} has no finished version under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(where)

    def _new_version(self, name: str) -> str:
        return f"{self.path(name)}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return it as stored;
        earlier versions are no longer read."""
        where = self._new_version(name)
        df.write.mode("errorifexists").parquet(where)
        return self.spark.read.schema(df.schema).parquet(where)

    def once(self, name: str, make: Callable[[], DataFrame], *sources: DataFrame, **settings) -> DataFrame:
        """``make()`` stored as ``name``, or what an earlier call stored.

        That is read again if it came from the same query over the same files, unchanged
        since, with equal ``settings``, in this Spark application.  ``make`` may depend
        on nothing but ``sources`` and ``settings``."""
        known = _STAGES.setdefault((self.spark.sparkContext.applicationId, self.root, name), [])
        files = [state for df in sources for state in file_state(df)]
        for stage in known:
            same = stage.settings == settings and stage.files == files
            if same and all(a.sameSemantics(b) for a, b in zip(stage.sources, sources)) and path_exists(self.spark, stage.where):
                return self.spark.read.schema(stage.schema).parquet(stage.where)
        table = self.replace(make(), name)
        known.append(_Stage(sources, settings, files, self.latest(name), table.schema))
        return table

    def rewrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace ``name`` with a frame computed from ``name`` itself (safe,
        since the new version goes to a folder of its own)."""
        return self.replace(df, name)

    def create_if_missing(self, name: str, schema: T.StructType) -> None:
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self._new_version(name))

    def append(self, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
        """Append rows to the current version, creating the table with
        ``schema`` when missing.  Rows are cast to the target schema by column
        name; a write failure raises instead of being skipped."""
        self.create_if_missing(name, schema)
        where = self.latest(name)
        conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        conformed.write.mode("append").parquet(where)
        return self.spark.read.schema(schema).parquet(where)

    def unique_name(self, base: str) -> str:
        """A fresh table name, for runs that must start without a target."""
        return f"{base}_{uuid.uuid4().hex[:12]}"


def replace_table(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    return store.replace(df, name)


def append_table(store: TableStore, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    return store.append(df, name, schema)


def write_back(
    target: DataFrame,
    values: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    reset: bool = False,
) -> DataFrame:
    """Keyed update: rows of ``target`` whose key appears in ``values`` take
    the new ``columns``; the others keep theirs (or NULL with ``reset``).
    No row is added, lost or repeated as long as ``values`` has unique keys."""
    marker = "__matched"
    v = values.select(*key, *[F.col(c).alias(f"__new_{c}") for c in columns]).withColumn(marker, F.lit(True))
    joined = target.join(v, on=list(key), how="left")
    out = {}
    for c in columns:
        old = F.lit(None).cast(target.schema[c].dataType) if reset else F.col(c)
        out[c] = F.when(F.col(marker).isNotNull(), F.col(f"__new_{c}")).otherwise(old)
    return joined.withColumns(out).select(*target.columns)


__all__ = [
    "TableStore",
    "append_table",
    "cut_lineage",
    "ensure_checkpoint_dir",
    "replace_table",
    "stored",
    "table_root",
    "write_back",
    "path_exists",
]
