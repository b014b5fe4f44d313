"""Reading source tables and storing derived tables.

* :func:`read_table` reads one Parquet table with its declared schema and
  fails when the file's schema differs.
* :func:`small_side` decides whether a join side may be broadcast: only when
  a bounded count proves it small; otherwise the join stays a shuffle join.
  :class:`Sources` applies it once to each code list it reads, and Spark
  carries the broadcast mark through projections, filters and ``distinct``
  into every join the code list takes part in.
* :func:`write_table` / :func:`read_stored` store a derived table as a new
  version folder and publish it with a commit record, so a rerun replaces the
  table for readers without deleting what an earlier run wrote, and a run that
  dies midway leaves the previous version in place.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelytics.sources.schemas import SCHEMAS

# Join sides with at most this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


class SchemaMismatch(ValueError):
    """A source file does not carry its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, *, verify: bool = True) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    The file footers are compared with the declared schema first (a metadata
    read, no data scan).  Extra columns in the file are ignored.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count shows at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows, so it stays cheap whatever the
    table size.  A larger side is returned unchanged and joins by shuffle.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


# Tables that are code lists or reference lists: small by nature, and joined
# to the facts by broadcast once a bounded count has confirmed their size.
CODE_LISTS = frozenset({"industries", "value_types", "calculations", "categories", "countries"})


class Sources:
    """The raw tables below one folder, read once per job and shared by its steps.

    Reusing the same DataFrame objects lets Spark reuse identical scans and
    exchanges when one plan reads a table twice.  Code lists are checked with
    :func:`small_side` when first read.
    """

    def __init__(self, spark: SparkSession, root: str, *, verify: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name, verify=self.verify)
            self._cache[name] = small_side(df) if name in CODE_LISTS else df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


# ---------------------------------------------------------------------------
# Stored tables: version folders plus commit records.

_PARTITIONS = "partitions"  # the mark that says which run wrote each partition

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("committed_at", T.DoubleType()),
    T.StructField("marks", T.MapType(T.StringType(), T.StringType())),
    T.StructField("columns", T.StringType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def feed_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None, str]:
    """Where to stream a table from: its folder, a file-name filter, and a mark of its first file.

    A table stored as a folder of files is streamed from that folder; a single
    file from the folder it lies in, by its name.  The mark changes when the
    table's oldest file is replaced, but not when files are added.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [(f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in fs.listStatus(path)
             if not f.getPath().getName().startswith(("_", "."))]
    mark = "-".join(map(str, min(files))) if files else ""
    if fs.getFileStatus(path).isDirectory():
        return table_path(root, name), None, mark
    return root, f"{name}.parquet", mark


def _commits(spark: SparkSession, table_root: str) -> list:
    path = f"{table_root}/_commits"
    if not path_exists(spark, path):
        return []
    return (spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path)
            .orderBy(F.col("version").desc()).limit(1).collect())


def latest_commit(spark: SparkSession, table_root: str) -> dict | None:
    """The newest commit record of a stored table, or ``None``."""
    rows = _commits(spark, table_root)
    if not rows:
        return None
    row = rows[0]
    return {"version": row["version"], "folder": row["folder"], "marks": dict(row["marks"] or {}),
            "columns": row["columns"]}


def write_table(df: DataFrame, table_root: str, *, partition_by: list[str] | None = None,
                marks: dict[str, str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``table_root`` and publish it.

    The data goes to a fresh folder; only after it is complete is a one-row
    commit record written.  Readers (:func:`read_stored`) see the newest
    committed version, so a failed write is invisible and a rerun replaces
    the table.  ``marks`` are stored with the commit (used by incremental
    jobs to remember how far they have read).
    """
    spark = df.sparkSession
    previous = latest_commit(spark, table_root)
    version = (previous["version"] + 1) if previous else 1
    folder = f"{table_root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    if partition_by:  # rows of one partition meet in few tasks, which write few files
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    _publish(spark, table_root, version, folder, marks, df.schema)
    return folder


def _publish(spark: SparkSession, table_root: str, version: int, folder: str, marks: dict[str, str] | None,
             schema: T.StructType) -> None:
    record = spark.createDataFrame(
        [(version, folder, time.time(), {k: str(v) for k, v in (marks or {}).items()}, schema.json())],
        _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(
        f"{table_root}/_commits/{version:08d}-{uuid.uuid4().hex[:12]}")


def write_partitions(df: DataFrame, table_root: str, column: str, values: Iterable[int],
                     marks: dict[str, str] | None = None) -> None:
    """Replace the given partitions of the table at ``table_root`` and publish the change.

    ``df`` holds all rows of these partitions and no others; a partition without rows
    disappears.  The rest of the table is neither read nor written: each partition is a
    folder per run, and the commit record says which run's folder counts.  ``marks`` are
    kept with the commit.  Without ``values`` no data is written.
    """
    spark = df.sparkSession
    previous = latest_commit(spark, table_root)
    version = (previous["version"] + 1) if previous else 1
    current = json.loads(previous["marks"][_PARTITIONS]) if previous else {}
    values = [str(v) for v in values]
    base = f"{table_root}/{column}"
    if values:
        run = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        (df.hint("rebalance", F.col(column)).withColumn("_run", F.lit(run)).write.mode("append")
         .partitionBy(column, "_run").parquet(base))
        written = {v for v in values if path_exists(spark, f"{base}/{column}={v}/_run={run}")}
        current = {v: r for v, r in current.items() if v not in values} | {v: run for v in written}
    _publish(spark, table_root, version, base, (marks or {}) | {_PARTITIONS: json.dumps(current)}, df.schema)


def read_partitions(spark: SparkSession, table_root: str, column: str) -> DataFrame:
    """The table that :func:`write_partitions` keeps, as of its newest commit."""
    commit = latest_commit(spark, table_root)
    if commit is None:
        raise FileNotFoundError(f"no committed version of {table_root}")
    schema, base = T.StructType.fromJson(json.loads(commit["columns"])), commit["folder"]
    paths = [f"{base}/{column}={v}/_run={run}" for v, run in json.loads(commit["marks"][_PARTITIONS]).items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(schema.fieldNames())


def read_stored(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the newest committed version of a stored table."""
    commit = latest_commit(spark, table_root)
    if commit is None:
        raise FileNotFoundError(f"no committed version of {table_root}")
    reader = spark.read
    if commit["columns"]:  # a table without rows may have no file to tell its columns
        reader = reader.schema(T.StructType.fromJson(json.loads(commit["columns"])))
    return reader.parquet(commit["folder"])
