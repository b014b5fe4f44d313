"""Keyed upserts from a continuously arriving feed.

A feed folder receives delivery files over time.  :func:`feed_stream` reads
it as a Structured Streaming source with the declared schema.
:func:`run_upsert` keeps the current version of every key in Spark's state
store (a streaming ``max`` over a struct ordered by delivery time and the
tie-break columns, the same rule as the batch merge).  The current rows are
read from that state, so nothing else is stored.  Progress and state live in the
checkpoint folder; a micro-batch that is replayed after a failure starts from the
state before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelytics.sources.tables import path_exists

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def feed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet delivery files of ``folder`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def use_scalable_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpointed) unless configured otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_upsert(stream: DataFrame, keys: Sequence[str], order: Sequence[str], checkpoint_dir: str) -> DataFrame:
    """Run the upsert stream until the feed is drained (``availableNow``); return the current rows.

    ``order`` lists the columns that decide which version of a key is
    current (largest wins, NULL lowest).
    """
    others = [c for c in stream.columns if c not in keys and c not in order]
    latest = stream.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in [*order, *others]])).alias("version"))
    query = (latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_rows(stream.sparkSession, checkpoint_dir, stream.schema, keys)


def current_rows(spark: SparkSession, checkpoint_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current row of every key, read from the state of an upsert stream as of its last finished batch."""
    if not path_exists(spark, f"{checkpoint_dir}/state"):  # nothing has been delivered yet
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(checkpoint_dir)
    (version,) = state.schema["value"].dataType.fieldNames()
    fields = dict(zip(keys, state.schema["key"].dataType.fieldNames()))
    return state.select(*[F.col(f"key.`{fields[c]}`").alias(c) if c in keys else F.col(f"value.`{version}`.`{c}`").alias(c)
                          for c in schema.fieldNames()])
