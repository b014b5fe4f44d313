"""What each micro-batch of a feed changes: replaced versions taken away, new ones added.

A sum over current rows can be kept up to date without reading them again if every
change says both what it adds and what it replaces.  :func:`signed_versions` keeps the
current version of every id in the stream's own state and emits, for each id that gets a
newer one, the old version with sign -1 and the new one with sign +1.  Re-sent rows emit
nothing.  :func:`keep_sums` adds such changes to a small table of sums, once per
micro-batch even if one is replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from panelytics.sources.tables import latest_commit, read_stored, write_table

# Ids share state in groups, because a call for every single id costs more than its work.  A
# group's current versions are in memory while a batch touches it.  The number is fixed for
# the life of a checkpoint.
ID_GROUPS = 1024

# Columns that decide which version of a price id is current, largest first in this order,
# NULL lowest; times are in epoch microseconds.
ORDER = ["recorded_at", "value", "date_from", "date_to", "category_code", "region_code"]
TIMES = ("recorded_at", "date_from", "date_to")
VERSION = "id long, recorded_at long, value double, date_from long, date_to long, category_code long, region_code string"
_ARROW = pa.schema([("id", pa.int64()), ("recorded_at", pa.int64()), ("value", pa.float64()), ("date_from", pa.int64()),
                    ("date_to", pa.int64()), ("category_code", pa.int64()), ("region_code", pa.string())])


def replace_versions(held: pd.DataFrame, arrived: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The current versions after some rows arrived, and the signed changes that led there."""
    both = pd.concat([rows for rows in (held.assign(held=True), arrived.assign(held=False)) if len(rows)],
                     ignore_index=True)
    # Of equal rows the held one comes last and stays, so a copy changes nothing.
    latest = (both.sort_values([*ORDER, "held"], na_position="first").drop_duplicates("id", keep="last"))
    new = latest[~latest["held"].astype(bool)].drop(columns="held")
    old = held[held["id"].isin(new["id"])]
    changes = [rows for rows in (old.assign(sign=-1), new.assign(sign=1)) if len(rows)] or [new.assign(sign=1)]
    return latest.drop(columns="held"), pd.concat(changes, ignore_index=True)


class CurrentVersions(StatefulProcessor):
    """Holds the current versions of one group of ids."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getValueState("versions", "content binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = _ARROW.empty_table().to_pandas()
        if self.versions.exists():
            held = pa.ipc.open_stream(self.versions.get()[0]).read_all().to_pandas()
        current, changes = replace_versions(held, pd.concat(list(rows))[_ARROW.names])
        if len(changes):
            sink = pa.BufferOutputStream()
            table = pa.Table.from_pandas(current, schema=_ARROW, preserve_index=False)
            with pa.ipc.new_stream(sink, _ARROW, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            self.versions.update((sink.getvalue().to_pybytes(),))
            yield changes

    def close(self) -> None:
        pass


def signed_versions(prices: DataFrame, groups: int = ID_GROUPS) -> DataFrame:
    """The stream of price rows as changes: version columns and ``sign``.  Notes are left out."""
    rows = prices.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "id",
                         *[F.unix_micros(c).alias(c) if c in TIMES else F.col(c) for c in ORDER])
    changes = rows.groupBy("group").transformWithStateInPandas(
        CurrentVersions(), f"{VERSION}, sign int", outputMode="Append", timeMode="None")
    return changes.select("id", *[F.timestamp_micros(c).alias(c) if c in TIMES else F.col(c) for c in ORDER], "sign")


def keep_sums(changes: DataFrame, sums: Callable[[DataFrame], DataFrame], keys: list[str], result_root: str,
              checkpoint_dir: str, on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Drain a stream of signed changes into the stored table of their sums.

    ``sums(changes)`` aggregates signed rows by ``keys``; all its other columns are sums.
    The table is bounded by its keys and written anew by each micro-batch, together with the
    batch's number, so that a replayed batch is not added twice.  ``on_batch`` gets every
    batch's changes first.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        commit = latest_commit(batch.sparkSession, result_root)
        if commit and int(commit["marks"]["epoch"]) >= epoch:  # a replay, which must still renew the state
            batch.write.format("noop").mode("append").save()
            return
        batch.persist()
        try:
            if on_batch is not None:
                on_batch(batch, epoch)
            total = sums(batch)
            if commit:
                kept = read_stored(batch.sparkSession, result_root)
                both = kept.unionByName(total).groupBy(*keys)
                total = both.agg(*[F.sum(c).cast(kept.schema[c].dataType).alias(c) for c in kept.columns
                                   if c not in keys])
            write_table(total, result_root, marks={"epoch": str(epoch)})
        finally:
            batch.unpersist()

    query = (changes.writeStream.outputMode("append").foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
