"""Packing tokenised documents into training sequences of fixed capacity.

Documents become pieces no longer than a sequence.  Packing is hierarchical:
every partition packs its pieces by best fit; sequences that are nearly full are
done; the underfull ones travel on as single items, and ever fewer partitions
merge them by best fit again, as long as a round still saves sequences.  No task
ever holds more than a bounded number of items.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.llm.encoding import encoder
from panelytics.llm.scan import text_slices
from panelytics.llm.storage import stored
from panelytics.llm.token_files import with_end_token

ITEMS_PER_TASK = 50_000
FAN_IN = 4


def cut_document(length: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full pieces, the first one taking what is left over."""
    rest = length % capacity
    return ([rest] if rest else []) + [capacity] * (length // capacity)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, longest items first into the fullest bin that takes them.

    Open bins are kept by the room they have left; a bit for each room size that
    occurs finds the tightest one at once.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            room, number, made = capacity, made, made + 1
        bins[i], offsets[i] = number, capacity - room
        left = room - size
        if left:
            rooms[left].append(number)
            open_rooms |= 1 << left
    return bins, offsets


def _encode_pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int,
                   capacity: int) -> Iterator[pa.RecordBatch]:
    codec = encoder(tokenizer_json)
    item = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in text_slices(batch.column(1)):
            ids, bounds = with_end_token(*codec.encode(part), end_id)
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            owner, number, start, length, sums = [], [], [], [], []
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                at = a
                for n, size in enumerate(cut_document(b - a, capacity)):
                    owner.append(k)
                    number.append(n)
                    start.append(at - a)
                    length.append(size)
                    sums.append(zlib.crc32(raw[4 * at:4 * (at + size)]))
                    at += size
            yield pa.RecordBatch.from_pydict({
                "item": pa.array(np.arange(item, item + len(owner))),
                "doc_id": batch.column(0).take(pa.array([part.first + k for k in owner], pa.int64())),
                "piece": pa.array(number, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})
            item += len(owner)


def encode_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of all whole texts, each text ended by ``end_id``.

    Returns (item, doc_id, piece, start, length, ids_crc32); ``item`` tells rows
    apart even where a ``doc_id`` repeats or is null.  A null text counts as empty.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda b: _encode_pieces(b, tokenizer_json, end_id, capacity),
                           f"item long, doc_id {kind}, piece int, start long, length long, ids_crc32 long")


BINS = "bin long, fill long, held array<struct<item: long, offset: long>>"


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, level: int) -> Iterator[pa.RecordBatch]:
    """One best-fit round over a partition's bins (at first, a bin for each piece)."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    items = pa.Table.from_batches(batches).combine_chunks()
    fills = items["fill"].to_numpy()
    bins, shifts = best_fit(fills, capacity)
    held = items["held"].combine_chunks()
    held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
    sizes = np.diff(held.offsets.to_numpy())
    members = held.flatten()
    owner, shift = np.repeat(bins, sizes), np.repeat(shifts, sizes)
    offset = members.field("offset").to_numpy() + shift
    order = np.lexsort((offset, owner))
    counts = np.bincount(owner)
    base = (level << 56) | (TaskContext.get().partitionId() << 32)
    yield pa.RecordBatch.from_pydict({
        "bin": pa.array(base + np.arange(len(counts))),
        "fill": pa.array(np.bincount(bins, fills).astype(np.int64)),
        "held": pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
            pa.StructArray.from_arrays([members.field("item").take(pa.array(order)), pa.array(offset[order])],
                                       ["item", "offset"]))})


def pack_items(items: DataFrame, capacity: int = 1024, slack: int = 4) -> DataFrame:
    """Place (item, length) rows into sequences: (item, sequence_id, offset).

    Lengths are between 1 and ``capacity``.  Sequences with at most ``slack``
    unused tokens are final at once; the others take part in further rounds of
    best fit over ``FAN_IN`` times fewer partitions until a round no longer saves
    one in a thousand of them or all fit one task.
    """
    spark = items.sparkSession
    full = items.filter(F.col("length") >= capacity - slack)
    done = [full.select(F.col("item"), F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left = items.filter(F.col("length") < capacity - slack).select(
        F.col("item").alias("bin"), F.col("length").alias("fill"),
        F.array(F.struct("item", F.lit(0).cast("long").alias("offset"))).alias("held"))
    count, level, tasks = left.count(), 64, 0
    while count:
        tasks = max(1, -(-count // ITEMS_PER_TASK), tasks // FAN_IN)
        packed = stored(left.repartition(tasks, F.xxhash64("bin"))
                        .mapInArrow(lambda b, level=level: _pack(b, capacity, level), BINS), "sequences")
        underfull = packed.filter(F.col("fill") < capacity - slack)
        before, count, level = count, packed.count(), level + 1
        last = tasks == 1 or (level > 65 and count > 0.999 * before)
        final = packed if last else packed.filter(F.col("fill") >= capacity - slack)
        done.append(final.select(F.inline("held"), F.col("bin").alias("sequence_id"))
                    .select("item", "sequence_id", "offset"))
        if last:
            break
        left, count = underfull, underfull.count()
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns one row per piece: (doc_id, piece, start, length, ids_crc32,
    sequence_id, offset).  Only documents longer than a sequence are cut.  Empty
    and null texts still take one token, their end token.  An empty table gives
    no rows; other columns are ignored.
    """
    pieces = stored(encode_pieces(docs, tokenizer_json, end_id, capacity), "pieces")
    return pieces.join(pack_items(pieces.select("item", "length"), capacity), "item").drop("item")
