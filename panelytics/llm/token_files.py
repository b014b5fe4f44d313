"""Token ids on disk at the fewest bits the vocabulary allows.

A shard is one self-contained binary value:

* header, six little-endian 64-bit numbers: format mark, bits per id, documents,
  ids, ids per block, blocks;
* document offsets: where each document's ids begin, and the end;
* block offsets: the 32-bit payload word at which each block begins, and the end;
* payload: blocks of ids, each id in exactly ``bits`` bits, lowest bits first.

Any id range is read by unpacking only the blocks it touches, with array shifts.
Spark writes the shards as rows of a Parquet table in ascending document order,
so any store Spark can write to will do and a lost task is simply repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelytics.llm.encoding import encoder
from panelytics.llm.scan import text_slices
from panelytics.llm.storage import task_count
from panelytics.sources.tables import small_side

MARK = 0x314B434150444954
BLOCK = 4096
LANES = 32
SHARD_IDS = 1 << 21


def id_bits(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids as 32-bit words, ``bits`` bits each; the last group of 32 ids is filled up with zeros."""
    rows = np.zeros((-(-len(ids) // LANES), LANES), np.uint32)
    rows.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(rows), bits), np.uint32)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 32)
        words[:, word] |= rows[:, lane] << np.uint32(shift)
        if shift + bits > 32:
            words[:, word + 1] |= rows[:, lane] >> np.uint32(32 - shift)
    return words.reshape(-1)


def unpack_ids(words: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed 32-bit words."""
    words = words.reshape(-1, bits)
    rows = np.empty((len(words), LANES), np.uint32)
    mask = np.uint32((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 32)
        value = words[:, word] >> np.uint32(shift)
        if shift + bits > 32:
            value = value | (words[:, word + 1] << np.uint32(32 - shift))
        rows[:, lane] = value & mask
    return rows.reshape(-1)[:count]


def build_shard(ids: np.ndarray, bounds: np.ndarray, bits: int) -> bytes:
    """One shard from the ids of several documents; document k has ``ids[bounds[k]:bounds[k + 1]]``."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    blocks = -(-len(ids) // BLOCK)
    payload = pack_ids(ids, bits)
    places = np.minimum(np.arange(blocks + 1, dtype="<i8") * (BLOCK // LANES * bits), len(payload))
    header = np.array([MARK, bits, len(bounds) - 1, len(ids), BLOCK, blocks], "<i8")
    return b"".join([header.tobytes(), np.asarray(bounds, "<i8").tobytes(), places.tobytes(),
                     payload.astype("<u4", copy=False).tobytes()])


class Shard:
    """Random access to the ids of a shard."""

    def __init__(self, content: bytes):
        mark, self.bits, self.documents, self.ids, self.block, blocks = np.frombuffer(content, "<i8", 6).tolist()
        if mark != MARK:
            raise ValueError("not a token shard")
        self.bounds = np.frombuffer(content, "<i8", self.documents + 1, 48)
        self.places = np.frombuffer(content, "<i8", blocks + 1, 48 + 8 * (self.documents + 1))
        self.words = np.frombuffer(content, "<u4", -1, 48 + 8 * (self.documents + blocks + 2))

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the shard."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, -(-end // self.block)
        ids = unpack_ids(self.words[self.places[first]:self.places[last]], self.bits,
                         min(self.ids, last * self.block) - first * self.block)
        return ids[start - first * self.block:end - first * self.block]

    def document(self, k: int) -> np.ndarray:
        """All ids of the k-th document."""
        return self.read(int(self.bounds[k]), int(self.bounds[k + 1]))


def with_end_token(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each followed by ``end_id``."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32, copy=False), bounds + np.arange(len(bounds))


def _encode_shards(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    codec = encoder(tokenizer_json)
    bits = id_bits(max(codec.tokenizer.get_vocab_size(), end_id + 1))
    section, before = TaskContext.get().partitionId(), 0
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def shard() -> pa.RecordBatch:
        bounds = np.concatenate([[0], *(np.diff(b) for _, _, b in held)]).cumsum()
        ids = np.concatenate([i for _, i, _ in held])
        doc_ids = pa.concat_arrays([d for d, _, _ in held])
        return pa.RecordBatch.from_pydict({
            "section": pa.array([section], pa.int64()), "before": pa.array([before], pa.int64()),
            "n_ids": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
            "content": pa.array([build_shard(ids, bounds, bits)], pa.binary())})

    for batch in batches:
        for part in text_slices(batch.column(1)):
            ids, bounds = with_end_token(*codec.encode(part), end_id)
            held.append((batch.column(0)[part.first:part.first + part.count], ids, bounds))
            if sum(len(i) for _, i, _ in held) >= SHARD_IDS:
                yield shard()
                before += sum(len(i) for _, i, _ in held)
                held = []
    if held:
        yield shard()


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 2) -> None:
    """Write the ids of all whole texts to ``path``, in ascending ``doc_id`` order, null ids first.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal ids follow each other in the order of their texts.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (docs.repartitionByRange(task_count(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(lambda b: _encode_shards(b, tokenizer_json, end_id),
                        f"section long, before long, n_ids long, doc_ids array<{kind}>, content binary")
     .write.option("compression", "none").parquet(path))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, content in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            shard = Shard(content.as_buffer())
            sums = []
            for first in range(0, shard.documents, 256):  # some documents at a time, unpacked together
                last = min(first + 256, shard.documents)
                base = int(shard.bounds[first])
                raw = memoryview(shard.read(base, int(shard.bounds[last])).astype("<u4", copy=False)).cast("B")
                at = ((shard.bounds[first:last + 1] - base) * 4).tolist()
                sums += [zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids.values, "start": pa.array(shard.bounds[:-1] + start),
                "n_tokens": pa.array(np.diff(shard.bounds)), "ids_crc32": pa.array(sums, pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold: (doc_id, start, n_tokens, ids_crc32) of each document.

    ``start`` counts the ids of all documents before it: those of earlier
    sections (one per writing task) and those before it in its own section.
    """
    shards = spark.read.parquet(path)
    totals = shards.groupBy("section").agg(F.sum("n_ids").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("section")) - F.col("total")
    sections = small_side(totals.select("section", earlier.alias("earlier")))
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return (shards.join(sections, "section")
            .select(F.col("earlier") + F.col("before"), "doc_ids", "content")
            .mapInArrow(_read_shards, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))
