"""Stupid-backoff language-model scores of documents, from the corpus's own counts.

Documents are kept in blocks, which stay where they are stored.  Most n-grams occur
in one block only, and their counts are known there.  So every block first lists
short fingerprints of its distinct n-grams, partitioned by hash, and learns which of
them other blocks list as well.  Only those n-grams then travel in full, again by
hash, where the counts of all blocks add up to the n-gram count tables.  Each block
gets back the totals of its own n-grams and sums the scores of its documents.  Lists
are packed arrays, and a frequent n-gram is one entry per block, so no key is ever
hot.  Two n-grams with one fingerprint cost a little traffic and change no count.

The score of a word after its history is the count of both over the count of the
history if both occur together at least ``least`` times; otherwise ``backoff``
times the score with a shorter history, down to the word's share of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.llm.scan import NOT_SPACE, Words, find_words, text_slices, windows
from panelytics.llm.storage import stored_together

BLOCK_BYTES = 4_000_000
SHELF_BITS = 3                # a shelf holds up to 8 consecutive blocks of a task in one file
GRAMS_PER_BUCKET = 4_000_000


def pack(values: np.ndarray) -> bytes:
    """An integer array, compressed: all its lowest bytes, then all its second bytes and so on."""
    planes = values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(content: bytes, kind: str) -> np.ndarray:
    """The integer array that :func:`pack` compressed."""
    planes = pa.decompress(content[8:], int.from_bytes(content[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def pack_keys(keys: np.ndarray) -> bytes:
    """64-bit keys, kept as the gaps between them; the more of them ascend, the smaller."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)).astype("<u8"))


def unpack_keys(content: bytes) -> np.ndarray:
    return np.cumsum(unpack(content, "<u8"), dtype=np.uint64)


def pack_flags(flags: np.ndarray) -> bytes:
    """Booleans, one bit each before compression."""
    return len(flags).to_bytes(8, "little") + pack(np.packbits(flags))


def unpack_flags(contents: list[bytes]) -> np.ndarray:
    """The booleans of several lists that :func:`pack_flags` packed, end to end."""
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(unpack(c[8:], "u1"), count=int.from_bytes(c[:8], "little")).astype(bool) for c in contents)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers, with the keys of the block's distinct words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch.column(1), BLOCK_BYTES):
            words = find_words(part, NOT_SPACE)
            distinct, numbers, counts = np.unique(words.keys, return_inverse=True, return_counts=True)
            # Frequent words get small numbers; the keys of equally frequent ones ascend.
            order = np.argsort(-counts, kind="stable")
            ranks = np.empty(len(order), np.uint32)
            ranks[order] = np.arange(len(order))
            doc_ids = batch.column(0)[part.first:part.first + part.count]
            yield pa.RecordBatch.from_pydict({
                "shelf": pa.array([block >> SHELF_BITS], pa.int64()), "block": pa.array([block], pa.int64()),
                "n_words": pa.array([len(numbers)], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                "bounds": pa.array([pack(words.bounds.astype("<i8"))], pa.binary()),
                "distinct": pa.array([pack_keys(distinct[order])], pa.binary()),
                "numbers": pa.array([pack(ranks[numbers].astype("<u4"))], pa.binary())})
            block += 1


def _words(bounds: bytes, distinct: bytes, numbers: bytes) -> Words:
    return Words(unpack_keys(distinct)[unpack(numbers, "<u4")], unpack(bounds, "<i8"))


def _count_grams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of the distinct n-grams of a block, and how often each occurs there."""
    return np.unique(np.concatenate([windows(words, n)[0] for n in range(1, order + 1)]), return_counts=True)


def _ranges(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """(bucket, begin, end) of ascending keys for every bucket that has some."""
    ends = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, ends).tolist(), len(keys)]
    return [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _list_prints(batches: Iterator[pa.RecordBatch], order: int, buckets: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each block's distinct n-grams: the first bits of their keys."""
    for batch in batches:
        for row in range(batch.num_rows):
            keys, _ = _count_grams(_words(*(batch.column(k)[row].as_py() for k in (1, 2, 3))), order)
            ranges, prints = _ranges(keys, buckets), keys >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([k for k, _, _ in ranges], pa.int32()),
                "block": pa.array([batch.column(0)[row].as_py()] * len(ranges), pa.int64()),
                "prints": pa.array([pack_keys(prints[a:b]) for _, a, b in ranges], pa.binary())})


def _cut(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    """Values of all parts, given end to end, part by part."""
    return np.split(values, np.cumsum([len(p) for p in parts])[:-1])


def _mark_shared(lists: pa.Table) -> pa.Table:
    """Which fingerprints of one bucket are listed more than once."""
    prints = [unpack_keys(p) for p in lists["prints"].to_pylist()]
    _, which, times = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    return pa.table({"block": lists["block"], "bucket": lists["bucket"],
                     "shared": pa.array([*map(pack_flags, _cut(times[which] > 1, prints))], pa.binary())})


def _of_block(lists: pa.Table, block: pa.Scalar) -> pa.Table:
    return lists.filter(pc.equal(lists["block"], block)).sort_by("bucket")


def _joined(packed: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(p, kind) for p in packed.to_pylist())])


def _list_shared(blocks: pa.Table, marks: pa.Table, order: int, buckets: int) -> pa.Table:
    """Full keys and counts of the n-grams that other blocks may have too."""
    parts = []
    for row in range(blocks.num_rows):
        keys, counts = _count_grams(_words(*(blocks[c][row].as_py() for c in ("bounds", "distinct", "numbers"))), order)
        own, ranges = _of_block(marks, blocks["block"][row]), _ranges(keys, buckets)
        shared = unpack_flags(own["shared"].to_pylist())
        parts.append(pa.table({
            "bucket": own["bucket"], "block": own["block"], "shared": own["shared"],
            "grams": pa.array([pack_keys(keys[a:b][shared[a:b]]) for _, a, b in ranges], pa.binary()),
            "counts": pa.array([pack(counts[a:b][shared[a:b]].astype("<u4")) for _, a, b in ranges], pa.binary())}))
    return pa.concat_tables(parts)


def _add_up(lists: pa.Table) -> pa.Table:
    """The count table of one bucket, looked up for each block's n-grams."""
    grams = [unpack_keys(g) for g in lists["grams"].to_pylist()]
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(which, _joined(lists["counts"], "<u4"))[which].astype("<i8")
    return pa.table({"block": lists["block"], "bucket": lists["bucket"], "shared": lists["shared"],
                     "totals": pa.array([*map(pack, _cut(totals, grams))], pa.binary())})


def backoff_scores(words: Words, totals: list[np.ndarray], firsts: list[np.ndarray], n_words: int,
                   backoff: float, least: int) -> np.ndarray:
    """Natural logarithm of every word's score; ``totals[n - 1]`` counts the n-gram at ``firsts[n - 1]``."""
    scores = np.log(totals[0] / n_words)
    for n in range(2, len(totals) + 1):
        history = np.zeros(len(words.keys))
        history[firsts[n - 2]] = totals[n - 2]
        first, seen = firsts[n - 1], totals[n - 1] >= least
        last = first + n - 1
        scores[last] = np.where(seen, np.log(totals[n - 1] / history[first]), np.log(backoff) + scores[last])
    return scores


def _score(blocks: pa.Table, lists: pa.Table, order: int, n_words: int, backoff: float, least: int) -> pa.Table:
    parts = []
    for row in range(blocks.num_rows):
        words = _words(*(blocks[c][row].as_py() for c in ("bounds", "distinct", "numbers")))
        grams = [windows(words, n) for n in range(1, order + 1)]
        _, which, counts = np.unique(np.concatenate([k for k, _ in grams]), return_inverse=True, return_counts=True)
        own = _of_block(lists, blocks["block"][row])
        counts[unpack_flags(own["shared"].to_pylist())] = _joined(own["totals"], "<i8")
        totals = counts[which]
        cuts = np.cumsum([0, *(len(k) for k, _ in grams)])
        scores = backoff_scores(words, [totals[a:b] for a, b in zip(cuts, cuts[1:])], [f for _, f in grams],
                                n_words, backoff, least)
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        sizes = np.diff(words.bounds)
        parts.append(pa.table({"doc_id": blocks["doc_ids"].combine_chunks()[row].values, "n_words": pa.array(sizes),
                               "log_score": pa.array(sums[words.bounds[1:]] - sums[words.bounds[:-1]])}))
    return pa.concat_tables(parts)


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4, least: int = 2) -> DataFrame:
    """Score every whole text by n-grams up to ``order``, counted over all texts.

    Returns (doc_id, n_words, log_score, mean_log_score) for every row.  Words are
    parted by white space and A-Z is lower-cased.  A null or wordless text has no
    words, log score 0 and no mean.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored_together(docs.mapInArrow(
        _blocks, f"shelf long, block long, n_words long, doc_ids array<{kind}>, bounds binary, distinct binary, "
                 "numbers binary"), "word-blocks", "shelf")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    buckets = max(1, -(-n_words * order // GRAMS_PER_BUCKET))
    bits = min(64, (n_words * order).bit_length() + 3)
    by_shelf = F.shiftright("block", SHELF_BITS).alias("shelf")
    marks = (blocks.select("block", "bounds", "distinct", "numbers")
             .mapInArrow(lambda b: _list_prints(b, order, buckets, bits), "bucket int, block long, prints binary")
             .groupBy("bucket").applyInArrow(_mark_shared, "block long, bucket int, shared binary"))
    totals = (blocks.groupBy("shelf").cogroup(marks.select("*", by_shelf).groupBy("shelf"))
              .applyInArrow(lambda b, m: _list_shared(b, m, order, buckets),
                            "bucket int, block long, shared binary, grams binary, counts binary")
              .groupBy("bucket").applyInArrow(_add_up, "block long, bucket int, shared binary, totals binary")
              .select("*", by_shelf))
    scored = blocks.groupBy("shelf").cogroup(totals.groupBy("shelf")).applyInArrow(
        lambda b, t: _score(b, t, order, n_words, backoff, least), f"doc_id {kind}, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
