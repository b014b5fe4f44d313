"""Token counts per document from per-document piece frequencies.

The tokenizer encodes each distinct piece (pre-token) once; documents hold how
often each piece occurs in them, and the sum of frequency times piece length is
the document's token count.  No document's ids are ever made.

Frequent pieces would send one key's rows to one task, so their lengths travel
to the documents instead: the ``frequent`` most common pieces of a sample form a
table of fixed size that every task receives.  Which pieces it holds decides
only how much is shuffled; every other piece is counted through the join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.llm.encoding import cutter
from panelytics.llm.scan import span_keys, text_slices
from panelytics.llm.storage import stored

SAMPLED_DOCUMENTS = 20_000


def _piece_frequencies(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """(piece, n) summed over each batch of texts."""
    cut = cutter(tokenizer_json).cut
    for batch in batches:
        total: Counter[str] = Counter()
        for part in text_slices(batch.column(0)):
            text, starts, _, points = cut(part)
            ends = np.append(starts[1:], len(points))
            _, first, n = np.unique(span_keys(points, starts, ends), return_index=True, return_counts=True)
            for a, b, k in zip(starts[first].tolist(), ends[first].tolist(), n.tolist()):
                total[text[a:b]] += k
        yield pa.RecordBatch.from_pydict({"piece": pa.array(total.keys(), pa.string()),
                                          "n": pa.array(total.values(), pa.int64())})


def _piece_lengths(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """(piece, key, tokens): each piece encoded by itself."""
    encode = cutter(tokenizer_json).tokenizer.encode_batch_fast
    for batch in batches:
        pieces = batch.column(0).to_pylist()
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "piece": batch.column(0),
            "key": pa.array(span_keys(points, bounds[:-1], bounds[1:]).view(np.int64)),
            "tokens": pa.array([len(x) for x in encode(pieces, add_special_tokens=False)], pa.int64())})


def _document_frequencies(batches: Iterator[pa.RecordBatch], tokenizer_json: str, keys: np.ndarray,
                          lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: bytes, tokens from frequent pieces, and (piece, n) of all others."""
    cut = cutter(tokenizer_json).cut
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in text_slices(batch.column(1)):
            text, starts, bounds, points = cut(part)
            ends = np.append(starts[1:], len(points))
            distinct, which = np.unique(span_keys(points, starts, ends), return_inverse=True)
            at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
            known = keys[at] == distinct
            tokens = np.where(known, lengths[at], 0)[which]
            sums = np.concatenate(([0], np.cumsum(tokens)))
            firsts = np.searchsorted(starts, bounds)
            rare = np.flatnonzero(~known[which])
            owners = (np.searchsorted(firsts, rare, side="right") - 1).tolist()
            found = Counter(zip(owners, (text[a:b] for a, b in zip(starts[rare].tolist(), ends[rare].tolist()))))
            held = sorted(found.items(), key=lambda x: x[0][0])
            sizes = np.bincount([o for (o, _), _ in held] or [0], minlength=part.count) if held else np.zeros(part.count, int)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.arange(row, row + part.count)),
                "doc_id": batch.column(0)[part.first:part.first + part.count],
                "n_bytes": pa.array(np.diff(part.bounds)),
                "frequent_tokens": pa.array(sums[firsts[1:]] - sums[firsts[:-1]]),
                "rare": pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                    pa.StructArray.from_arrays([pa.array([p for (_, p), _ in held], pa.string()),
                                                pa.array([n for _, n in held], pa.int64())], ["piece", "n"]))})
            row += part.count


def count_tokens(docs: DataFrame, tokenizer_json: str, frequent: int = 131_072) -> DataFrame:
    """Token count of every row's whole text: (doc_id, n_bytes, n_tokens).

    Counts equal the tokenizer's own without added begin or end tokens.  A null
    or empty text has 0 bytes and 0 tokens; repeated rows, also with the same or
    a null ``doc_id``, each get their own row.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    common = (docs.select("text").sample(share, seed=1)
              .mapInArrow(lambda b: _piece_frequencies(b, tokenizer_json), "piece string, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(frequent)
              .select("piece").mapInArrow(lambda b: _piece_lengths(b, tokenizer_json),
                                          "piece string, key long, tokens long")
              .select("key", "tokens").toArrow())
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    table = spark.sparkContext.broadcast(
        (np.append(keys[order], np.uint64(2**64 - 1)), np.append(common["tokens"].to_numpy()[order], 0)))

    counted = stored(docs.mapInArrow(
        lambda b: _document_frequencies(b, tokenizer_json, *table.value),
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
        "frequent_tokens long, rare array<struct<piece: string, n: long>>"), "piece-frequencies")
    rare = counted.select("row", F.inline("rare"))
    lengths = (rare.select("piece").distinct()
               .mapInArrow(lambda b: _piece_lengths(b, tokenizer_json), "piece string, key long, tokens long")
               .select("piece", "tokens"))
    sums = (rare.join(lengths, "piece").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("tokens")).alias("rare_tokens")))
    return (counted.drop("rare").join(sums, "row", "left")
            .select("doc_id", "n_bytes",
                    (F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens")))
