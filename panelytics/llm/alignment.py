"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes, so their tokens are matched by where they end.  Long
stretches usually run one to one; :func:`align` jumps over them by comparing ever longer
parts of both lists of ends at the current shift between them, and walks token by token
only where the tokenizers differ, which gives the next shift.

Two tokens that share bytes are linked.  How well a link holds is told by the number of
documents with the same link.  Documents are aligned once and kept in blocks with their
distinct links.  The most frequent links, as many as fit a bounded table, go to every
task; documents look up the others by a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelytics.llm.encoding import PieceEncoder
from panelytics.llm.language_model import pack, unpack
from panelytics.llm.scan import TextSlice, ragged, text_slices
from panelytics.llm.storage import stored

KNOWN_PIECES = 400_000          # pieces that a worker remembers for each tokenizer
LINKS_PER_LIST = 4_000_000      # of documents whose links a task adds up at once
SHARED_LINKS = 2_000_000        # most frequent links that every task gets, 17 bytes each


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two ascending lists of token ends over the same bytes.

    Returns the number of tokens of each list up to every common end, and the pairs of
    tokens that overlap.  Both lists end at the same byte.
    """
    raw_a, raw_b = ends_a.astype("<u4").tobytes(), ends_b.astype("<u4").tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    n, m = len(list_a), len(list_b)
    runs, group_a, group_b, link_a, link_b = [], [], [], [], []
    i = j = 0
    while i < n:
        if list_a[i] == list_b[j]:
            at, step, most = i, 1, min(n - i, m - j)
            while step:  # longer and longer parts while they agree, then shorter ones up to the first difference
                if step <= most and raw_a[4 * i:4 * (i + step)] == raw_b[4 * j:4 * (j + step)]:
                    i, j, most, step = i + step, j + step, most - step, 2 * step
                else:
                    step >>= 1
            runs.append((at, j - i, i - at))
            if i == n:
                break
        while True:
            link_a.append(i)
            link_b.append(j)
            end_a, end_b = list_a[i], list_b[j]
            if end_a < end_b:
                i += 1
            elif end_b < end_a:
                j += 1
            else:
                i, j = i + 1, j + 1
                break
        group_a.append(i)
        group_b.append(j)
    at, shift, length = (np.array(c, np.int64) for c in (zip(*runs) if runs else ((), (), ())))
    single_a, single_b = ragged(at, length), ragged(at + shift, length)
    ends = [np.sort(np.concatenate((np.array(g, np.int64), s + 1)))
            for g, s in ((group_a, single_a), (group_b, single_b))]
    return (*ends, np.concatenate((np.array(link_a, np.int64), single_a)),
            np.concatenate((np.array(link_b, np.int64), single_b)))


class ByteTokens(PieceEncoder):
    """Token ids and lengths in bytes of a byte-level BPE tokenizer; special strings are ordinary text."""

    most_pieces = KNOWN_PIECES

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.added = []
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for entry, token in self.tokenizer.get_vocab().items():  # one character stands for each byte
            self.sizes[token] = len(entry)


class SentencePieces(PieceEncoder):
    """The same for a SentencePiece model, whose pieces begin with the blanks before a word.

    Texts are cut before such blanks, as no piece runs across; a model that has one that does
    gets whole texts.  A piece that doesn't stand for its text's bytes counts as too short.
    """

    most_pieces = KNOWN_PIECES

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.tokenizer = self
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)
        self.sizes = np.array([1 if self.model.is_byte(k) else 0 if self.model.is_unknown(k) else
                               len(p.replace("▁", " ").encode()) for k, p in enumerate(pieces)])
        self._forget()

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        """Ids of texts that begin with the blank that the model would add."""
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        blank = [self.model.piece_to_id("▁")]
        return [SimpleNamespace(ids=blank if t == " " else ids) for t, ids in zip(texts, found)]

    def cut(self, part: TextSlice) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        text = part.data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        leads = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
        bounds = leads[part.bounds]
        start = np.zeros(len(points) + 1, bool)
        if self.splits:
            blank = points == 0x20
            start[:-1] = blank & ~np.concatenate(([False], blank[:-1]))
            # A blank run may go on from one text into the next.
        start[bounds[:-1]] = True
        return text, np.flatnonzero(start[:len(points)]), bounds, points


@lru_cache(maxsize=1)
def _encoders(tokenizer_json: str, model: bytes) -> tuple[ByteTokens, SentencePieces]:
    return ByteTokens(tokenizer_json), SentencePieces(model)


def _numbers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of the numbers below ``count``, left-aligned, and how many there are."""
    text = np.char.mod("%d", np.arange(count))
    return text.astype("S").view(np.uint8).reshape(count, -1), np.char.str_len(text)


class Aligned:
    """Some texts' tokens by both tokenizers, their groups and links."""

    def __init__(self, part: TextSlice, encoders: tuple[ByteTokens, SentencePieces]):
        ids, bounds, ends = [], [], []
        for codec in encoders:
            tokens, at = codec.encode(part)
            ids.append(tokens.astype(np.int64))
            bounds.append(at)
            ends.append(np.cumsum(codec.sizes[tokens]))
        sizes = np.diff(part.bounds)
        whole = sizes > 1  # a text of nothing but the added blank is empty
        for at, end in zip(bounds, ends):
            whole &= np.diff(np.concatenate(([0], end))[at]) == sizes
        for k in (0, 1):  # texts that a tokenizer doesn't keep byte by byte have no tokens
            counts = np.diff(bounds[k])
            kept = np.repeat(whole, counts)
            ids[k] = ids[k][kept]
            ends[k] = np.cumsum(encoders[k].sizes[ids[k]])
            bounds[k] = np.concatenate(([0], np.cumsum(counts * whole)))
        self.ids, self.bounds = ids, bounds
        self.group_a, self.group_b, self.link_a, self.link_b = align(*ends)
        self.groups = np.searchsorted(self.group_a, bounds[0], side="right")
        self.link_texts = np.searchsorted(bounds[0], self.link_a, side="right") - 1

    def digests(self, digits: np.ndarray, widths: np.ndarray) -> list[str]:
        """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2``; empty without tokens."""
        (a, b), ga, gb = self.ids, self.group_a, self.group_b
        size_a, size_b = np.diff(ga, prepend=0), np.diff(gb, prepend=0)
        place_a = np.arange(len(a)) + np.repeat(gb - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(ga, size_b)
        line, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        line[place_a], line[place_b] = a, b
        marks[ga + gb - size_b - 1], marks[ga + gb - 1] = ord("|"), ord(";")
        width = widths[line]
        ends = np.cumsum(width + 1)
        text = np.empty(ends[-1] if len(ends) else 0, np.uint8)
        for k in range(digits.shape[1]):
            longer = np.flatnonzero(width > k)
            text[(ends - width - 1)[longer] + k] = digits[line[longer], k]
        text[ends - 1] = marks
        cuts = np.concatenate(([0], ends))[self.bounds[0] + self.bounds[1]].tolist()
        raw = memoryview(text)
        return [hashlib.sha256(raw[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]


def _align_texts(batches: Iterator[pa.RecordBatch], tokenizer_json: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with their figures and their distinct links, each with its number of places."""
    encoders = _encoders(tokenizer_json, model)
    digits, widths = _numbers(max(len(e.sizes) for e in encoders))
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.binary_join_element_wise(
            blank, pc.fill_null(batch.column(1).cast(pa.large_string()), ""), nothing)
        for part in text_slices(texts):
            found = Aligned(part, encoders)
            pairs = found.ids[0][found.link_a] * len(encoders[1].sizes) + found.ids[1][found.link_b]
            order = np.lexsort((pairs, found.link_texts))
            pairs, owners = pairs[order], found.link_texts[order]
            fresh = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (owners[1:] != owners[:-1])))[
                :len(pairs)])
            doc_ids = batch.column(0)[part.first:part.first + part.count]

            def listed(values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))

            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "doc_ids": pa.ListArray.from_arrays(
                    pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                "n_a": listed(np.diff(found.bounds[0])), "n_b": listed(np.diff(found.bounds[1])),
                "n_groups": listed(np.diff(found.groups)),
                "digests": pa.array([found.digests(digits, widths)], pa.list_(pa.string())),
                "n_pairs": listed(np.bincount(owners[fresh], minlength=part.count)),
                "pairs": pa.array([pack(pairs[fresh].astype("<i8"))], pa.binary()),
                "places": pa.array([pack(np.diff(np.append(fresh, len(pairs))).astype("<u4"))], pa.binary())})
            block += 1


def _count_pairs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How many documents hold each link, added up over many blocks."""
    held, size = [], 0

    def add_up() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"a": pa.array(pairs // width, pa.int32()),
                                           "b": pa.array(pairs % width, pa.int32()), "n": pa.array(n, pa.int64())})

    for batch in batches:
        for content in batch.column(0):
            held.append(unpack(content.as_py(), "<i8"))
            size += len(held[-1])
            if size > LINKS_PER_LIST:
                yield add_up()
                held, size = [], 0
    if size:
        yield add_up()


def _least_shared(counts: DataFrame) -> int:
    """The smallest count from which on the links fit the shared table."""
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count(F.lit(1)).alias("links"),
                                                                     F.min("n").alias("least"))
    total, least = 0, 1 << 62
    for row in sizes.orderBy(F.desc("step")).collect():  # at most 4 rows for every doubling of a count
        total += row["links"]
        if total > SHARED_LINKS:
            break
        least = row["least"]
    return least


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Align every document's tokens by a byte-level BPE tokenizer (A) and a SentencePiece model (B).

    Both encode the text after one blank, without special tokens.  Returns a row for every
    row: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the parts between bytes
    where tokens of both end; ``n_links``, the pairs of tokens that share bytes; ``n_best``,
    the links that are their A token's most frequent by documents (ties included);
    ``count_sum``, the number of documents with the same link, summed over links; and
    ``groups_sha256``, a digest of the ids in all groups.  Null and empty texts, and texts
    that a tokenizer doesn't keep byte by byte, have no tokens.  Repeated rows count as
    documents of their own.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    width = len(SentencePieces(model).sizes)
    blocks = stored(docs.mapInArrow(
        lambda b: _align_texts(b, tokenizer_json, model),
        f"block long, doc_ids array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, "
        "digests array<string>, n_pairs array<long>, pairs binary, places binary"), "aligned-tokens")
    totals = (blocks.select("pairs").mapInArrow(lambda b: _count_pairs(b, width), "a int, b int, n long")
              .groupBy("a", "b").agg(F.sum("n").alias("n")))
    # A token has no more partners than the other vocabulary has entries.
    best = F.col("n") == F.max("n").over(Window.partitionBy("a"))
    counts = stored(totals.select((F.col("a").cast("long") * width + F.col("b")).alias("pair"), "n",
                                  best.alias("best")), "link-counts")
    least = _least_shared(counts)
    shared = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    table = docs.sparkSession.sparkContext.broadcast(tuple(
        shared[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch], rare: bool) -> Iterator[pa.RecordBatch]:
        """Each document's sums over shared links; or its other links, one row for each."""
        known, n, best = table.value
        for batch in batches:
            for row in batch.to_pylist():
                pairs, places = unpack(row["pairs"], "<i8"), unpack(row["places"], "<u4").astype(np.int64)
                owners = np.repeat(np.arange(len(row["n_pairs"])), row["n_pairs"])
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                if rare:
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array(np.full(int((~found).sum()), row["block"])), "row": pa.array(owners[~found]),
                        "pair": pa.array(pairs[~found]), "places": pa.array(places[~found])})
                else:
                    sums = [np.bincount(owners[found], (places * values)[found], len(row["n_pairs"])).astype(np.int64)
                            for values in ((best[at], n[at]) if len(known) else (places, places))]
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array(np.full(len(sums[0]), row["block"])),
                        "row": pa.array(np.arange(len(sums[0]))), "n_best": pa.array(sums[0]),
                        "count_sum": pa.array(sums[1])})

    links = blocks.select("block", "n_pairs", "pairs", "places")
    others = (links.mapInArrow(lambda b: look_up(b, True), "block long, row long, pair long, places long")
              .join(counts.filter(F.col("n") < least), "pair")
              .select("block", "row", (F.col("places") * F.col("best").cast("long")).alias("n_best"),
                      (F.col("places") * F.col("n")).alias("count_sum")))
    sums = (links.mapInArrow(lambda b: look_up(b, False), "block long, row long, n_best long, count_sum long")
            .unionByName(others).groupBy("block", "row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_a", "n_b", "n_groups", "digests"))
                         .alias("row", "d"))
    return (rows.join(sums, ["block", "row"])
            .select(F.col("d.doc_ids").alias("doc_id"), "d.n_a", "d.n_b", "d.n_groups",
                    (F.col("d.n_a") + F.col("d.n_b") - F.col("d.n_groups")).alias("n_links"), "n_best", "count_sum",
                    F.col("d.digests").alias("groups_sha256")))
