"""Finding benchmark passages in training documents with a positional inverted index.

The index is partitioned by document: each row holds the postings of a block of
whole documents, for every term the positions at which it occurs, as one sorted
array.  A phrase is found by shifting the position lists of its words by their
place in the phrase and intersecting them, beginning with the word that occurs
least in the block, so most phrases are ruled out by one short list.  The same
lists answer proximity searches.

Only terms of the benchmark need postings; their number is that of the benchmark's
distinct words, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.llm.scan import ALPHANUMERIC, find_words, text_slices
from panelytics.llm.storage import stored

ITEMS_PER_BLOCK = 20_000


@dataclass
class Phrases:
    """Distinct phrases of benchmark items, by length, as word keys; and which items have them."""

    words: list[np.ndarray]        # per phrase length: one row of word keys for each phrase
    items: list[list[list[int]]]   # per phrase length, per phrase: indices into ``names``
    names: list[str]
    terms: np.ndarray              # sorted distinct word keys


def item_phrases(items: pa.Table, window: int) -> Phrases:
    """All runs of ``window`` words of (item_id, text) rows; an item with fewer is one phrase itself."""
    found: dict[int, dict[bytes, list[int]]] = {}
    names: list[str] = []
    for batch in items.to_batches():
        ids = batch.column(0).to_pylist()
        for part in text_slices(batch.column(1)):
            words = find_words(part, ALPHANUMERIC)
            for k in range(part.count):
                keys = words.keys[words.bounds[k]:words.bounds[k + 1]]
                n = min(window, len(keys))
                if n and ids[part.first + k] is not None:
                    for i in range(len(keys) - n + 1):
                        owners = found.setdefault(n, {}).setdefault(keys[i:i + n].tobytes(), [])
                        if not owners or owners[-1] != len(names):
                            owners.append(len(names))
                    names.append(str(ids[part.first + k]))
    words = [np.frombuffer(b"".join(group), np.uint64).reshape(-1, n) for n, group in found.items()]
    terms = np.unique(np.concatenate([w.reshape(-1) for w in words])) if words else np.zeros(0, np.uint64)
    return Phrases(words, [list(g.values()) for g in found.values()], names, terms)


def _build_index(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings of each block of documents: positions by term, and where documents begin."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in text_slices(batch.column(1), 4 << 20):
            words = find_words(part, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(terms, words.keys), max(len(terms) - 1, 0))
            positions = np.flatnonzero(terms[at] == words.keys) if len(terms) else np.zeros(0, np.int64)
            term = at[positions].astype(np.uint32)
            order = np.argsort(term, kind="stable")
            lists = np.searchsorted(term[order], np.arange(len(terms) + 1))
            doc_ids = batch.column(0)[part.first:part.first + part.count]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array([row], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                "bounds": pa.array([words.bounds.astype("<i8").tobytes()], pa.binary()),
                "lists": pa.array([lists.astype("<i8").tobytes()], pa.binary()),
                "positions": pa.array([positions[order].astype("<i4").tobytes()], pa.binary())})
            row += part.count


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Positional postings of the given terms in all whole texts of ``docs``, by blocks of documents."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda b: _build_index(b, terms),
                           f"row long, doc_ids array<{kind}>, bounds binary, lists binary, positions binary")


class Postings:
    """The postings of one block."""

    def __init__(self, terms: np.ndarray, bounds: bytes, lists: bytes, positions: bytes):
        self.terms = terms
        self.bounds = np.frombuffer(bounds, "<i8")
        self.lists = np.frombuffer(lists, "<i8")
        self.positions = np.frombuffer(positions, "<i4").astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Term numbers of word keys that the index holds."""
        return np.searchsorted(self.terms, keys)

    def of(self, term: int) -> np.ndarray:
        """Sorted positions of a term."""
        return self.positions[self.lists[term]:self.lists[term + 1]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Positions where the terms follow each other within one document."""
        sizes = self.lists[terms + 1] - self.lists[terms]
        order = np.argsort(sizes, kind="stable")
        starts = self.of(terms[order[0]]) - order[0]
        starts = starts[starts >= 0]
        for k in order[1:]:
            if not len(starts):
                return starts
            listed = self.of(terms[k])
            at = np.minimum(np.searchsorted(listed, starts + k), len(listed) - 1)
            starts = starts[listed[at] == starts + k]
        ends = self.bounds[np.searchsorted(self.bounds, starts, side="right")]
        return starts[starts + len(terms) <= ends]

    def near(self, terms: np.ndarray, within: int, missing: int = 0) -> np.ndarray:
        """Positions of the rarest term with every other term at most ``within`` words away, same document.

        A term given several times must occur as often.  Up to ``missing`` of the terms may
        be absent; as the rarest can be among them, the next rarest are then looked up too.
        """
        terms, first, times = np.unique(terms, return_index=True, return_counts=True)
        order = np.lexsort((first, self.lists[terms + 1] - self.lists[terms]))
        terms, times = terms[order], times[order]
        needed = int(np.searchsorted(np.cumsum(times), missing, side="right")) + 1
        anchors = np.unique(np.concatenate([self.of(t) for t in terms[:needed]]))
        after = np.searchsorted(self.bounds, anchors, side="right")
        low = np.maximum(anchors - within, self.bounds[after - 1])
        high = np.minimum(anchors + within, self.bounds[after] - 1)
        absent = np.zeros(len(anchors), np.int64)
        for term, n in zip(terms, times):
            listed = self.of(term)
            seen = np.searchsorted(listed, high, side="right") - np.searchsorted(listed, low)
            absent += np.maximum(n - seen, 0)
            keep = absent <= missing
            anchors, low, high, absent = anchors[keep], low[keep], high[keep], absent[keep]
            if not len(anchors):
                break
        return anchors


def _find_phrases(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """Per document of each block: its words, the stretches inside found phrases, and the items found."""
    for batch in batches:
        for row in range(batch.num_rows):
            index = Postings(phrases.terms, *(batch.column(k)[row].as_py() for k in (2, 3, 4)))
            bounds = index.bounds
            change = np.zeros(int(bounds[-1]) + 1, np.int64)
            found: list[set[str]] = [set() for _ in bounds[1:]]
            sizes = np.diff(index.lists)
            for words, owners in zip(phrases.words, phrases.items):
                terms = index.numbers(words)
                for k in np.flatnonzero(sizes[terms].min(axis=1)).tolist():
                    starts = index.phrase(terms[k])
                    if len(starts):
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + words.shape[1], -1)
                        for d in np.unique(np.searchsorted(bounds, starts, side="right") - 1).tolist():
                            found[d].update(phrases.names[i] for i in owners[k])
            inside = np.cumsum(change[:-1]) > 0
            fresh = np.zeros(len(inside) + 1, bool)
            fresh[bounds] = True
            opens, closes = inside.copy(), inside.copy()
            opens[1:] &= ~inside[:-1] | fresh[1:-1]
            closes[:-1] &= ~inside[1:] | fresh[1:-1]
            starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            first = bounds[np.searchsorted(bounds, starts, side="right") - 1]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.arange(len(found)) + batch.column(0)[row].as_py()),
                "doc_id": batch.column(1)[row].values, "n_words": pa.array(np.diff(bounds)),
                "stretches": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(starts, bounds), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(starts - first), pa.array(ends - first)], ["first", "end"])),
                "items": pa.array([sorted(x) for x in found], pa.list_(pa.string()))})


def _find_near(batches: Iterator[pa.RecordBatch], phrases: Phrases, window: int, within: int,
               missing: int) -> Iterator[pa.RecordBatch]:
    """Per block, the places in its documents where the words of phrases lie close together."""
    for batch in batches:
        for row in range(batch.num_rows):
            index = Postings(phrases.terms, *(batch.column(k)[row].as_py() for k in (2, 3, 4)))
            sizes = np.diff(index.lists)
            found: set[tuple[int, str]] = set()
            for words, owners in zip(phrases.words, phrases.items):
                terms = index.numbers(words)
                spare = missing * words.shape[1] // window
                for k in np.flatnonzero((sizes[terms] == 0).sum(axis=1) <= spare).tolist():
                    for at in index.near(terms[k], within, spare).tolist():
                        found.update((at, phrases.names[i]) for i in owners[k])
            places = sorted(found)
            at = np.array([p for p, _ in places], np.int64)
            doc = np.searchsorted(index.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(1)[row].values.take(pa.array(doc)),
                "item": pa.array([name for _, name in places], pa.string()),
                "position": pa.array(at - index.bounds[doc])})


def _covered(stretches: Column) -> Column:
    """Words inside any of several stretches, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(stretches), start, lambda total, s: F.struct(
        (total["n"] + F.greatest(s["end"] - F.greatest(s["first"], total["upto"]), F.lit(0))).alias("n"),
        F.greatest(total["upto"], s["end"]).alias("upto")))["n"]


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where runs of ``window`` words of benchmark items occur in documents.

    Returns per row of ``docs`` (doc_id, n_words, n_hit, items): its words, how
    many lie inside an occurrence, and the sorted ids of the items found.  An item
    with fewer words than ``window`` is searched as a whole; one without words, or
    without an id, is never found.  Null texts have no words.  Repeated rows each
    get a result; other columns are ignored.

    Tasks receive at most about ``ITEMS_PER_BLOCK`` items at once.  A larger
    benchmark is searched block by block over the same documents, and each
    document's stretches are then united.
    """
    parts = _search(docs, items, window, _find_phrases, "row long, doc_id {kind}, n_words long, "
                    "stretches array<struct<first: long, end: long>>, items array<string>")
    found = reduce(DataFrame.unionByName, parts)
    if len(parts) > 1:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("stretches")).alias("stretches"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select("doc_id", "n_words", _covered(F.col("stretches")).alias("n_hit"), "items")


def find_near_passages(docs: DataFrame, items: DataFrame, window: int = 10, within: int = 15,
                       missing: int = 2) -> DataFrame:
    """Where documents have the words of benchmark items close together, in any order.

    Finds passages that :func:`find_passages` misses because words were inserted, changed
    or moved.  A run of ``window`` words of an item matches around a word of it that has
    the others at most ``within`` words away; up to ``missing`` of them may be absent, and
    proportionally fewer of an item shorter than ``window``.

    Returns (doc_id, item, position) for every such word: the item's id and the word's
    place in the document, from 0.  Documents without a match have no row.  Null,
    empty and repeated rows are treated as in :func:`find_passages`.
    """
    return reduce(DataFrame.unionByName, _search(
        docs, items, window, lambda b, phrases: _find_near(b, phrases, window, within, missing),
        "doc_id {kind}, item string, position long"))


def _search(docs: DataFrame, items: DataFrame, window: int,
            find: Callable[[Iterator[pa.RecordBatch], Phrases], Iterator[pa.RecordBatch]],
            columns: str) -> list[DataFrame]:
    """What ``find`` returns from the stored postings, for each block of items."""
    items = items.select(F.col("item_id").cast("string"), "text")
    blocks = -(-items.count() // ITEMS_PER_BLOCK) or 1
    if blocks > 1:
        docs = stored(docs.select("doc_id", "text"), "documents")
    columns = columns.format(kind=docs.schema["doc_id"].dataType.simpleString())

    def search(some: DataFrame) -> DataFrame:
        phrases = item_phrases(some.toArrow(), window)
        index = stored(build_index(docs, phrases.terms), "postings")
        held = docs.sparkSession.sparkContext.broadcast(phrases)
        return index.mapInArrow(lambda b: find(b, held.value), columns)

    if blocks == 1:
        return [search(items)]
    return [search(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)) for k in range(blocks)]
