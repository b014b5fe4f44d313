"""Collocations: phrases whose words occur together far more often than apart.

Counts of all phrases would be larger than the corpus, so two passes keep the frequent
ones.  The first merges sorted lists of 64-bit keys of all word runs; the keys that are
frequent enough set bits in a table of fixed size.  The second pass reads the texts again and counts the
runs whose bit is set by their actual words, which makes the counts exact: a wrong bit
only lets a rare phrase travel in vain.

The frequent phrases then form a stream of counts in two orders, by their first words and
by their last.  In such an order a phrase directly follows the phrases it begins (or ends)
with, so one walk along the stream, holding one open phrase of each length, joins every
phrase with the counts of its left parts, its right parts and its extensions.  Nothing is
looked up in a hash table.  The streams are cut into ranges of about equal size wherever
the cut falls, even amid the phrases of one word, and a range begins with copies of the
phrases that are still open there.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelytics.llm.language_model import pack_keys, unpack_keys
from panelytics.llm.scan import TextSlice, Words, byte_classes, mix, ragged, span_keys, text_slices, windows
from panelytics.llm.storage import stored, task_count

UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Words as runs of anything but blanks, tabs and what ends a piece of text; A-Z is lower-cased.
SYMBOLS, IN_WORD = byte_classes(True, lambda b: b not in BREAKS + b" \t")
IS_BREAK = np.isin(np.arange(256), list(BREAKS))

SLICE_BYTES = 1 << 20
KEYS_PER_LIST = 2_000_000
SLOT_BITS = 27                      # the table of frequent keys has 2**27 bits, 16 MB
BYTES_PER_CHUNK = 16 << 20          # of text; about as many keys meet in a task
MOST_CHUNKS = 1 << 20


@lru_cache(maxsize=4096)
def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Runs:
    """The words of some texts and all runs of them that stay within a piece of text."""

    def __init__(self, part: TextSlice, langs: list[str], max_words: int):
        data = part.data
        self.symbols = SYMBOLS[data]
        opens = np.append(IS_BREAK[data], True)
        opens[part.bounds] = True
        bounds = np.flatnonzero(opens)
        inside = IN_WORD[data]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[part.bounds] = True
        before = np.concatenate(([False], inside[:-1])) & ~fresh[:-1]
        after = np.concatenate((inside[1:], [False])) & ~fresh[1:]
        self.starts, self.ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        words = Words(span_keys(self.symbols, self.starts, self.ends), np.searchsorted(self.starts, bounds))
        self.langs, which = np.unique(np.array(langs, object), return_inverse=True)
        of_word = np.searchsorted(part.bounds, self.starts, side="right") - 1
        self.lang = which[of_word]
        salt = np.array([_language_key(x) for x in self.langs], np.uint64)[self.lang]
        runs = [windows(words, n) for n in range(1, max_words + 1)]
        self.first = np.concatenate([first for _, first in runs])
        self.length = np.repeat(np.arange(1, max_words + 1, dtype=np.int8), [len(first) for _, first in runs])
        self.keys = mix(np.concatenate([keys for keys, _ in runs]) ^ salt[self.first])

    def count_rows(self, chosen: np.ndarray) -> pa.RecordBatch:
        """(lang, phrase, n) for the distinct runs among the chosen ones, and every language's word count.

        A word count is that of the empty phrase.
        """
        keys, at, n = np.unique(self.keys[chosen], return_index=True, return_counts=True)
        first, length = self.first[chosen][at], self.length[chosen][at]
        # All words one after the other with one blank between them, so that a run is one stretch.
        sizes = self.ends - self.starts
        places = np.concatenate(([0], np.cumsum(sizes + 1)))
        line = np.full(places[-1], ord(" "), np.uint8)
        line[ragged(places[:-1], sizes)] = self.symbols[ragged(self.starts, sizes)]
        spans = places[first + length] - 1 - places[first]
        offsets = np.concatenate(([0], np.cumsum(spans)))
        phrases = pa.LargeStringArray.from_buffers(
            len(keys), pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(line[ragged(places[first], spans)]))
        totals = np.bincount(self.lang, minlength=len(self.langs))
        names = pa.array(self.langs.tolist(), pa.string())
        langs = pa.concat_arrays([names.take(pa.array(self.lang[first])), names])
        return pa.RecordBatch.from_arrays(
            [langs, pa.concat_arrays([phrases.cast(pa.string()), pa.array([""] * len(names), pa.string())]),
             pa.array(np.concatenate((n, totals)), pa.int64())], ["lang", "phrase", "n"])


def _runs(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[Runs]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for part in text_slices(batch.column(1), SLICE_BYTES):
            runs = Runs(part, langs[part.first:part.first + part.count], max_words)
            if len(runs.keys):
                yield runs


def _list_keys(batches: Iterator[pa.RecordBatch], max_words: int, least: int, chunks: int) -> Iterator[pa.RecordBatch]:
    """Ascending lists of keys, cut by chunk: keys met ``least`` times once, others as often as met."""
    ends = np.array([(k << 64) // chunks for k in range(1, chunks)], np.uint64)
    held, size = [], 0

    def cut() -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys.sort()
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        n = np.diff(np.append(starts, len(keys)))
        parts = []
        for values in (keys[np.repeat(n < least, n)], keys[starts[n >= least]]):
            cuts = [0, *np.searchsorted(values, ends).tolist(), len(values)]
            parts.append(pa.array([pack_keys(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(range(chunks), pa.int32()), *parts], ["chunk", "keys", "frequent"])

    for runs in _runs(batches, max_words):
        held.append(runs.keys)
        size += len(runs.keys)
        if size > KEYS_PER_LIST:
            yield cut()
            held, size = [], 0
    if held:
        yield cut()


def _mark_frequent(batches: Iterator[pa.RecordBatch], least: int, chunks: int) -> Iterator[pa.RecordBatch]:
    """The bits of each chunk's frequent keys, from its lists, which arrive one after the other."""
    current, held, frequent = None, [], []

    def marked() -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys.sort()
        often = keys[least - 1:][keys[least - 1:] == keys[:len(keys) - least + 1]]
        bits = np.zeros((1 << SLOT_BITS) // chunks, bool)
        bits[(np.concatenate((often, *frequent)) >> np.uint64(64 - SLOT_BITS)) & np.uint64(len(bits) - 1)] = True
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()),
                                           pa.array([np.packbits(bits).tobytes()], pa.binary())], ["chunk", "bits"])

    for batch in batches:
        for row, chunk in enumerate(batch.column(0).to_pylist()):
            if chunk != current:
                if held:
                    yield marked()
                current, held, frequent = chunk, [], []
            held.append(unpack_keys(batch.column(1)[row].as_py()))
            frequent.append(unpack_keys(batch.column(2)[row].as_py()))
    if held:
        yield marked()


def frequent_slots(texts: DataFrame, max_words: int, least: int) -> np.ndarray:
    """A bit for each slot with a key that occurs ``least`` times; its size doesn't depend on the corpus.

    Keys are spread over more chunks the more text there is, so that a chunk's lists fit in a task.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = min(MOST_CHUNKS, 1 << max(4, (size // BYTES_PER_CHUNK).bit_length()))
    rows = (texts.mapInArrow(lambda b: _list_keys(b, max_words, least, chunks), "chunk int, keys binary, frequent binary")
            .repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(lambda b: _mark_frequent(b, least, chunks), "chunk int, bits binary").collect())
    table = np.zeros((chunks, (1 << SLOT_BITS) // 8 // chunks), np.uint8)
    for row in rows:
        table[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def count_phrases(docs: DataFrame, max_words: int, least: int) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs in the texts of a language.

    Returns (lang, phrase, n) for phrases that occur ``least`` times or more, and each
    language's number of words as the count of its empty phrase.  Occurrences may overlap.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    table = docs.sparkSession.sparkContext.broadcast(frequent_slots(texts, max_words, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches, max_words):
            slots = runs.keys >> np.uint64(64 - SLOT_BITS)
            bit = np.uint8(128) >> (slots & np.uint64(7)).astype(np.uint8)
            yield runs.count_rows(np.flatnonzero(table.value[slots >> np.uint64(3)] & bit))

    return (texts.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == "")))


def _deal(batches: Iterator[pa.RecordBatch], cuts: list[tuple[str, list[str]]]) -> Iterator[pa.RecordBatch]:
    """Each phrase to its range of the stream, and to all ranges that hold phrases it begins."""
    for batch in batches:
        rows, ranges = [], []
        for row, (lang, words) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            beyond = (lang, words[:-1] + [words[-1] + "\0"]) if words else (lang + "\0", [])
            for k in range(bisect_right(cuts, (lang, words)), bisect_left(cuts, beyond) + 1):
                rows.append(row)
                ranges.append(k)
        dealt = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *dealt.columns],
                                         ["range", "lang", "words", "n"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the phrases of a sorted stream with those they begin with and those that they begin.

    ``path`` holds the open phrases, from the empty one to the latest; each begins the next.
    """
    path: list[list] = []
    done: list[list] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            phrase = path.pop()
            if len(path) > 1:
                done.append(phrase + [[p[2] for p in path]])

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 5
        done.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64(),
                                                      pa.list_(pa.int64())))],
            ["lang", "words", "n", "extension", "parts"])

    for batch in batches:
        for lang, words, n in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
            close(len(words))
            if path:
                path[-1][3] = max(path[-1][3], n)
            path.append([lang, words, n, 0])
        yield rows()
    close(0)
    yield rows()


def join_stream(counts: DataFrame) -> DataFrame:
    """Every phrase of (lang, words, n) with the counts of its beginnings and its best extension.

    ``parts`` counts the first 0, 1, ... words of the phrase, ``extension`` the most frequent
    phrase that is one word longer (0 if there is none).  The beginnings of all phrases must be
    among the counts.  A phrase that several ranges share comes back once from each, with the
    best extension found there.
    """
    ranges = task_count(counts.sparkSession)
    ordered = counts.repartitionByRange(ranges, "lang", "words")
    least = ordered.groupBy(F.spark_partition_id()).agg(F.min(F.struct("lang", "words")).alias("cut"))
    cuts = sorted((r["cut"]["lang"], list(r["cut"]["words"])) for r in least.collect())[1:]  # one row per range
    return (counts.mapInArrow(lambda b: _deal(b, cuts), "range int, lang string, words array<string>, n long")
            .repartition(ranges, "range").sortWithinPartitions("range", "lang", "words")
            .mapInArrow(_walk, "lang string, words array<string>, n long, extension long, parts array<long>"))


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered_pct: int = 50,
                      top: int = 2000) -> DataFrame:
    """The strongest collocations of every language.

    A phrase of 2 to ``max_words`` words that occurs ``least`` times or more is cut where it
    holds together worst: the cut with the smallest ``a * a / (l * r)``, where ``a`` counts the
    phrase, ``l`` its part before and ``r`` its part after the cut.  That value in millionths,
    rounded down, is its score.  Phrases are left out if a longer one that contains them occurs
    at least ``covered_pct`` percent as often.

    Returns (lang, rank, phrase, a, l, r, n, score) for the ``top`` phrases by score, then
    count, then the phrase itself; ``n`` counts the language's words.  Words are parted by
    blanks and tabs and lower-cased in A-Z; a phrase never crosses ``. , ; : ! ?`` or a line end.
    Rows without a language share the language ``und``; null, empty and repeated texts count as
    they stand.  Other columns are ignored.
    """
    phrase = F.col("phrase")
    words = F.when(phrase == "", F.array().cast("array<string>")).otherwise(F.split(phrase, " "))
    counts = stored(count_phrases(docs, max_words, least).select("lang", words.alias("words"), "n"), "phrase-counts")
    nothing = F.lit(None).cast("array<long>")
    by_first = join_stream(counts).select("lang", "words", "n", "extension", F.col("parts").alias("left"),
                                          nothing.alias("right"))
    by_last = (join_stream(counts.withColumn("words", F.reverse("words")))
               .select("lang", F.reverse("words").alias("words"), "n", "extension", nothing.alias("left"),
                       F.col("parts").alias("right")))
    joined = (by_first.unionByName(by_last).groupBy("lang", F.concat_ws(" ", "words").alias("phrase"))
              .agg(F.max("n").alias("a"), F.max("extension").alias("extension"), F.max("left").alias("left"),
                   F.max("right").alias("right"))
              .filter(F.col("extension") * 100 < F.col("a") * covered_pct))

    def cut(k):  # exact: counts of up to 13 digits stay within 38 digits
        a, left, right = (c.cast("decimal(13,0)") for c in (
            F.col("a"), F.element_at("left", k + 1), F.element_at("right", F.size("right") - k + 1)))
        together, apart = a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right
        return F.struct(((together - together % apart) / apart).cast("long").alias("score"), k.alias("k"),
                        left.cast("long").alias("l"), right.cast("long").alias("r"))

    weakest = F.array_min(F.transform(F.sequence(F.lit(1), F.size("left") - 1), cut))
    scored = joined.select("lang", "phrase", "a", F.element_at("left", 1).alias("n"), weakest.alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
