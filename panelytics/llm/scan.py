"""Vectorised scanning of text columns inside a task.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets.  The
helpers here work on slices of that buffer of bounded size: they find words by
byte class, give every word a 64-bit key (a polynomial hash, so the key of any
span comes from two prefix sums) and keep track of which text a word is from.
Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, up to ``n``."""
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length() if n > SLICE_BYTES else SLICE_BYTES + 1
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection, so distinct keys stay distinct)."""
    x = keys.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_keys(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each span ``symbols[start:end]``; equal spans have equal keys."""
    up, down = _power_tables(len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: their bytes, end to end, and where each begins."""

    first: int            # index of the first text within the batch
    data: np.ndarray      # uint8
    bounds: np.ndarray    # int64, one more than there are texts

    @property
    def count(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice in order: 64-bit keys, and where each text's words begin."""

    keys: np.ndarray      # uint64
    bounds: np.ndarray    # int64, one more than there are texts

    def owners(self) -> np.ndarray:
        """The text (index within the slice) that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch of texts into slices of about ``size`` bytes; a longer text is a slice alone.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
        end = min(n, max(end, at + 1))
        yield TextSlice(at, raw[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        at = end


def byte_classes(lower: bool, is_word) -> tuple[np.ndarray, np.ndarray]:
    """Tables over the 256 byte values: the symbol a byte counts as, and whether it is in words."""
    symbols = np.arange(256, dtype=np.uint8)
    if lower:
        symbols[ord("A"):ord("Z") + 1] += 32
    return symbols, np.array([is_word(int(b)) for b in symbols])


# Words as runs of 0-9, a-z (A-Z lower-cased) and every character beyond ASCII.
ALPHANUMERIC = byte_classes(True, lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
# Words as runs of anything but ASCII white space, with A-Z lower-cased.
NOT_SPACE = byte_classes(True, lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def find_words(part: TextSlice, classes: tuple[np.ndarray, np.ndarray]) -> Words:
    """The words of a slice; a word never runs from one text into the next."""
    symbols, in_word = classes
    n = len(part.data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(part.count + 1, np.int64))
    inside = in_word[part.data]
    fresh = np.zeros(n + 1, bool)
    fresh[part.bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | fresh[1:n]
    closes[:-1] &= ~inside[1:] | fresh[1:n]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_keys(symbols[part.data], starts, ends), np.searchsorted(starts, part.bounds))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``n`` words within one text, and the index of each run's first word."""
    counts = np.diff(words.bounds)
    runs = np.maximum(counts - n + 1, 0)
    first = ragged(words.bounds[:-1], runs)
    keys = np.zeros(len(first), np.uint64)
    for k in range(n):
        keys *= _BASE
        keys += words.keys[first + k]
    return mix(keys), first


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + count - 1`` of every range, one after the other."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = starts - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.arange(total, dtype=np.int64) + np.repeat(shift, counts)
