"""Token ids of whole text columns, encoding every distinct piece once per worker.

A byte-level BPE tokenizer first splits a text into pieces (a word with the
space before it, a number, a run of symbols, white space) and then encodes each
piece by itself.  :class:`PieceEncoder` finds the pieces of a slice of texts with
array operations, lets the ``tokenizers`` library encode only pieces that the
worker has not met yet, and puts the ids together.  The ids equal those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np

from panelytics.llm.scan import TextSlice, ragged, span_keys

SPACE, LETTER, DIGIT, SYMBOL, UNKNOWN = range(5)
CACHED_PIECES, CACHED_IDS = 1_500_000, 6_000_000


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, which tasks get with their function."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceCutter:
    """Finds where the pieces of texts begin.

    A tokenizer without the usual byte-level split (or with a normalizer) gets
    each whole text as one piece, as does a text that holds an added token's string.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.splits = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                       and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)

    def _classify(self, points: np.ndarray) -> np.ndarray:
        """Class of each code point, learned from how the tokenizer itself splits."""
        classes = self.classes[points]
        if (classes == UNKNOWN).any():
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for p in np.unique(points[classes == UNKNOWN]).tolist():
                joined = [kind for kind, before in ((LETTER, "a"), (DIGIT, "1"), (SYMBOL, "!"))
                          if len(split(before + chr(p))) == 1]
                self.classes[p] = joined[0] if joined else SPACE
            classes = self.classes[points]
        return classes

    def cut(self, part: TextSlice) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The slice as one string, where pieces start in it, where texts start, its code points."""
        raw = part.data.tobytes()
        text = raw.decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        n = len(points)
        if n == len(raw):
            bounds = part.bounds
        else:
            leads = np.zeros(len(raw) + 1, np.int64)
            np.cumsum((part.data & 0xC0) != 0x80, out=leads[1:])
            bounds = leads[part.bounds]
        if not n:
            return text, np.zeros(0, np.int64), bounds, points
        fresh = np.zeros(n + 4, bool)
        fresh[bounds[:-1][np.diff(bounds) > 0]] = True
        if not self.splits:
            return text, np.flatnonzero(fresh[:n]), bounds, points
        fresh[n] = True
        kinds = np.full(n + 4, UNKNOWN, np.uint8)
        kinds[:n] = self._classify(points)
        padded = np.zeros(n + 4, np.uint32)
        padded[:n] = points
        start = fresh.copy()
        start[1:n] |= kinds[1:n] != kinds[:n - 1]
        # The last white space before other text stands alone, or leads that text if it is a blank.
        last = np.flatnonzero((kinds[:n] == SPACE) & (kinds[1:n + 1] != SPACE) & ~fresh[1:n + 1])
        start[last] = True
        start[last[padded[last] == 0x20] + 1] = False
        # Contractions after an apostrophe that begins a piece: 's 't 'm 'd 're 've 'll
        for at in np.flatnonzero((points == 0x27) & start[:n]).tolist():
            if not fresh[at + 1]:
                after = text[at + 1:at + 3]
                length = 1 if after[:1] in ("s", "t", "m", "d") else 2 if after in ("re", "ve", "ll") else 0
                if length and not (length == 2 and fresh[at + 2]):
                    start[at + 1:at + 1 + length] = False
                    start[at + 1 + length] = True
        for content in self.added:
            if content in text:
                at = text.find(content)
                while at >= 0:
                    k = int(np.searchsorted(bounds, at, side="right")) - 1
                    start[bounds[k] + 1:bounds[k + 1]] = False
                    at = text.find(content, int(bounds[k + 1]))
        return text, np.flatnonzero(start[:n]), bounds, points


class PieceEncoder(PieceCutter):
    """Encodes slices of texts; keeps the ids of pieces it has met, and starts over beyond ``most_pieces``."""

    most_pieces = CACHED_PIECES

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        # Sorted keys of the known pieces, and where the ids of each begin in ``ids``: about 20 bytes a piece.
        self.keys, self.offsets = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int32), array("I")

    def _learn(self, keys: np.ndarray, at: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and insert them at their places in the order of keys."""
        begins = np.zeros(len(pieces) + 1, np.int64)
        begins[0] = len(self.ids)
        for k, x in enumerate(self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False), 1):
            self.ids.extend(x.ids)
            begins[k] = len(self.ids)
        self.keys = np.insert(self.keys, at, keys)
        self.offsets = np.insert(self.offsets, at, begins[:-1])
        self.lengths = np.insert(self.lengths, at, np.diff(begins))

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the slice, text after text, and where each text's ids begin."""
        text, starts, bounds, points = self.cut(part)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(part.count + 1, np.int64)
        ends = np.append(starts[1:], len(points))
        keys, first, which = np.unique(span_keys(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.most_pieces or len(self.ids) > CACHED_IDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(at == np.searchsorted(self.keys, keys, side="right"))
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(keys[new], at[new], [text[a:b] for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        slots = at[which]
        lengths = self.lengths[slots].astype(np.int64)
        ids = np.frombuffer(self.ids, np.uint32)[ragged(self.offsets[slots], lengths)]
        totals = np.concatenate(([0], np.cumsum(lengths)))
        return ids, totals[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder, kept from task to task."""
    return PieceEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def cutter(tokenizer_json: str) -> PieceCutter:
    """The worker's piece cutter, kept from task to task."""
    return PieceCutter(tokenizer_json)
