"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad.  Its features describe the line and
its two neighbours; the chain adds how likely labels follow each other.  The
forward-backward algorithm gives each line's chance of being good, and their mean
weighted by line length is the quality of the document.

The field is trained on document labels, which hold for all lines of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.llm.samples import hashed_share, sample_texts
from panelytics.llm.scan import NOT_SPACE, TextSlice, find_words, mix, text_slices, windows

FEATURES = 12
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?'-"])
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _SPACE | _STOP)


@dataclass
class Lines:
    """Lines with any text, in order, and where each document's lines begin."""

    features: np.ndarray   # one row per line
    lengths: np.ndarray    # bytes
    bounds: np.ndarray     # one more than there are documents


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def line_features(part: TextSlice) -> Lines:
    """Features of all lines of a slice: shares of character kinds, word lengths, repetition."""
    data, n = part.data, len(part.data)
    if not n:
        return Lines(np.zeros((0, FEATURES)), np.zeros(0), np.zeros(part.count + 1, np.int64))
    begins = np.zeros(n + 1, bool)
    begins[part.bounds] = True
    begins[1:] |= data == 10
    starts = np.flatnonzero(begins[:n])
    total = lambda inside: np.add.reduceat(inside.astype(np.int32), starts)
    sizes = np.diff(np.append(starts, n))
    kept = sizes > total(_SPACE[data])
    count = np.maximum(sizes, 1)
    shares = [total(kind[data]) / count for kind in (_UPPER, _DIGIT, _SYMBOL, _STOP, _SPACE)]

    words = find_words(part, NOT_SPACE)
    inside = NOT_SPACE[1][data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | begins[1:n]
    places = np.flatnonzero(opens)
    line = np.searchsorted(starts, places, side="right") - 1
    owner = words.owners().astype(np.uint64)
    n_words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    keyed = mix(words.keys + owner * np.uint64(0x9E3779B97F4A7C15))
    same_as_last = np.append(False, keyed[1:] == keyed[:-1])
    runs, first = windows(words, 3)
    again = np.zeros(len(keyed), bool)
    again[first] = _repeated(mix(runs + owner[first] * np.uint64(0x9E3779B97F4A7C15)))
    of_line = lambda flags: np.bincount(line, flags, minlength=len(starts)) / n_words
    word_size = (sizes - total(_SPACE[data])) / n_words
    symbols_at_ends = of_line(_SYMBOL[data[np.append(places[1:] - 1, n - 1)]] | _SYMBOL[data[np.maximum(places, 1) - 1]])
    features = np.column_stack([
        *shares, np.log1p(sizes) / 8, np.minimum(word_size, 30) / 10, of_line(same_as_last), of_line(again),
        of_line(_SYMBOL[data[places]]), symbols_at_ends, (n_words <= 2).astype(float)])
    bounds = np.searchsorted(starts[kept], part.bounds)
    return Lines(features[kept], sizes[kept].astype(float), bounds)


def with_neighbours(lines: Lines) -> np.ndarray:
    """Features of each line, of the lines before and after it (zeros at the ends), and a constant."""
    f, edge = lines.features, np.zeros((1, FEATURES))
    if not len(f):
        return np.zeros((0, 4 * FEATURES + 1))
    before, after = np.vstack([edge, f[:-1]]), np.vstack([f[1:], edge])
    starts, ends = lines.bounds[:-1], lines.bounds[1:]
    filled = ends > starts
    before[starts[filled]] = 0
    after[ends[filled] - 1] = 0
    return np.column_stack([f, np.sqrt(f), before, after, np.ones(len(f))])


@dataclass
class LineField:
    """Parameters of the field: weights for the label good, and a bonus for equal neighbouring labels."""

    weights: np.ndarray
    stay: float


def _times(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices, shape (2, 2, n), each divided by its largest entry."""
    product = one[:, :1] * other[:1] + one[:, 1:] * other[1:]
    return product / product.max(axis=(0, 1))


def running_products(steps: np.ndarray) -> np.ndarray:
    """The product of the first 1, 2, ... n matrices, up to a factor.

    Neighbours are multiplied in pairs, again and again: n matrices take log n rounds.
    """
    n = steps.shape[2]
    if n < 2:
        return steps
    products = np.empty_like(steps)
    products[:, :, 1::2] = running_products(_times(steps[:, :, :n - 1:2], steps[:, :, 1::2]))
    products[:, :, :1] = steps[:, :, :1]
    products[:, :, 2::2] = _times(products[:, :, 1:n - 1:2], steps[:, :, 2::2])
    return products


def marginals(good: np.ndarray, stay: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good, and of being labelled as the line before it.

    ``good`` is the score of the label good (bad scores 0).  The step from one line to
    the next is a matrix over both lines' labels.  At the first line of a document it
    forgets the line before, so one pass over all lines keeps the documents apart.
    """
    if not len(good):
        return np.zeros(0), np.zeros(0)
    first = bounds[:-1][np.diff(bounds) > 0]
    weights = np.exp(np.stack([np.zeros(len(good)), good]) - np.maximum(good, 0))
    change = np.full((2, 2, len(good)), np.exp(-max(stay, 0)))
    change[[0, 1], [0, 1]] = np.exp(stay - max(stay, 0))
    change[:, :, first] = 1
    steps = change * weights
    forward = running_products(steps).sum(axis=0)
    backward = np.ones((2, len(good)))
    # From the last line back, the steps are multiplied in reverse order.
    backward[:, :-1] = running_products(steps.transpose(1, 0, 2)[:, :, :0:-1]).sum(axis=0)[:, ::-1]
    joint = forward * backward
    same = np.zeros(len(good))
    pairs = forward[:, None, :-1] * steps[:, :, 1:] * backward[None, :, 1:]
    same[1:] = (pairs[0, 0] + pairs[1, 1]) / pairs.sum(axis=(0, 1))
    same[first] = 0
    return joint[1] / joint.sum(axis=0), same


def fit(lines: Lines, labels: np.ndarray, rounds: int = 300) -> LineField:
    """Maximise the likelihood of labelled chains, both labels weighing the same, by gradient steps."""
    x = with_neighbours(lines)
    n_lines = np.diff(lines.bounds)
    y = np.repeat(labels, n_lines).astype(float)
    share = np.array([max(1, (labels == k).sum()) for k in (0, 1)])
    each = np.repeat((len(labels) / 2 / share)[labels.astype(int)] / np.maximum(n_lines, 1), n_lines) / len(labels)
    follows = np.ones(len(y))
    follows[lines.bounds[:-1][n_lines > 0]] = 0
    weights, stay = np.zeros(x.shape[1]), 0.0
    mean, power = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for t in range(1, rounds + 1):
        good, same = marginals(x @ weights, stay, lines.bounds)
        slope = np.append(x.T @ (each * (y - good)) - 1e-5 * weights,
                          (each * (follows - same)).sum() - 1e-2 * stay)
        mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        step = 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(power / (1 - 0.99**t)) + 1e-8)
        weights, stay = weights + step[:-1], stay + step[-1]
    return LineField(weights, float(stay))


def learn(labelled: DataFrame, documents: int = 3000, lines: int = 1_000_000) -> LineField:
    """Train on (text, quality) rows, quality 0 or 1.

    At most about ``documents`` different texts of each label are sampled, fewer if they
    have more than ``lines`` lines together; texts with over a hundredth of that many are
    not learned from.  Every line of a sampled text counts.  Other labels and null texts
    are left out; without rows every line is as likely good as bad.
    """
    sample, _ = sample_texts(labelled, "quality", documents)
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    sample = sample.filter(n_lines <= lines // 100)
    total = sample.agg(F.sum(n_lines)).first()[0] or 0
    if total > lines:
        # Another hash than the one that chose the sample.
        sample = (sample.withColumn("key", F.reverse("text")).filter(hashed_share("key", lines / total))
                  .select("quality", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                lines = line_features(part)
                for k in range(part.count):
                    a, b = lines.bounds[k], lines.bounds[k + 1]
                    yield pa.RecordBatch.from_pydict({
                        "quality": batch.column(0)[part.first + k:part.first + k + 1],
                        "features": pa.array([lines.features[a:b].tobytes()], pa.binary())})

    rows = sample.mapInArrow(describe, "quality int, features binary").collect()
    if not rows:
        return LineField(np.zeros(4 * FEATURES + 1), 0.0)
    features = [np.frombuffer(bytes(r["features"])).reshape(-1, FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    return fit(Lines(np.vstack(features), np.zeros(0), bounds), np.array([r["quality"] for r in rows]))


def quality(text: Column, field: LineField) -> Column:
    """Quality of each whole text from 0 to 1; a text without any visible character scores 0."""
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for part in text_slices(texts):
            lines = line_features(part)
            good, _ = marginals(with_neighbours(lines) @ field.weights, field.stay, lines.bounds)
            sums = np.concatenate([[0], np.cumsum(good * lines.lengths)])
            sizes = np.concatenate([[0], np.cumsum(lines.lengths)])
            a, b = lines.bounds[:-1], lines.bounds[1:]
            scores.append(np.clip((sums[b] - sums[a]) / np.maximum(sizes[b] - sizes[a], 1), 0, 1))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(score, "double")(text)
