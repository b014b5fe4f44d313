"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent 1- to 3-grams in rank order.  A
document's own most frequent n-grams are compared with every profile: each adds
how far it is out of place, and the full profile length where the profile lacks
it.  The nearest profile names the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.llm.scan import TextSlice, text_slices

UNDETERMINED = "und"
CODE_POINTS = 0x110000


@dataclass
class Profiles:
    """Ranks of n-grams in each language's profile."""

    languages: list[str]
    grams: np.ndarray          # sorted n-gram codes
    ranks: np.ndarray          # one row per n-gram, one column per language
    length: int


@cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case form if it is a letter, else 0."""
    lower = np.zeros(0x110000, np.uint32)
    for p in range(0x110000):
        c = chr(p)
        if c.isalpha():
            low = c.lower()
            lower[p] = ord(low) if len(low) == 1 else p
    return lower


def _letter_runs(part: TextSlice, k: int) -> np.ndarray:
    """Lower-cased letters of one text, words parted by single zeros."""
    text = part.data[part.bounds[k]:part.bounds[k + 1]].tobytes().decode("utf-8")
    letters = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    padded = np.zeros(len(letters) + 2, np.uint32)
    padded[1:-1] = letters
    return padded[np.append(True, (padded[1:] != 0) | (padded[:-1] != 0))]


def gram_codes(letters: np.ndarray) -> np.ndarray:
    """Codes of all 1- to 3-grams of letter runs with the words' borders (0); each n-gram has its own code."""
    s = letters.astype(np.int64)
    two = s[:-1] * CODE_POINTS + s[1:]
    three = two[:-1] * CODE_POINTS + s[2:]
    return np.concatenate([s[s > 0] + CODE_POINTS ** 3 + CODE_POINTS ** 2, two + CODE_POINTS ** 3, three[s[1:-1] > 0]])


def top_grams(codes: np.ndarray, length: int) -> np.ndarray:
    """The most frequent codes in rank order; equally frequent ones in the order of their codes."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    counts = np.diff(np.append(first, len(codes)))
    if len(first) > length:
        bar = np.partition(counts, len(counts) - length)[len(counts) - length]
        first, counts = first[counts >= bar], counts[counts >= bar]
    return codes[first[np.argsort(-counts, kind="stable")[:length]]]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        totals: dict[str, Counter[int]] = {}
        for part in text_slices(batch.column(1)):
            for k in range(part.count):
                codes, n = np.unique(gram_codes(_letter_runs(part, k)), return_counts=True)
                totals.setdefault(languages[part.first + k], Counter()).update(dict(zip(codes.tolist(), n.tolist())))
        rows = [(lang, g, n) for lang, grams in totals.items() for g, n in grams.items()]
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([r[0] for r in rows], pa.string()), "gram": pa.array([r[1] for r in rows], pa.int64()),
            "n": pa.array([r[2] for r in rows], pa.int64())})


def learn_profiles(labelled: DataFrame, length: int = 400, documents_per_language: int = 2000) -> Profiles:
    """Profiles of the languages in (lang, text) rows; rows without either are left out.

    A language with more documents is learned from a random sample of about
    ``documents_per_language``, which is ample for its most frequent n-grams.
    """
    labelled = labelled.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), length)
    sample = labelled.sampleBy("lang", {k: min(1.0, documents_per_language / n) for k, n in sizes.items()}, seed=1)
    counted = (sample.mapInArrow(_gram_counts, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = (counted.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram")))
                                       .alias("grams"))
           .select("lang", F.slice("grams.gram", 1, length).alias("grams")).orderBy("lang").collect())
    grams = np.unique(np.array([g for r in top for g in r["grams"]], np.int64))
    ranks = np.full((len(grams), len(top)), length)
    for k, r in enumerate(top):
        ranks[np.searchsorted(grams, np.array(r["grams"], np.int64)), k] = np.arange(len(r["grams"]))
    return Profiles([r["lang"] for r in top], grams, ranks, length)


def out_of_place(codes: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Distance of a document's ranked n-grams to every profile, as a share of the largest possible."""
    at = np.minimum(np.searchsorted(profiles.grams, codes), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == codes)[:, None], profiles.ranks[at], profiles.length)
    apart = np.abs(ranks - np.arange(len(codes))[:, None])
    return np.where(ranks == profiles.length, profiles.length, apart).sum(axis=0) / (profiles.length * len(codes))


def has_letters(text: Column) -> Column:
    """Whether each whole text has any letter; a null text has none."""
    def tell(texts: pa.Array) -> pa.Array:
        return pa.array([len(_letter_runs(part, k)) > 2 for part in text_slices(texts) for k in range(part.count)],
                        pa.bool_())

    return F.arrow_udf(tell, "boolean")(text)


RESULT = "struct<lang: string, score: double>"


def identify(text: Column, profiles: Profiles) -> Column:
    """The language of each whole text, and how near its profile is (0 to 1).

    ``und`` with score 0 for a null text, one without any letter, or if no
    profile was learned.  Equal distances go to the language first in order.
    """
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for part in text_slices(texts):
            for k in range(part.count):
                letters = _letter_runs(part, k)
                if len(letters) < 3 or not profiles.languages:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                apart = out_of_place(top_grams(gram_codes(letters), profiles.length), profiles)
                best = int(apart.argmin())
                languages.append(profiles.languages[best])
                scores.append(1.0 - float(apart[best]))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return F.arrow_udf(predict, RESULT)(text)
