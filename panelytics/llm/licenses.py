"""License notices found by an exact set-similarity join of text blocks with templates.

A template is a notice as a set of words; a block is a window of a text's words.  A
block matches when it holds a given share of the template's words (containment).  The
join never compares every block with every template:

* the words of all templates are ordered by how many documents hold them, rarest first;
* prefix filter: a match must contain one of a template's rarest words, so only those
  words are joined (:class:`Templates` keeps them in a table of bounded size);
* length filter: a block with too few template words cannot match;
* positional filter: the words that follow the joined one, on both sides, must suffice.

Pairs that pass are verified on their full word sets, so the result is exact.  Short
phrases ask for all their words and are then located word by word.  Everything runs as
DataFrame expressions: each text is read twice, never moves, and only one small row per
document is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Wording that names a license by itself: (label, words that stand side by side).
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Opening sentences of common notices, whose wording varies a little: (label, text).
NOTICES = (
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
# Blocks begin every STRIDE words and are twice as long, so a notice of up to STRIDE words lies whole in one.
STRIDE = 32


def words(text: Column) -> Column:
    """The words of a text in order: runs of ASCII letters and digits, A-Z lower-cased, and all beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


@dataclass
class Template:
    label: str
    words: list[str]
    needed: int        # distinct words that a block must hold
    phrase: bool       # whether the words must also stand side by side


def make_templates(phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                   containment: float = 0.8) -> list[Template]:
    """Templates from (label, text) pairs; notices match from ``containment`` of their distinct words."""
    found = []
    for pairs, phrase in ((phrases, True), (notices, False)):
        for label, text in pairs:
            parts = [w for w in re.split(NOT_WORD, text.lower()) if w]
            if not 0 < len(parts) <= STRIDE:
                raise ValueError(f"a template has 1 to {STRIDE} words: {text!r}")
            size = len(set(parts))
            found.append(Template(label, parts, size if phrase else max(1, math.ceil(containment * size)), phrase))
    return found


def _array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rarest_first(docs: DataFrame, templates: Sequence[Template]) -> list[str]:
    """The words of all templates, ordered by the number of documents that hold them."""
    vocabulary = sorted({w for t in templates for w in t.words})
    held = docs.select(F.explode(F.array_intersect(_array(vocabulary), words(F.col("text")))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row per template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _prefix_index(docs: DataFrame, templates: Sequence[Template], order: list[str]) -> tuple[DataFrame, list[str]]:
    """One row per template and prefix word, with the words that may still follow it; and all prefix words."""
    rank = {w: i for i, w in enumerate(order)}
    entries, prefixes = [], set()
    for template in templates:
        ordered = sorted(set(template.words), key=rank.__getitem__)
        for at, word in enumerate(ordered[:len(ordered) - template.needed + 1]):
            prefixes.add(word)
            entries.append(F.struct(
                F.lit(word).alias("word"), F.lit(len(ordered) - at).alias("ahead"), _array(ordered).alias("tokens"),
                F.lit(template.needed).alias("needed"), F.lit(template.label).alias("label"),
                F.lit(template.phrase).alias("phrase"), _array(template.words).alias("sequence")))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))
    return F.broadcast(index), sorted(prefixes, key=rank.__getitem__)


def matching_blocks(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Every block of every text that matches a template, and one row for texts without a match.

    Returns ``doc_id``, ``n_words`` of the text, and for a match ``label``, ``phrase``,
    ``containment`` and ``places``: for a phrase the words (from 0) where it begins in
    this block's first half, for a notice the block's first word.  All but the first two
    are null where nothing matches; some such rows may stand beside a text's matches, and
    a notice may match a block through several prefix words.
    """
    order = rarest_first(docs, templates)
    index, prefixes = _prefix_index(docs, templates, order)
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    starts = F.when(F.arrays_overlap("words", _array(prefixes)), F.sequence(F.lit(0), F.size("words") - 1,
                                                                            F.lit(STRIDE)))
    blocks = (texts.select("doc_id", "words", F.explode_outer(starts).alias("start"))
              .select("doc_id", F.size("words").cast("long").alias("n_words"), "start",
                      F.slice("words", F.col("start") + 1, 2 * STRIDE).alias("block")))
    held = blocks.withColumn("held", F.array_intersect(_array(order), "block"))
    tokens = held.select("*", F.posexplode_outer("held").alias("at", "token"))
    rest = F.least(F.col("ahead"), F.size("held") - F.col("at"))
    pairs = tokens.join(index, (F.col("token") == F.col("word")) & (rest >= F.col("needed")), "left")
    overlap = F.size(F.array_intersect("held", "tokens"))
    length = F.size("sequence")
    side_by_side = F.filter(F.sequence(F.lit(0), F.lit(STRIDE - 1)),
                            lambda i: F.slice("block", i + 1, length) == F.col("sequence"))
    places = F.when(F.col("phrase"), F.transform(side_by_side, lambda i: i + F.col("start"))).otherwise(
        F.array("start"))
    verified = (pairs.withColumn("containment", F.when(overlap >= F.col("needed"), overlap / F.size("tokens")))
                .withColumn("places", F.when(F.col("containment").isNotNull(), places)))
    found = F.size("places") > 0
    return verified.select("doc_id", "n_words", *[F.when(found, F.col(c)).alias(c)
                                                  for c in ("label", "phrase", "containment", "places")])


def scan_licenses(docs: DataFrame, templates: Sequence[Template] | None = None) -> DataFrame:
    """What licenses each document names: one row per ``doc_id``.

    ``n_places`` counts the places where a phrase stands, ``first_word`` and ``last_word``
    are the smallest and largest of them (null if there are none).  ``phrase_labels`` are
    the labels of phrases, ``labels`` those of phrases and notices (both distinct and
    sorted); ``score`` is the highest containment found, 0 without a match.  Null and
    empty texts have no words and no labels.  Rows that share a ``doc_id``, or have none,
    are reported together, ``n_words`` being that of the longest.  Other columns are ignored.
    """
    phrase = F.col("phrase")
    found = matching_blocks(docs, make_templates() if templates is None else templates)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(phrase, F.size("places"))), F.lit(0)).cast("long").alias("n_places"),
        F.min(F.when(phrase, F.array_min("places"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.array_max("places"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"))
