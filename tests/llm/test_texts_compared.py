"""License scan, token alignment and collocations against plain versions of the same rules.

All texts are invented for the tests; some are deliberately odd: null, empty, one letter,
blanks only, repeated rows, characters beyond ASCII, and tokenizer markers written out.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelytics.llm import alignment, collocations, jobs, licenses
from panelytics.llm.scan import text_slices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, `meta.url` string"


def frame(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(k, t, lang, "x") for k, (t, lang) in enumerate(zip(texts, langs))], DOCS)


# -- licenses -----------------------------------------------------------------

FILLER = "some words that say nothing about it at all "


def test_phrases_and_varied_notices_are_found(spark):
    texts = [
        "Released under the MIT License.", "under the MIT\nLicense; under-the-mit-license!", None, "", " . ",
        FILLER * 40 + "Apache License, Version 2.0" + FILLER * 3 + "CC BY-NC",
        "der Text mit the license under", "mit license under the",
        # A notice with one word changed, beginning amid a block.
        FILLER * 5 + "Permission is hereby given, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files", "permission is granted to any person"]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [(got[k]["n_places"], got[k]["first_word"], got[k]["last_word"], got[k]["labels"])
            for k in range(len(texts))] == [
        (1, 1, 1, ["mit"]), (2, 0, 4, ["mit"]), (0, None, None, []), (0, None, None, []), (0, None, None, []),
        (2, 360, 391, ["apache-2", "cc-by-nc"]), (0, None, None, []), (0, None, None, []), (0, None, None, ["mit"]),
        (0, None, None, [])]
    assert got[0]["score"] == 1 and 0.8 <= got[8]["score"] < 1 and got[9]["score"] == 0
    assert got[8]["phrase_labels"] == [] and got[1]["n_words"] == 8 and got[2]["n_words"] == 0


def test_join_finds_exactly_the_blocks_above_the_threshold(spark):
    rng = np.random.default_rng(3)
    vocabulary = list("abcdefghijklmnop")
    texts = [" ".join(rng.choice(vocabulary[:rng.integers(4, 17)], rng.integers(0, 150))) for _ in range(60)]
    templates = licenses.make_templates((), [("x", "a b c d e f g h"), ("y", "p o n m l"), ("z", "a")], 0.75)
    rows = licenses.matching_blocks(frame(spark, texts), templates).filter("label IS NOT NULL").collect()
    found = {(r["doc_id"], r["label"], r["places"][0], round(r["containment"], 9)) for r in rows}
    expected = set()
    for k, text in enumerate(texts):
        words = text.split()
        for at in range(0, len(words), licenses.STRIDE):
            block = set(words[at:at + 2 * licenses.STRIDE])
            for t in templates:
                share = len(block & set(t.words)) / len(set(t.words))
                if share >= 0.75:
                    expected.add((k, t.label, at, round(share, 9)))
    assert found == expected and len({label for _, label, _, _ in found}) == 3


# -- collocations -------------------------------------------------------------

def plain_collocations(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        c = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            c[()] += len(words)
            for n in (1, 2, 3):
                c.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        scored = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        result += [(lang, i + 1, text.decode(), -a, left, right, c[()], -score)
                   for i, (score, a, text, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark):
    rng = np.random.default_rng(5)
    words = ["New", "york", "the", "Ünder", "a\x01", "~", "of", "x" * 300]
    texts = ["".join(str(rng.choice(words)) + str(rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n"]))
                     for _ in range(rng.integers(0, 200))) for _ in range(60)]
    texts += [None, "", " ", "ends", "Joined"] + ["copied words copied words"] * 12
    langs = [str(x) if x else None for x in rng.choice(["de", "en", "", None], len(texts))]
    got = collocations.mine_collocations(frame(spark, texts, langs), least=4, top=25).collect()
    assert sorted(map(tuple, got)) == plain_collocations(zip(texts, langs), 4, 25)


def test_no_texts_have_no_collocations(spark):
    assert collocations.mine_collocations(frame(spark, [])).collect() == []
    assert collocations.mine_collocations(frame(spark, [None, "", "one two"])).collect() == []


# -- token alignment ----------------------------------------------------------

@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_align_finds_common_ends_and_overlaps(kinds):
    """Each byte may end a token of A (1), of B (2) or of both (3)."""
    kinds[-1] = 3
    a = np.array([k + 1 for k, kind in enumerate(kinds) if kind & 1])
    b = np.array([k + 1 for k, kind in enumerate(kinds) if kind & 2])
    group_a, group_b, link_a, link_b = alignment.align(a, b)
    common = sorted(set(a.tolist()) & set(b.tolist()))
    assert a[group_a - 1].tolist() == common and b[group_b - 1].tolist() == common
    spans = [list(zip([0, *ends[:-1].tolist()], ends.tolist())) for ends in (a, b)]
    expected = {(i, j) for i, (x, y) in enumerate(spans[0]) for j, (u, v) in enumerate(spans[1]) if x < v and u < y}
    assert sorted(zip(link_a.tolist(), link_b.tolist())) == sorted(expected)


ODD_TEXTS = ["Hello world, hello tokens!", "  two  blanks ", " ", "   ", "x", None, "", "<|endoftext|> and </s> <unk>",
             "a▁b", "Žluťoučký kůň 東京 🙂🙂", "line\n\nline\t\tend ", "Hello world, hello tokens!", "\x00\x07", "don't 've"]


@pytest.mark.parametrize("shared", [0, 40, 10_000])
def test_token_links_equal_those_of_whole_texts(spark, monkeypatch, shared):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "SHARED_LINKS", shared)
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=jobs.piece_bpe())
    links = []
    for text in ODD_TEXTS:
        if not text or "▁" in text:
            links.append(([], [], []))
            continue
        first = a.encode(" " + text, add_special_tokens=False).ids
        second = b.encode(text)
        ends_a = np.cumsum([len(a.id_to_token(i)) for i in first]).tolist()
        ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
                            for i in second]).tolist()
        assert ends_a[-1] == ends_b[-1] == len((" " + text).encode())
        pairs = [(first[i], second[j]) for i, (x, y) in enumerate(zip([0] + ends_a, ends_a))
                 for j, (u, v) in enumerate(zip([0] + ends_b, ends_b)) if x < v and u < y]
        links.append((first, second, pairs))
    counts = Counter(pair for _, _, pairs in links for pair in set(pairs))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    rows = alignment.align_tokens(frame(spark, ODD_TEXTS), jobs.byte_bpe(), jobs.piece_bpe()).collect()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"]) for r in rows}
    assert got == {k: (len(first), len(second), len(pairs), sum(counts[p] == best[p[0]] for p in pairs),
                       sum(counts[p] for p in pairs)) for k, (first, second, pairs) in enumerate(links)}
    assert {r["doc_id"] for r in rows if r["groups_sha256"] == ""} == {5, 6, 8}


def test_encoders_that_forget_pieces_give_the_same_tokens(monkeypatch):
    texts = pa.array([" " + t for t in ODD_TEXTS if t] * 3)
    encoders = alignment.ByteTokens(jobs.byte_bpe()), alignment.SentencePieces(jobs.piece_bpe())

    def token_ids():
        slices = [alignment.Aligned(part, encoders) for part in text_slices(texts, 30)]
        return [[ids.tolist() for ids in found.ids] for found in slices]

    expected = token_ids()
    known = [len(codec.keys) for codec in encoders]
    for kind in (alignment.ByteTokens, alignment.SentencePieces):
        monkeypatch.setattr(kind, "most_pieces", 5)
    assert token_ids() == expected
    assert all(len(codec.keys) < n for codec, n in zip(encoders, known))


def test_no_texts_have_no_tokens_to_align(spark):
    assert alignment.align_tokens(frame(spark, []), jobs.byte_bpe(), jobs.piece_bpe()).collect() == []
