"""Corpus operators against brute force, on small tables with null, empty, repeated and long texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelytics.llm import (decontamination, encoding, language, language_model, near_duplicates, nearest, packing,
                            quality, token_counts, token_files, toxicity)
from panelytics.llm.components import connected_components
from panelytics.llm.scan import text_slices

WORDS = ["ant", "bee", "Cat", "dog's", "elk,", "fox", "gnu", "hen", "ibis", "jay", "été", "42", "—"]
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    near = made[0].split(" ") * 3
    return [None, "", " \n ", "one", "a <|endoftext|> b", made[5], made[5], "x " * 3000, " ".join(near),
            " ".join([*near[:-2], "new", "end"]), *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, t, "here", k % 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, n long").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_piece_encoder_equals_the_tokenizer(tokenizer):
    rng = random.Random(1)
    parts = ["a", "B", "é", "'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "1", "²", "!", "中", "😀", "<|endoftext|>", "\x85"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    codec = encoding.PieceEncoder(encoding.read_tokenizer(tokenizer_path()))
    for part in text_slices(pa.array(made), 2000):
        ids, bounds = codec.encode(part)
        for k in range(part.count):
            assert ids[bounds[k]:bounds[k + 1]].tolist() == ids_of(tokenizer, made[part.first + k])


def test_piece_encoder_keeps_known_pieces_in_little_memory():
    rng = random.Random(2)
    codec = encoding.PieceEncoder(encoding.read_tokenizer(tokenizer_path()))
    made = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n)) for n in (20_000, 60_000)]
    first, *parts = text_slices(pa.array(made), 100_000)
    codec.encode(first)
    tracemalloc.start()
    for part in parts:
        codec.encode(part)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 80 * 60_000


def test_token_counts(docs, texts, tokenizer, empty):
    spec = encoding.read_tokenizer(tokenizer_path())
    for frequent in (2, 1000):
        found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, spec, frequent).collect()}
        assert found == {k: (len((t or "").encode()), len(ids_of(tokenizer, t))) for k, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, spec).count() == 0


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 15, 16, 17, 31):
        ids = rng.integers(0, 1 << bits, 10_001).astype(np.uint32)
        shard = token_files.Shard(token_files.build_shard(ids, np.array([0, 5, 5, 9000, 10_001]), bits))
        assert np.array_equal(shard.document(2), ids[5:9000]) and not len(shard.document(1))
        assert np.array_equal(shard.read(4090, 4100), ids[4090:4100])
    with pytest.raises(ValueError):
        token_files.build_shard(np.array([8], np.uint32), np.array([0, 1]), 3)


def test_token_files(spark, docs, texts, tokenizer, scratch, empty):
    spec = encoding.read_tokenizer(tokenizer_path())
    token_files.write_token_files(docs, spec, f"{scratch}/ids")
    expected, start = {}, 0
    for k, t in enumerate(texts):
        ids = [*ids_of(tokenizer, t), 2]
        expected[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()} == expected
    token_files.write_token_files(empty, spec, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing(docs, texts, tokenizer, empty):
    spec = encoding.read_tokenizer(tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, spec, capacity=256).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, t in enumerate(texts):
        ids, at = [*ids_of(tokenizer, t), 2], 0
        for n, (piece, start, length, crc) in enumerate(sorted(pieces[k])):
            assert (piece, start) == (n, at) and crc == zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes())
            at += length
        assert at == len(ids) and len(pieces[k]) == math.ceil(len(ids) / 256)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(len(ids_of(tokenizer, t)) + 1 for t in texts)
    assert len(sequences) <= math.ceil(total / 256) + 2
    assert packing.pack_documents(empty, spec).count() == 0


def test_benchmark_passages(spark, docs, texts, empty, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[20]), (2, "ant BEE"), (3, None), (4, "..."), (5, texts[20]), (6, "never seen words here")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for k, t in enumerate(texts):
        words, hit, found = word.findall((t or "").translate(LOWER)), set(), set()
        for item, text in items:
            phrase = word.findall((text or "").translate(LOWER))
            n = min(5, len(phrase))
            for i in range(len(phrase) - n + 1) if n else []:
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == phrase[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        expected[k] = (len(words), len(hit), sorted(found))
    for block in (1000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", block)
        rows = decontamination.find_passages(docs, table, 5).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected
    assert decontamination.find_passages(empty, table).count() == 0
    assert all(r["n_hit"] == 0 for r in decontamination.find_passages(docs, table.limit(0)).collect())


def test_proximity_search():
    # Postings of two documents, "a b c d e f" and "f a".
    phrases = decontamination.item_phrases(pa.table({"item_id": ["1"], "text": ["a f d"]}), 10)
    keys = dict(zip("afd", phrases.words[0][0].tolist()))
    places = {w: [i for i, x in enumerate("abcdeffa") if x == w] for w in sorted("afd", key=keys.get)}
    starts = np.cumsum([0, *map(len, places.values())]).astype("<i8")
    index = decontamination.Postings(phrases.terms, np.array([0, 6, 8], "<i8").tobytes(), starts.tobytes(),
                                     np.concatenate(list(places.values())).astype("<i4").tobytes())
    number = {w: int(index.numbers(np.array([keys[w]], np.uint64))[0]) for w in "afd"}
    assert index.near(np.array([number["a"], number["f"]]), 1).tolist() == [7]
    assert index.near(np.array([number["d"], number["f"]]), 2).tolist() == [3]
    assert index.phrase(np.array([number["f"], number["a"]])).tolist() == [6]


def test_altered_benchmark_passages(spark, monkeypatch):
    passage = [f"w{k}" for k in range(30)]
    inserted = [w for k, w in enumerate(passage) for w in ([w, "new"] if k % 5 == 4 else [w])]
    changed = ["new" if k % 5 == 4 else w for k, w in enumerate(passage)]
    scattered = [w for word in passage for w in [word, *["new"] * 9]]
    made = [passage, inserted, changed, scattered, ["other", "words"], passage[:5]]
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(made)] + [(6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "other words"), (3, None), (4, "other thing")],
                                  "item_id long, text string")
    exact = {r["doc_id"] for r in decontamination.find_passages(table, items).filter("n_hit > 0").collect()}
    assert exact == {0, 4}
    for block in (1000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", block)
        rows = decontamination.find_near_passages(table, items).collect()
        assert {(r["doc_id"], r["item"]) for r in rows} == {(0, "1"), (1, "1"), (2, "1"), (4, "2")}
        assert len(rows) == len(set(rows)) and all(made[r["doc_id"]][r["position"]] != "new" for r in rows)


def exact_groups(texts, percent=75):
    sets = []
    for t in texts:
        w = SPLIT.findall((t or "").translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_near_duplicates(spark, docs, texts, empty, monkeypatch):
    found = {r[0]: tuple(r)[1:] for r in near_duplicates.find_duplicates(docs).collect()}
    assert found == exact_groups(texts)
    assert near_duplicates.find_duplicates(empty).count() == 0
    # A group of variants of one text that are less alike among themselves fills large buckets.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    variants = [" ".join(w if rng.random() > 0.025 else f"v{rng.random()}" for w in base) for _ in range(60)]
    made = [" ".join(base), *variants]
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    for size in (1000, 7):
        for name in ("HELD", "ASKING", "HELD_SIGNATURES", "ASKING_SIGNATURES"):
            monkeypatch.setattr(near_duplicates, name, size)
        assert {r[0]: tuple(r)[1:] for r in near_duplicates.find_duplicates(table).collect()} == exact_groups(made)


def test_signatures_tell_long_texts_apart():
    one, other = ([f"{name}{k}" for k in range(2000)] for name in ("a", "b"))
    texts = [" ".join(one), " ".join(other), " ".join([*one[:-20], *other[:20]])]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([0, 1, 2]), "text": pa.array(texts)})
    described = next(near_duplicates._describe(iter([batch]), 5))
    checks = np.frombuffer(b"".join(described["checks"].to_pylist()), np.uint8).reshape(3, -1)
    left = near_duplicates._agree(checks, np.array([0, 0]), np.array([1, 2]), near_duplicates.least_matches(0.75))
    assert left.tolist() == [1]


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((10, 24))
    made = [(centres[k % 10] + 0.5 * rng.standard_normal(24)).tolist() for k in range(600)]
    made[7] = made[3]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12]
    rows = list(enumerate(made + odd))
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, table.filter("id % 20 = 0 OR id = 3"), 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    unit = np.array(made) / np.linalg.norm(made, axis=1)[:, None]
    hits = 0
    for q, listed in found.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        hits += len({i for i, _ in listed} & set(np.argsort(-cosines)[:5].tolist()))
        assert all(abs(s - cosines[i]) < 1e-12 for i, s in listed) and len(listed) == 5
    assert set(found) == {*range(0, 600, 20), 3} and found[3][0][0] == 7
    assert hits >= 0.9 * 5 * len(found)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores(docs, texts, empty, order, monkeypatch):
    monkeypatch.setattr(language_model, "GRAMS_PER_BUCKET", 500)  # several ranges of n-grams
    words = [SPLIT.findall((t or "").translate(LOWER)) for t in texts]
    counts = Counter(tuple(w[i:i + n]) for w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words))

    def score(history, word):
        if not history:
            return counts[word,] / total
        seen = counts[(*history, word)]
        return seen / counts[history] if seen >= 2 else 0.4 * score(history[1:], word)

    for r in language_model.score_documents(docs, order).collect():
        w = words[r["doc_id"]]
        expected = sum(math.log(score(tuple(w[max(0, i - order + 1):i]), w[i])) for i in range(len(w)))
        assert r["n_words"] == len(w) and r["log_score"] == pytest.approx(expected, abs=1e-6)
        assert (r["mean_log_score"] is None) == (not w)
    assert language_model.score_documents(empty, order).count() == 0


def test_two_words_of_history_count_unless_told_otherwise(spark):
    # "c" follows "b" half the time, but always after "a b".
    table = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "x b d"), (4, "x b d")], "doc_id long, text string")
    found = {r["doc_id"]: r["log_score"] for r in language_model.score_documents(table).collect()}
    assert found[1] == pytest.approx(math.log(2 / 12) + math.log(2 / 2) + math.log(2 / 2))


def test_texts_without_words_score_nothing(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    found = {tuple(r) for r in language_model.score_documents(table).collect()}
    assert found == {(k, 0, 0.0, None) for k in (1, 2, 3)}


def test_languages(spark):
    rng = random.Random(4)
    sounds = {"north": "ak ol und ver ist", "south": "ra mi elo que sta"}
    rows = [(lang, " ".join("".join(rng.choices(s.split(), k=3)) for _ in range(30))) for lang, s in sounds.items() for _ in range(30)]
    table = spark.createDataFrame([*rows, (None, "akolund"), ("north", None)], "lang string, text string")
    profiles = language.learn_profiles(table)
    asked = spark.createDataFrame([(0, "akolver undist"), (1, "ramielo questa"), (2, None), (3, "12 ... ¿?"), (4, "")], "k int, text string")
    found = {r["k"]: r["p"] for r in asked.select("k", language.identify(asked["text"], profiles).alias("p")).collect()}
    assert [found[k]["lang"] for k in range(5)] == ["north", "south", "und", "und", "und"]
    assert all(0 <= p["score"] <= 1 for p in found.values())
    nothing = language.learn_profiles(table.limit(0))
    assert asked.select(language.identify(asked["text"], nothing).alias("p")).first()["p"]["lang"] == "und"


def test_languages_that_differ_only_in_rare_letters(spark):
    rng = random.Random(6)
    shared = [chr(0x4E00 + k) for k in range(400)]  # far more frequent than the letters that differ
    own = {"one": [chr(0x6000 + k) for k in range(8)], "two": [chr(0x7000 + k) for k in range(8)]}

    def text(lang):
        return " ".join("".join(rng.choices(shared, k=60)) + "".join(rng.choices(own[lang], k=3)) for _ in range(40))

    table = spark.createDataFrame([(lang, text(lang)) for lang in own for _ in range(10)], "lang string, text string")
    profiles = language.learn_profiles(table, length=3000)
    asked = spark.createDataFrame([(lang, text(lang)) for lang in own for _ in range(5)], "lang string, text string")
    found = asked.select("lang", language.identify(asked["text"], profiles)["lang"].alias("told")).collect()
    assert all(r["told"] == r["lang"] for r in found)


def test_toxic_clauses():
    score = toxicity.Grammar({s: 1.9 for s in toxicity.INSULT_STEMS}).score
    assert score("You are an idiot.") > 0.9 and score("Nice weather. 100 %") == 0
    assert score("You are not an idiot.") < 0.3 and score('She said "you idiot".') < 0.3
    assert score("I will kill you") > 0.3 and score("kill the process") < 0.1
    assert score("She said no. You are scum!") > 0.9  # reported speech ends with its clause


def test_toxic_clauses_are_read_as_meant():
    score = toxicity.Grammar({s: 1.9 for s in toxicity.INSULT_STEMS}).score
    # A comma ends what a negation reaches.
    assert score("No, you idiot!") > 0.9 and score("I never liked you, moron") > 0.9
    # A threat needs an intent and somebody it is for.
    assert score("You can shoot her an email") == score("She beat them at chess") == 0
    assert score("Ich werde dich töten") > 0.3 and score("We're going to hurt all of them") > 0.3
    # A quotation lasts until it is closed or its line ends.
    assert score('She said "go home. You are an idiot."') < 0.3
    assert score('"Go home." You are an idiot.') > 0.9 and score('A 5" pipe "is.\nYou are an idiot.') > 0.9
    assert score("") == score("?!") == score('"') == 0


def test_toxic_stems_are_learned(spark):
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choices("bcdfglmnprst", k=4)) for _ in range(20))
    rows = [(f"{plain()} zork{'aeiou'[k % 5]} {plain()}", 1) for k in range(30)] + [(plain(), 0) for _ in range(60)]
    table = spark.createDataFrame([*rows, (None, 1), ("text", None)], "text string, toxic int")
    stems = toxicity.learn_stems(table)
    asked = spark.createDataFrame([(0, "a zorky thing"), (1, "a thing"), (2, None), (3, "")], "k int, text string")
    found = dict(asked.select("k", toxicity.toxicity(asked["text"], stems)).collect())
    assert found[0] > 0.3 and found[1] == found[2] == found[3] == 0
    assert set(toxicity.learn_stems(table.limit(0))) == set(toxicity.INSULT_STEMS)
    # A sample of the texts is the same however they are partitioned.
    assert toxicity.learn_stems(table.repartition(5), 20) == toxicity.learn_stems(table.coalesce(1), 20)


def test_short_stems_are_learned_in_east_asian_scripts(spark):
    # Words made up for the test.
    rows = [(f"{chr(0xAC00 + k)} 뷁뷁{chr(0xAD00 + k)} {chr(0xAE00 + k)}", 1) for k in range(20)]
    rows += [(f"{chr(0xAC00 + k)} {chr(0xAE00 + k)}", 0) for k in range(20)]
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(s in stems for s in ("뷁", "뷁뷁"))


def test_line_marginals_equal_enumeration():
    good, stay = np.array([0.3, -1.0, 2.0, 0.5]), 0.7
    chances, same = quality.marginals(good, stay, np.array([0, 3, 3, 4]))
    weight = lambda y: math.exp(sum(g for g, k in zip(good, y) if k) + stay * sum(a == b for a, b in zip(y, y[1:])))
    labels = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    total = sum(map(weight, labels))
    for k in range(3):
        assert chances[k] == pytest.approx(sum(weight(y) for y in labels if y[k]) / total)
    assert same[1] == pytest.approx(sum(weight(y) for y in labels if y[0] == y[1]) / total)
    assert chances[3] == pytest.approx(1 / (1 + math.exp(-0.5))) and same[0] == same[3] == 0


def test_line_marginals_of_very_many_and_very_sure_lines():
    n = 200_000
    good = np.where(np.arange(n) % 1000 < 500, 900.0, -900.0)
    chances, same = quality.marginals(good, 2.0, np.array([0, 0, n, n]))
    assert ((chances > 0.5) == (good > 0)).all() and np.isfinite(same).all()
    chances, same = quality.marginals(np.zeros(n), 1.5, np.array([0, n]))
    assert chances == pytest.approx(np.full(n, 0.5))
    assert same[1:] == pytest.approx(np.full(n - 1, 1 / (1 + math.exp(-1.5))))
    assert [len(v) for v in quality.marginals(np.zeros(0), 1.0, np.array([0, 0]))] == [0, 0]


def test_quality_is_learned_from_a_bounded_number_of_lines(spark):
    # Good and bad lines made up for the test.
    rows = [("A plain sentence of words.\n" * (1 + k % 3) + str(k), 1) for k in range(40)]
    rows += [("$$$ ### BUY @@@ %%%\n" * (1 + k % 3) + str(k), 0) for k in range(40)]
    table = spark.createDataFrame([*rows, (None, 1), ("text", None)], "text string, quality int")
    asked = spark.createDataFrame([(0, "One more sentence of words."), (1, "### $$$ @@@ NOW"), (2, None), (3, " ")], "k int, text string")
    for most in (1_000_000, 1000):
        field = quality.learn(table, lines=most)
        found = dict(asked.select("k", quality.quality(asked["text"], field)).collect())
        assert found[0] > 0.7 > 0.3 > found[1] and found[2] == found[3] == 0


def test_quality_separates_junk(spark):
    rng = random.Random(7)
    line = lambda: " ".join(rng.choices(["alder", "birch", "cedar", "elm", "fir", "oak"], k=9)) + "."
    rows = [("\n".join(line() for _ in range(4)), 1) for _ in range(40)]
    rows += [("\n".join(" ".join(w + "###" for w in line().upper().split()) for _ in range(4)), 0) for _ in range(40)]
    table = spark.createDataFrame([*rows, (None, 1)], "text string, quality int")
    field = quality.learn(table)
    asked = spark.createDataFrame([(0, line()), (1, "OAK### ELM###\nFIR### ELM###"), (2, None), (3, " \n ")], "k int, text string")
    found = dict(asked.select("k", quality.quality(asked["text"], field)).collect())
    assert found[0] > 0.7 > found[1] and found[2] == found[3] == 0


def test_quality_is_learned_from_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda lines, labels: dict(zip(labels.tolist(), np.diff(lines.bounds).tolist())))
    rows = [("\n".join(["a fine line."] * 300), 0), ("one\ntwo", 1)]
    assert quality.learn(spark.createDataFrame(rows, "text string, quality int")) == {0: 300, 1: 2}


def test_texts_without_content_have_only_their_end_token(spark, scratch):
    table = spark.createDataFrame([(1, None), (2, ""), (3, "")], "doc_id long, text string").coalesce(1)
    tokenizer_json = encoding.read_tokenizer(tokenizer_path())
    assert {r["n_tokens"] for r in token_counts.count_tokens(table, tokenizer_json).collect()} == {0}
    assert [r["length"] for r in packing.pack_documents(table, tokenizer_json).collect()] == [1, 1, 1]
    token_files.write_token_files(table, tokenizer_json, f"{scratch}/files")
    assert [r["n_tokens"] for r in token_files.read_token_files(spark, f"{scratch}/files").collect()] == [1, 1, 1]
