"""Toxicity scores from a weighted finite-state grammar over clauses.

Words fall into a few classes: insults (with a learned weight), intents, threats,
targets (whom a clause speaks about), negations and words of reported speech.  Five
small transducers read the class sequence of a clause: the insult and the threat
transducer emit weighted events, the other three scale them by what they have
read, such as a negation shortly before.  They are composed into one machine; a
clause's weight is the sum of its scaled events, and the clause weights of a
document add up to its evidence, of which one unit is the turning point.  A
quotation that a clause leaves open still holds in the next one.

Which words insult is learned from labelled documents, starting from a short
list, so invented or inflected insults are found by their stems.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.llm.samples import sample_texts

OTHER, INSULT, INTENT, THREAT, TARGET, NEGATION, REPORT, COMMA, QUOTE = range(9)

# Stems of insults that hold before anything is learned: English, German, French, Spanish.
INSULT_STEMS = (
    "idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "clown",
    "bastard", "bitch", "asshole", "dumb", "arschloch", "dreckig", "dummkopf", "schlampe", "connard",
    "salaud", "ordure", "crétin", "imbécil", "estúpid", "cabrón", "basura",
)
INTENTS = ("will", "i'll", "we'll", "shall", "going", "gonna", "want", "wanna", "werde", "werden", "vais", "allons", "voy", "vamos")
THREATS = ("kill", "hurt", "destroy", "stab", "shoot", "beat", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "he", "she", "they", "them", "him", "her", "du", "dich", "euch", "ihr", "tu", "te", "toi", "vous", "tú", "usted", "ellos")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "don't", "won't", "nicht", "kein", "nie", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "calling", "quoted", "reported", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

QUOTES = "\"“”„«»"
WORD = re.compile(rf"[^\W\d_]+(?:'[^\W\d_]+)?|[,{QUOTES}]")
LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
QUOTE_OR_LINE = re.compile(rf"[\n{QUOTES}]")
CLAUSE_END = re.compile(r"[.!?;:\n]")
NEGATION_REACH = 4
THREAT_WEIGHT = 0.9
MOST_TIMES = 3


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine over word classes.

    ``moves`` holds (state, class) -> (next state, output); without an entry the
    machine goes to ``rest[state]`` (or stays) and puts out ``idle[state]`` (or 1).
    """

    states: int
    moves: dict[tuple[int, int], tuple[int, float]]
    rest: dict[int, int] = field(default_factory=dict)
    idle: dict[int, float] = field(default_factory=dict)

    def step(self, state: int, kind: int) -> tuple[int, float]:
        return self.moves.get((state, kind)) or (self.rest.get(state, state), self.idle.get(state, 1.0))


# Every insult is an event.  A threat is one if an intent came before it in the clause and the one
# it threatens stands next to it: just before ("werde dich töten"), or at most two words behind.
INSULTS = Transducer(1, {(0, INSULT): (0, 1.0)}, idle={0: 0.0})
THREATENING = Transducer(
    6, {(0, INTENT): (1, 0.0), (1, THREAT): (3, 0.0), (1, TARGET): (2, 0.0), (2, THREAT): (1, 1.0), (2, TARGET): (2, 0.0),
        **{(s, TARGET): (1, 1.0) for s in (3, 4, 5)}},
    rest={2: 1, 3: 4, 4: 5, 5: 1}, idle=dict.fromkeys(range(6), 0.0))
TARGETED = Transducer(2, {(0, TARGET): (1, 1.3)}, idle={1: 1.3})
NEGATED = Transducer(
    NEGATION_REACH + 1, {(s, NEGATION): (NEGATION_REACH, 1.0) for s in range(NEGATION_REACH + 1)}
    | {(s, COMMA): (0, 1.0) for s in range(NEGATION_REACH + 1)},
    rest={s: s - 1 for s in range(1, NEGATION_REACH + 1)}, idle={s: 0.08 for s in range(1, NEGATION_REACH + 1)})
REPORTED = Transducer(
    3, {(0, REPORT): (1, 1.0), (1, QUOTE): (2, 1.0), (0, QUOTE): (2, 1.0), (2, QUOTE): (0, 1.0)},
    idle={1: 0.3, 2: 0.15})


def compose(events: tuple[Transducer, ...], scales: tuple[Transducer, ...]) -> dict:
    """One machine from event transducers, whose outputs add, and scaling ones, whose outputs multiply.

    Returns (state, class) -> (next state, output) over the states reachable from
    the start, ``(0, 0, ...)``.
    """
    machines = events + scales
    moves, ahead, seen = {}, [(0,) * len(machines)], {(0,) * len(machines)}
    while ahead:
        state = ahead.pop()
        for kind in range(QUOTE + 1):
            steps = [m.step(s, kind) for m, s in zip(machines, state)]
            reached = tuple(s for s, _ in steps)
            output = sum(w for _, w in steps[:len(events)]) * math.prod(w for _, w in steps[len(events):])
            moves[state, kind] = reached, output
            if reached not in seen:
                seen.add(reached)
                ahead.append(reached)
    return moves


GRAMMAR = compose((INSULTS, THREATENING), (TARGETED, NEGATED, REPORTED))
START = (0,) * 5
START_QUOTED = GRAMMAR[START, QUOTE][0]


class Grammar:
    """Scores whole texts; ``stems`` gives each insult stem the evidence of one occurrence."""

    def __init__(self, stems: dict[str, float]):
        self.weights = stems
        self.longest = max(map(len, stems), default=0)
        self.kinds = {w: kind for kind, words in (
            (INTENT, INTENTS), (THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS),
            (COMMA, ","), (QUOTE, QUOTES)) for w in words}
        by_letter: dict[str, list[str]] = {}
        for s in sorted({*self.weights, *THREATS}):
            by_letter.setdefault(s[0], []).append(re.escape(s[1:]))
        branches = "|".join(f"{re.escape(c)}(?:{'|'.join(tails)})" for c, tails in by_letter.items())
        self.trigger = re.compile(rf"(?<![^\W\d_])(?:{branches})")

    def read(self, word: str) -> tuple[int, float]:
        """Class and weight of a word; the longest known stem decides."""
        if word not in self.kinds:
            for n in range(min(len(word), self.longest), 0, -1):
                if word[:n] in self.weights:
                    return INSULT, self.weights[word[:n]]
        return self.kinds.get(word, OTHER), THREAT_WEIGHT

    def clause(self, text: str, quoted: bool = False) -> float:
        """Weight of one clause: its events, scaled by their context; ``quoted`` if it begins inside a quotation."""
        state, total = START_QUOTED if quoted else START, 0.0
        for word in WORD.findall(text):
            kind, weight = self.read(word)
            state, output = GRAMMAR[state, kind]
            total += output * weight
        return total

    def score(self, text: str) -> float:
        """Toxicity of a text from 0 to 1; only clauses with an insult or a threat are read."""
        text, total, end, known, quoted = text.lower(), 0.0, -1, 0, False
        for found in self.trigger.finditer(text):
            if found.start() < end:
                continue
            begin = max(text.rfind(mark, max(end, 0), found.start()) for mark in ".!?;:\n") + 1
            stop = CLAUSE_END.search(text, found.start())
            end = stop.start() if stop else len(text)
            quoted, known = _quoted(text, known, begin, quoted), begin
            total += self.clause(text[begin:end], quoted)
        return 1 / (1 + math.exp(-5 * (min(total, 20) - 1))) if total else 0.0


def _quoted(text: str, begin: int, end: int, quoted: bool) -> bool:
    """Whether ``end`` lies inside a quotation, if ``quoted`` tells it of ``begin``; none outlasts its line."""
    for mark in QUOTE_OR_LINE.finditer(text, begin, end):
        closes = quoted or text[max(mark.start() - 1, 0)].isalnum()
        quoted = mark[0] != "\n" and not closes
    return quoted


def _stem_counts(text: str) -> Counter[str]:
    """How many words of a lower-cased text begin with each stem of 3 to 12 letters.

    East Asian characters stand for more than a letter, so there a stem may be a single one.
    """
    counts: Counter[str] = Counter()
    for word, n in Counter(LETTERS.findall(text)).items():
        for length in range(3 if word[0] < "\u2e80" else 1, min(len(word), 12) + 1):
            counts[word[:length]] += n
    return counts


def _occurring(text: str) -> list[tuple[str, int]]:
    """(stem, times) for every stem of a text, for each number of times up to that it occurs."""
    return [(s, k) for s, n in _stem_counts(text.lower()).items() for k in range(1, min(n, MOST_TIMES) + 1)]


def _stem_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, times, toxic, clean): in how many texts of each kind a stem occurs that often or more."""
    for batch in batches:
        having: tuple[Counter, Counter] = Counter(), Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            having[toxic].update(_occurring(text))
        stems = list({**having[0], **having[1]})
        yield pa.RecordBatch.from_pydict({
            "stem": pa.array([s for s, _ in stems], pa.string()), "times": pa.array([k for _, k in stems], pa.int64()),
            "toxic": pa.array([having[1][s] for s in stems], pa.int64()),
            "clean": pa.array([having[0][s] for s in stems], pa.int64())})


def _unexplained(batches: Iterator[pa.RecordBatch], stems: dict[str, float],
                 numbers: dict[tuple[str, int], int]) -> Iterator[pa.RecordBatch]:
    """Which of the numbered candidates occur in each text that ``stems`` don't show to be toxic."""
    grammar = Grammar(stems)
    for batch in batches:
        texts = [t for t in batch.column(0).to_pylist() if grammar.score(t) < 0.5]
        yield pa.RecordBatch.from_pydict({"candidates": pa.array(
            [[numbers[c] for c in _occurring(t) if c in numbers] for t in texts], pa.list_(pa.int32()))})


def learn_stems(labelled: DataFrame, documents: int = 3000, least: int = 3) -> dict[str, float]:
    """Insult stems, and the evidence of one occurrence of each, from (text, toxic) rows.

    At most about ``documents`` different texts of each label are sampled, by a hash of the text.  A candidate is a
    stem that occurs once, twice or thrice in toxic texts and rarely so in clean
    ones.  The fewest candidates are chosen that explain all toxic texts: again and
    again the one found in most texts not yet explained, less three for each clean
    text with it.  Words that merely repeat in copies of a toxic text are thus left
    out.  The given stems stay unless the labels speak against them.  Rows with a
    null text or another label are left out; without rows only the given stems hold.
    """
    sample, shares = sample_texts(labelled, "toxic", documents)
    each_clean = shares.get(1, 1.0) / shares.get(0, 1.0)
    counted = (sample.mapInArrow(_stem_documents, "stem string, times long, toxic long, clean long")
               .groupBy("stem", "times").agg(F.sum("toxic").alias("toxic"),
                                             (F.sum("clean") * each_clean).alias("clean")))
    given = F.col("stem").isin(*INSULT_STEMS) & (F.col("times") == 1)
    telling = (F.col("toxic") >= least) & (F.col("toxic") > 4 * F.col("clean"))
    found = {(r["stem"], r["times"]): (r["toxic"], r["clean"]) for r in counted.filter(given | telling).collect()}

    def evidence(stem: str, times: int, prior: float) -> float:
        toxic, clean = found.get((stem, times), (0, 0))
        return 2 / (2 * times - 1) * (toxic + 2 * prior) / (toxic + clean + 2)

    stems = {s: e for s in INSULT_STEMS if (e := evidence(s, 1, 0.95)) > 1}
    candidates = sorted(found)
    numbers, known = {c: k for k, c in enumerate(candidates)}, dict(stems)
    missed = (sample.filter("toxic = 1").select("text")
              .mapInArrow(lambda b: _unexplained(b, known, numbers), "candidates array<int>").collect())
    having: dict[tuple[str, int], set[int]] = {}
    for k, row in enumerate(missed):
        for number in row["candidates"]:
            having.setdefault(candidates[number], set()).add(k)
    while having:
        gain, _, _, best = max((len(texts) - 3 * found[c][1], found[c][0], -len(c[0]), c) for c, texts in having.items())
        if gain < least:
            break
        explained = having[best]
        stems[best[0]] = max(stems.get(best[0], 0), evidence(*best, 0.9))
        having = {c: left for c, texts in having.items() if (left := texts - explained)}
    return stems


def toxicity(text: Column, stems: dict[str, float]) -> Column:
    """Toxicity of each whole text, from 0 to 1; null, empty and unsuspicious texts score 0."""
    def score(texts: pa.Array) -> pa.Array:
        grammar = Grammar(stems)
        return pa.array([grammar.score(t) if t else 0.0 for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(text)
