"""Near-duplicate documents by MinHash bands, Bayesian pruning and exact checks.

1. Documents with equal shingle sets form a class; only its smallest document goes on.
2. Documents that agree in any band of their MinHash signature are candidates.
3. Candidate pairs compare further signature values batch by batch.  After each
   batch the posterior of their similarity (uniform prior) tells how likely it
   still reaches the threshold; below ``MISS`` the pair is dropped.
4. Survivors are compared on their full shingle sets, and connected components
   of the confirmed links are the groups of near-duplicates.

A large bucket would give a quadratic number of pairs, so steps 3 and 4 run in turns.
First every document meets only the hub of each of its buckets, the member that
shares most bands with others.  Then documents outside their bucket's main group
meet the most similar member of another group, which connects nearly all copies of
a text.  At last all pairs that are still in different groups meet, so no possible
link goes unchecked.  Pairs around the same document meet in the same tasks, to which each
text is sent once and not once for each pair; popular documents get several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from math import comb
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.llm.components import connected_components
from panelytics.llm.scan import NOT_SPACE, find_words, mix, text_slices, windows
from panelytics.llm.storage import stored

BANDS, BAND_ROWS = 40, 5      # misses a pair at similarity 0.75 with a chance of 2 in 100,000
CHECKS, BATCH = 128, 32
MISS = 1e-5
HELD, ASKING = 500, 2000      # documents that a task holds, and that it compares with them
HELD_SIGNATURES, ASKING_SIGNATURES = 1000, 20_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * BAND_ROWS + CHECKS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS + CHECKS, np.uint32)


def shingles(texts: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct keys of the ``n``-word shingles of each text; a shorter text is one shingle."""
    for part in text_slices(texts):
        words = find_words(part, NOT_SPACE)
        keys, first = windows(words, n)
        bounds = np.searchsorted(first, words.bounds).tolist()
        at = words.bounds.tolist()
        for k in range(part.count):
            if at[k + 1] - at[k] >= n:
                yield np.unique(keys[bounds[k]:bounds[k + 1]])
            elif at[k + 1] > at[k]:
                own = words.keys[at[k]:at[k + 1]]
                yield mix(np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64)), keepdims=True))
            else:
                yield np.zeros(0, np.uint64)


def least_matches(threshold: float) -> dict[int, int]:
    """Fewest agreeing values, after each batch, with which a pair may still reach the threshold.

    With m of n agreeing and a uniform prior, the similarity exceeds t with the
    chance that at most m of n + 1 trials succeed at t.
    """
    least = {}
    for n in range(BATCH, CHECKS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        least[n] = m
    return least


def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and fingerprint of its shingle set, band keys, and values for checks."""
    for batch in batches:
        sizes, prints, bands, checks = [], [], [], []
        held: list[np.ndarray] = []

        def flush() -> None:
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in held])])[:-1]
            low = np.concatenate(held).astype(np.uint32)
            least = np.stack([np.minimum.reduceat(low * f + s, bounds) for f, s in zip(_FACTORS, _SHIFTS)], axis=1)
            keys = np.zeros((len(held), BANDS), np.uint64)
            rows = least[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys + rows[:, :, k])
            bands.extend(mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            # The lowest bytes: in a long text all minima are small, so their highest bytes are 0.
            checks.extend(row.tobytes() for row in least[:, BANDS * BAND_ROWS:].astype(np.uint8))
            held.clear()

        for found in shingles(batch.column(1), n):
            sizes.append(len(found))
            prints.append(int((mix(found).sum() ^ np.uint64(len(found))).view(np.int64)) if len(found) else 0)
            held.append(found if len(found) else np.zeros(1, np.uint64))
            if sum(map(len, held)) > 100_000 or len(held) > 1000:
                flush()
        if held:
            flush()
        second = [int.from_bytes(c[:8], "little", signed=True) for c in checks]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "print": pa.array(prints, pa.int64()),
            "second": pa.array(second, pa.int64()),
            "bands": pa.array(bands, pa.list_(pa.int64())), "checks": pa.array(checks, pa.binary())})


def _agree(checks: np.ndarray, a: np.ndarray, b: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Which pairs (a[i], b[i]) remain after all batches."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, bar in least.items():
        at = slice(n - BATCH, n)
        matches = matches + (checks[a[left], at] == checks[b[left], at]).sum(axis=1)
        left, matches = left[matches >= bar], matches[matches >= bar]
    return left


PAIR = "a long, b long, zone long"
PLACE = ["zone", "block", "part"]


def _pairs(rows: Iterable[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], ["a", "b", "zone"])


def _met(batches: Iterator[pa.RecordBatch], read: Callable[[pa.Array], Iterable]) -> Iterator[tuple[int, int, int, Any, Any]]:
    """(a, b, zone, value of a, value of b) for each pair of the rows that :func:`_meet` sends."""
    place, held = None, {}
    for batch in batches:
        places = zip(*(batch.column(k).to_pylist() for k in range(3)))
        for at, node, partners, value in zip(places, batch.column(3).to_pylist(), batch.column(4).to_pylist(),
                                             read(batch.column(5))):
            if at != place:
                place, held = at, {}
            if partners is None:
                held.setdefault(node, []).append(value)
            else:
                yield from ((a, node, at[0], one, value) for a in partners for one in held[a])


def _plausible(batches: Iterator[pa.RecordBatch], least: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures leave a chance that they are linked."""
    for some in batched(_met(batches, pa.Array.to_pylist), 10_000):
        checks = np.frombuffer(b"".join(c for pair in some for c in pair[3:]), np.uint8).reshape(-1, CHECKS)
        first = np.arange(0, len(checks), 2)
        yield from _pairs(some[k][:3] for k in _agree(checks, first, first + 1, least).tolist())


def _alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least ``percent`` percent of what they have together."""
    if not len(one) or not len(other):
        return False
    both = int((one[np.minimum(np.searchsorted(one, other), len(one) - 1)] == other).sum())
    return 100 * both >= percent * (len(one) + len(other) - both)


def _linked(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are alike enough."""
    return _pairs(pair[:3] for pair in _met(batches, lambda texts: shingles(texts, n)) if _alike(*pair[3:], percent))


def _meet(pairs: DataFrame, values: DataFrame, compare: Callable[[Iterator], Iterator]) -> DataFrame:
    """Those (a, b, zone) pairs that ``compare`` keeps; ``values`` holds what to compare by ``node``.

    The pairs of a zone meet in as many places as its size needs.  A place first
    receives the documents ``a``, which it holds, then each ``b`` with its partners.
    """
    sizes = pairs.groupBy("zone").agg(F.approx_count_distinct("a").alias("held"), F.count("*").alias("asking"))
    dealt = pairs.join(sizes, "zone").select(
        "zone", "a", "b", F.pmod(F.xxhash64("a"), F.ceil(F.col("held") / HELD)).alias("block"),
        F.pmod(F.xxhash64("b"), F.ceil(F.col("asking") / ASKING)).alias("part"))
    held = dealt.select(*PLACE, F.col("a").alias("node")).distinct().withColumn("partners", F.lit(None).cast("array<long>"))
    asking = dealt.groupBy(*PLACE, F.col("b").alias("node")).agg(F.collect_set("a").alias("partners"))
    rows = held.unionByName(asking).join(values.toDF("node", "value"), "node").select(*PLACE, "node", "partners", "value")
    return (rows.repartition(*PLACE).sortWithinPartitions(*PLACE, F.col("partners").isNotNull())
            .mapInArrow(compare, PAIR).distinct())


def _across(batches: Iterator[pa.RecordBatch], least: dict[int, int], n: int, percent: int,
            confirm: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that share a bucket but no group, from rows of :func:`_apart`.

    With ``confirm`` all links; each pair is compared only in the first band it shares.
    Otherwise the most similar partner of each held document.
    """
    place, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        places = np.column_stack([batch.column(k).to_numpy() for k in range(4)])
        cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
        nodes, groups = (batch.column(k).to_numpy() for k in (4, 5))
        minor = batch.column(6).to_numpy(zero_copy_only=False)
        checks = np.frombuffer(b"".join(batch.column(7).to_pylist()), np.uint8).reshape(-1, CHECKS)
        bands = batch.column(8).flatten().to_numpy().reshape(-1, BANDS)
        sets = list(shingles(batch.column(9), n)) if confirm else [None] * batch.num_rows
        for at, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            *here, asks = places[at].tolist()
            if here != place:
                place, held = here, []
            if not asks:
                held.extend((nodes[k], groups[k], checks[k], bands[k], sets[k]) for k in range(at, end))
                continue
            for node, group, own, own_bands, own_set in held:
                apart = groups[at:end] != group
                if confirm:
                    apart &= ~minor[at:end] | (nodes[at:end] > node)
                others = at + np.flatnonzero(apart)
                if not len(others):
                    continue
                both = np.concatenate([own[None], checks[others]])
                near = others[_agree(both, np.zeros(len(others), np.int64), np.arange(1, len(both)), least)]
                if confirm:
                    first = (bands[near] == own_bands).argmax(axis=1)
                    near = [k for k in near[own_bands[first] == here[0]].tolist() if _alike(own_set, sets[k], percent)]
                elif len(near):
                    near = near[[(checks[near] == own).sum(axis=1).argmax()]]
                yield from _pairs((node, nodes[k], groups[k]) for k in near)


def _apart(buckets: DataFrame, groups: DataFrame, described: DataFrame,
           compare: Callable[[Iterator], Iterator]) -> DataFrame:
    """What ``compare`` finds among pairs of documents in the same bucket but in different groups.

    A bucket's documents outside its largest group are held in blocks, and all its
    documents pass by each block.  ``described`` holds node, checks, bands and text.
    """
    rows = (buckets.filter("members > 2").join(groups, "node", "left")
            .select("bucket", "node", F.coalesce("component", "node").alias("group")))
    counted = rows.groupBy("bucket", "group").count()
    mixed = (counted.groupBy("bucket").agg(F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("members"),
                                           F.count("*").alias("groups")).filter("groups > 1"))
    rows = (rows.join(mixed, "bucket").join(described, "node")
            .withColumn("minor", F.col("group") != F.col("main.group"))
            .withColumn("blocks", F.ceil((F.col("members") - F.col("main.count")) / HELD_SIGNATURES))
            .withColumn("parts", F.ceil(F.col("members") / ASKING_SIGNATURES)))
    number = F.xxhash64("node")

    def sent(asks: int, block: Column, part: Column) -> DataFrame:
        to = rows if asks else rows.filter("minor")
        return (to.withColumn("block", block).withColumn("part", part)
                .select("bucket", "block", "part", F.lit(asks).cast("long").alias("asks"), "node", "group", "minor", "checks", "bands", "text"))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    place = ["bucket", "block", "part"]
    return (sent(0, F.pmod(number, F.col("blocks")), each("parts"))
            .unionByName(sent(1, each("blocks"), F.pmod(number, F.col("parts"))))
            .repartition(*place).sortWithinPartitions(*place, "asks")
            .mapInArrow(compare, PAIR).distinct())


def find_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicates: (doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if the distinct ``n``-word shingles they share make up
    at least ``percent`` percent of those they have together; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  Null and wordless texts are linked with
    nothing.  A row with a null ``doc_id`` stays alone with a null component.  Rows
    that share a ``doc_id`` are told apart by their texts.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    least = least_matches(percent / 100)
    described = stored(docs.mapInArrow(
        lambda b: _describe(b, n), "doc_id long, n_shingles long, print long, second long, "
        "bands array<long>, checks binary"), "signatures")
    filled = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("n_shingles", "print", "second").agg(F.min("doc_id").alias("node")), "classes")
    # One row for each class: the signature of its smallest document.
    members = filled.join(classes, (filled["doc_id"] == classes["node"]) & (filled["print"] == classes["print"])
                          & (filled["second"] == classes["second"]), "left_semi")
    members = members.select(F.col("doc_id").alias("node"), "bands", "checks")
    signatures = members.select("node", "checks")
    placed = members.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(placed.join(shared, "bucket").select("node", "bucket", "members"), "buckets")
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_meet(pairs, texts, lambda b: _linked(b, n, percent)), "links").select("a", "b")

    weights = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = (buckets.join(weights, "node").groupBy("bucket")
            .agg(F.max(F.struct("weight", "node"))["node"].alias("hub")))
    stars = (buckets.join(hubs, "bucket").filter("node != hub")
             .select(F.col("hub").alias("a"), F.col("node").alias("b"), F.col("hub").alias("zone")).distinct())
    stars = stored(_meet(stored(stars, "stars"), signatures, lambda b: _plausible(b, least)), "stars")
    groups = connected_components(confirmed(stars))

    def joined(links: DataFrame) -> DataFrame:
        return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                    .union(links.select("a", "b")))

    plain = members.withColumn("text", F.lit(None).cast("string"))
    groups = joined(confirmed(stored(_apart(buckets, groups, plain, lambda b: _across(b, least, n, percent, False)), "pairs")))
    whole = members.join(texts.toDF("node", "text"), "node")
    groups = joined(_apart(buckets, groups, whole, lambda b: _across(b, least, n, percent, True)))
    owned = described.join(classes, ["n_shingles", "print", "second"], "left").select("doc_id", "n_shingles", "node")
    return (owned.join(groups, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id")))
