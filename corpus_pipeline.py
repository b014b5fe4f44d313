"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, root) with the
documents its predecessor kept and the folder of the source tables; all but the
last return documents with the columns they came with.  :func:`run` applies them
to the ``documents`` table and stores what every stage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelytics.llm import decontamination, jobs, language, near_duplicates, packing, toxicity
from panelytics.llm.storage import stored
from panelytics.sources.tables import small_side

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic, by a grammar learned from the labelled ones among them."""
    labels = jobs.sample_labels(jobs.read(spark, root, "labels").select("doc_id", "toxic"))
    stems = toxicity.learn_stems(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.filter(toxicity.toxicity(F.col("text"), stems) < TOXIC_FROM)


def drop_undetermined(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language of the corpus; those without text or letters have none.

    If no document tells its language, all with letters stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(language.has_letters(F.col("text")))
    found = language.identify(F.col("text"), profiles)
    return docs.filter(found["lang"] != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` and its text one stays; rows with a null ``doc_id`` all stay.
    """
    groups = stored(near_duplicates.find_duplicates(docs).select("doc_id", "component_id"), "groups")
    others = small_side(groups.filter("doc_id != component_id").select("doc_id").distinct())
    repeated = small_side(groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    # Repeated ids are split off first, so that texts move at most once, for the removal of the others.
    single = docs.join(repeated, "doc_id", "left_anti").join(others, "doc_id", "left_anti")
    once = (docs.join(repeated, "doc_id", "left_semi").join(others, "doc_id", "left_anti")
            .dropDuplicates(["doc_id", "text"]))
    return single.unionByName(once).select(*["`" + c.replace("`", "``") + "`" for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of a benchmark item.

    Rows with a null ``doc_id`` cannot be told apart: all go if one of them has a passage.
    """
    found = decontamination.find_passages(docs, jobs.read(spark, root, "benchmark"))
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences."""
    return packing.pack_documents(docs, jobs.byte_bpe(), capacity=jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns the packed pieces."""
    docs = jobs.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
