"""Corpus jobs over the tables of a folder.

Each job is a function ``job(spark, root) -> DataFrame`` that applies one
operator of this package to the whole of its table below ``root``, with
production parameters, and returns the full result in digest columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelytics.llm import (alignment, collocations, decontamination, encoding, language, language_model, licenses,
                            near_duplicates, nearest, packing, quality, token_counts, token_files, toxicity)
from panelytics.llm.samples import hashed_share
from panelytics.session import shared_dir
from panelytics.sources.tables import small_side, table_path

SEQUENCE_TOKENS = 1024


def byte_bpe() -> str:
    """The byte-level BPE tokenizer of the folder that TOKENIZER_DIR names."""
    return encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def piece_bpe() -> bytes:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(folds: int, part: int) -> Column:
    """Whether a document belongs to one of several equal parts, told by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == part


def sample_labels(labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """Labels of about ``rows`` documents, few enough to be sent to the documents instead of moving their texts."""
    return small_side(labels.filter(hashed_share("doc_id", min(1.0, rows / max(1, labels.count())))))


def labelled_documents(spark: SparkSession, root: str, held_out: Column) -> DataFrame:
    """A sample of documents with their labels, without those held out for evaluation."""
    labels = sample_labels(read(spark, root, "labels").select("doc_id", "quality", "toxic").filter(~held_out))
    return read(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    held_out = fold(4, 2)
    stems = toxicity.learn_stems(labelled_documents(spark, root, held_out))
    return (read(spark, root, "documents")
            .select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), stems).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    docs, held_out = read(spark, root, "documents"), fold(5, 0)
    profiles = language.learn_profiles(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    held_out = fold(4, 2)
    field = quality.learn(labelled_documents(spark, root, held_out))
    return (read(spark, root, "documents")
            .select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), field).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicates.find_duplicates(read(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return (nearest.nearest_neighbours(vectors, vectors.filter(F.col("id") % 50 == 0), 5)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def document_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the corpus's own n-gram counts predict every document."""
    return language_model.score_documents(read(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts.count_tokens(read(spark, root, "documents"), byte_bpe())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back, and digest each document's ids."""
    path = f"{shared_dir(spark)}/llm/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, root, "documents"), byte_bpe(), path)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), byte_bpe(), capacity=SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names, by phrase and by notices of similar wording."""
    found = licenses.scan_licenses(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.concat_ws(",", "phrase_labels").alias("base_labels"),
                        F.concat_ws(",", "labels").alias("labels"), "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return collocations.mine_collocations(read(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens by the byte-level tokenizer matched with those by the SentencePiece model."""
    return alignment.align_tokens(read(spark, root, "documents"), byte_bpe(), piece_bpe())
