"""Stages from raw documents to packed sequences, on texts made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelytics.sources import tables

ONE = " ".join(f"first{k}" for k in range(60))
TWO = " ".join(f"second{k}" for k in range(60))
ROWS = [(1, ONE, "a"), (2, ONE, "b"), (3, ONE + " end", "c"), (4, TWO, "d"), (4, TWO, "d"),
        (5, None, "e"), (6, "", "f"), (None, TWO, "g"), (None, TWO, "h")]


@pytest.mark.parametrize("limit", [100, 0])
def test_one_document_of_each_group_stays(spark, monkeypatch, limit):
    """The same documents stay whether the lists of ids are sent to all tasks or joined by shuffle."""
    monkeypatch.setattr(corpus_pipeline, "small_side", lambda df: tables.small_side(df, limit))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, component_id string").withColumn("meta.url", F.lit("x"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["component_id"] for r in kept.collect()) == ["a", "d", "e", "f", "g", "h"]


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "plain words", None), (2, "été", None), (3, "12 ... ?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_undetermined(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_benchmark_passages_go_and_the_rest_is_packed(spark, scratch):
    item = " ".join(f"question{k}" for k in range(12))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, ONE), (2, f"{TWO} {item} end"), (3, None), (4, ""), (5, TWO), (5, TWO)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5, 5]
    assert corpus_pipeline.pack(spark, kept, scratch).groupBy("sequence_id").count().count() == 1


def test_pipeline_packs_each_kept_document_whole(spark, small_root):
    known = {r["doc_id"] for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, small_root).collect()
    assert {p["doc_id"] for p in pieces} <= known and len({p["doc_id"] for p in pieces}) > len(known) / 2
    for place, start in (("sequence_id", "offset"), ("doc_id", "start")):
        ends = {}
        for p in sorted(pieces, key=lambda p: (p[place], p[start])):
            assert p[start] == ends.get(p[place], 0)
            ends[p[place]] = p[start] + p["length"]
        assert place == "doc_id" or max(ends.values()) <= 1024
