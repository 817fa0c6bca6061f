"""Vector groups against brute force, and the pipeline's stages on odd documents."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from kerbside.llm import vector_duplicates


@pytest.mark.parametrize("block", [4096, 16])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [c + draw.normal(size=8) * 0.25 for c in centres for _ in range(12)] + [centres[0]] * 5
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [1.0, None]), (1005, [float("inf"), 1.0])]
    found = {r.vec_id: r for r in vector_duplicates.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked, group = unit @ unit.T >= 0.9, np.arange(len(rows))
    for _ in rows:
        group = np.array([group[near].min() for near in linked])
    assert [found[k].n_links for k, _ in rows] == (linked.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k, _ in rows] == group.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_blocks_are_compared_where_they_are_stored(spark, monkeypatch):
    """Vectors that could reach every cell aren't shuffled to each of them."""
    plans, keep = {}, vector_duplicates.materialize

    def kept(df):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df)

    monkeypatch.setattr(vector_duplicates, "materialize", kept)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)
    rows = [(k, v.tolist()) for k, v in enumerate(np.random.default_rng(4).normal(size=(100, 32)))]
    assert vector_duplicates.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 100
    assert "Exchange" not in plans["a", "b", "links"]


def test_no_vectors(spark):
    assert vector_duplicates.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_pipeline_on_odd_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES:
        columns, before = docs.columns, docs.count()
        docs = stage(spark, docs, folder).cache()
        if name != "packing":
            assert docs.columns == columns and 0.8 * before < docs.count() < before
    assert docs.select("doc_id").distinct().count() > 0


def test_pipeline_stages_take_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_one_document_stays_of_rows_that_share_id_and_text(spark):
    rows = [(1, "the same few words", "web"), (1, "the same few words", "books"), (None, "words without an id", "web"), (None, "words without an id", "books"),
            (2, "the same few words", "news"), (3, None, "web"), (3, None, "books"), (3, None, "books"), (4, " ", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in found.collect())) == [
        (0, "words without an id"), (1, "the same few words"), (3, ""), (3, ""), (4, " ")]


def test_texts_are_shuffled_once_to_drop_near_duplicates(spark):
    """Rows that go are told apart where repeated rows meet, not in a join of their own."""
    docs = spark.createDataFrame([(1, "the same few words"), (2, "the same few words"), (2, "others"), (2, "others")], "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, "the same few words"), (2, "others")]
