"""The corpus pipeline: what every stage keeps and changes. All personal data is made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from sendwatch.llm import quality

WORDS = "the quick brown fox jumps over one lazy dog while seven others watch from a hill near town and say nothing"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_odd_rows(spark, odd_documents, no_documents, name, stage):
    kept = stage(spark, odd_documents, "")
    assert kept.columns == odd_documents.columns and kept.dtypes == odd_documents.dtypes
    assert kept.count() <= odd_documents.count()
    assert stage(spark, no_documents, "").count() == 0


def test_near_duplicates_leave_one_of_each_group(spark):
    rows = [(i, WORDS) for i in (5, 3, 9)] + [(4, WORDS.replace("fox", "cat").replace("hill", "wall") + " today" * 3), (4, "again"), (None, WORDS)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs.union(docs.where("doc_id = 4")), "").collect()
    # Two different texts under one id are no near duplicates of each other: both stay, once each.
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("3", WORDS), ("4", rows[3][1]), ("4", "again"), ("None", WORDS)])


def test_personal_data_is_gone(spark):
    rows = [(1, f"{WORDS} jo@mail.example {WORDS}", 9), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    first, second = corpus_pipeline.remove_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert first.text == f"{WORDS} [email] {WORDS}" and first.n_chars == len(first.text)
    assert second.text is None and second.n_chars is None


def test_run(spark, tiny):
    pieces = corpus_pipeline.run(spark, tiny)
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    kept = quality.document_quality(spark, tiny).where("kept").count()
    assert 0.5 * kept < pieces.select("doc_id").distinct().count() <= kept < documents.count()
