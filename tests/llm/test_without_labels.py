"""Classifiers on tables from which nothing can be learned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.llm.language_id import UNKNOWN, fit_language_model, language_job, predict_languages
from tablekit.llm.toxicity import fit_toxicity_model, score_toxicity, toxicity_job

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(params=["empty", "no labels"])
def tables(request, spark, scratch_dir):
    rows = [] if request.param == "empty" else [(i, f"some words {i}", None, "s", 12) for i in range(40)] + [(40, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir, len(rows)


def test_jobs_return_every_document(spark, tables):
    folder, rows = tables
    found = language_job(spark, folder).collect()
    assert [r["lang_pred"] for r in found] == [UNKNOWN] * rows
    found = toxicity_job(spark, folder).collect()
    assert [r["predicted"] for r in found] == [0] * rows


def test_pipeline_runs(spark, tables):
    folder, _ = tables
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "ids", "n_tokens"] and found.count() == 0


def test_models_without_rows(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert predict_languages(docs, fit_language_model(docs)).first()["lang_pred"] == UNKNOWN
    assert score_toxicity(docs, fit_toxicity_model(docs, spark.createDataFrame([], LABELS))).first()["score"] == 0
