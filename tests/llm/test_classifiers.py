"""Held-out accuracy of the quality and toxicity models, and odd rows."""

import os

import pytest

from evidentia.llm import quality, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")


ODD = [(1, None), (2, ""), (None, " \n"), (3, "word"), (3, "word"), (4, "a " * 200_000), (5, "日本 😀")]


def odd_rows(spark):
    return spark.createDataFrame([(*r, 0.5) for r in ODD], "doc_id long, text string, score double")


def test_quality_on_held_out_documents(spark, tables):
    docs, labels = tables
    model = quality.train_quality(docs, labels)
    rows = quality.score_quality(docs, model).join(labels, "doc_id").filter(quality.held_out()).select("quality_score", "quality").collect()
    assert len(rows) > 500
    assert sum((r.quality_score >= 0.3) == (r.quality == 1) for r in rows) >= 0.97 * len(rows)
    scores = quality.score_quality(odd_rows(spark), model).collect()
    assert len(scores) == len(ODD) and all(0 <= r.quality_score <= 1 for r in scores)


def test_toxicity_on_held_out_documents(spark, tables):
    docs, labels = tables
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.grade_toxicity(docs, model).join(labels, "doc_id").filter(quality.held_out()).select("severity", "toxic").collect()
    toxic = [r.severity >= 0.5 for r in rows if r.toxic]
    clean = [r.severity >= 0.5 for r in rows if not r.toxic]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)
    graded = toxicity.grade_toxicity(odd_rows(spark), model).collect()
    assert len(graded) == len(ODD) and all(r.severity < 0.5 for r in graded)


def test_without_labels(spark):
    docs = odd_rows(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.quality_score for r in quality.score_quality(docs, quality.train_quality(docs, none)).collect()} == {0.5}
    assert {r.severity for r in toxicity.grade_toxicity(docs, toxicity.train_toxicity(docs, none)).collect()} == {0.0}
