"""Toxicity and quality: held-out accuracy on the test tables, and odd rows."""

from __future__ import annotations

import random

import pytest

from posada.llm import quality, queries, toxicity
from tests.conftest import table_folder
from tests.llm.rows import documents, with_clashing_columns


@pytest.mark.parametrize("query,label,least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, query, label, least):
    folder = table_folder("sf0.1")
    found = query(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.select("predicted", label).collect()
    assert len(rows) > 500
    assert sum(p == y for p, y in rows) / len(rows) >= least


def test_odd_rows_are_scored(spark):
    docs = with_clashing_columns(documents(spark, [None, "", "Some words.", "Some words.", (None, "x"), "long text " * 50_000]), "score", "label")
    examples = spark.createDataFrame([(2, 1), (0, 0), (None, 1), (3, None), (99, 1)], "doc_id long, label int")
    none, untaught = docs.limit(0), examples.limit(0)
    for taught in (examples, untaught):
        scored = toxicity.score_documents(docs, toxicity.train(docs, taught)).collect()
        scored += quality.scored(docs, quality.train(docs, taught), "doc_id").collect()
        assert len(scored) == 12 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_documents(none, toxicity.train(none, examples)).count() == 0
    assert quality.scored(none, quality.train(none, examples), "doc_id").count() == 0


def test_quality_depends_on_the_words(spark):
    """Made-up texts of two vocabularies, alike in case, punctuation and length."""
    rng, kinds = random.Random(5), ("cheap pills casino bonus click winner prize deal", "river morning walked village bridge quiet stone winter")
    texts = [" ".join(rng.choices(kinds[i % 2].split(), k=12)).capitalize() + "." for i in range(80)]
    docs = documents(spark, texts)
    examples = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    found = quality.scored(docs, quality.train(docs, examples), "doc_id").filter("c0 >= 60").collect()
    assert len(found) == 20 and all(abs(score - i % 2) < 0.3 for i, score in found)
