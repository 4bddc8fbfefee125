"""The corpus pipeline, stage by stage, on the smallest tables and on odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from posada.llm.common import stored
from tests.conftest import small_folders
from tests.llm.rows import documents, with_clashing_columns


@pytest.mark.parametrize("folder", small_folders())
def test_stages_keep_the_columns_and_only_drop_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test")
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty(), name
        docs = kept
    assert docs.count() > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.filter("NOT exact").isEmpty()


def test_stages_take_odd_and_empty_tables(spark):
    folder = small_folders()[0]
    odd = with_clashing_columns(documents(spark, [None, "", "one two three four five", (None, "x"), (2, "y")]), "score", "doc", "c0")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() <= docs.count()
