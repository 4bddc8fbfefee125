"""Small document tables for the tests, odd rows included; all texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, schema: str = SCHEMA):
    """A documents table of (doc_id, text) pairs or plain texts."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en" if i is None or i % 3 else None, f"s{(i or 0) % 2}", len(t or "")) for i, t in pairs]
    return spark.createDataFrame(rows, schema)


def with_clashing_columns(docs, *names):
    """``docs`` with extra columns named like an operator's own."""
    for name in names:
        docs = docs.withColumn(name, docs["source"])
    return docs
