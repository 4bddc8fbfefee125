"""Raking against a plain loop over the cells, and the totals of a sample; the rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from posada.llm import mixing
from tests.llm.rows import documents, with_clashing_columns

CELLS = [(s, l, t, n) for n, (s, l, t) in enumerate(
    [(s, l, t) for s in ("a", "b", None) for l in ("en", "de") for t in ("x", "y")], 5)]
TARGETS = {"source": {"a": 0.2, "b": 0.5, None: 0.3}, "lang": {"en": 0.4, "de": 0.6}, "topic": {"x": 0.7, "y": 0.3}}


def test_raked_totals_meet_their_targets(spark):
    cells = spark.createDataFrame(CELLS, "source string, lang string, topic string, tokens long")
    targets = {name: spark.createDataFrame(list(shares.items()), "value string, share double") for name, shares in TARGETS.items()}
    got = {tuple(r)[:3]: r.weight for r in mixing.rake(cells, targets).collect()}
    want = {cell[:3]: float(cell[3]) for cell in CELLS}
    for _ in range(200):
        for at, shares in enumerate(TARGETS.values()):
            for value, share in shares.items():
                total = sum(w for cell, w in want.items() if cell[at] == value)
                want |= {cell: w * share / total for cell, w in want.items() if cell[at] == value}
    assert got == pytest.approx(want, rel=0.01)


def test_a_rare_cell_does_not_shrink_the_sample(spark):
    texts = [f"common words number {i} " * 5 for i in range(3000)] + ["one rare | row"]
    rows = mixing.mixed(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and all(0 <= r.probability <= 1 for r in rows)
    sampled = sum(r.sampled for r in rows)
    assert sampled > 0.5 * len(texts)
    assert abs(sampled - sum(r.probability for r in rows)) < 150


def test_totals_of_the_sample_meet_raised_targets(spark):
    docs = spark.createDataFrame([(i, f"text number {i}", "en", "rare" if i % 20 == 0 else "common") for i in range(8000)],
                                 "doc_id long, text string, lang string, source string")
    shares = {"source": {"rare": 0.3, "common": 0.7}, "lang": {"en": 1.0}, "topic": {"general": 1.0}}
    targets = {name: spark.createDataFrame(list(part.items()), "value string, share double") for name, part in shares.items()}
    rows = mixing.mixed(docs, targets).collect()
    for size in ("copies", "rate"):
        total = sum(r[size] * r.tokens for r in rows)
        rare = sum(r[size] * r.tokens for r in rows if r.doc.source == "rare")
        assert rare / total == pytest.approx(0.3, rel=0.02)
    assert sum(r.copies for r in rows) > 0.5 * len(rows)


def test_odd_rows(spark):
    docs = with_clashing_columns(documents(spark, [None, "", (None, "x"), (1, "y"), (1, "y")]), "topic", "tokens", "cell", "weight")
    first, second = (sorted(map(str, mixing.mixed(docs).collect())) for _ in range(2))
    assert len(first) == 5 and first == second
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_text_without_spaces_has_tokens(spark):
    texts = [("春の川を歩いた。" * 300,), ("one two three",), ("",), (None,), ("東京 tower",)]
    counts = spark.createDataFrame(texts, "text string").select(mixing.token_count(F.col("text"))).collect()
    assert [count for count, in counts] == [7 * 300 + 1, 3, 1, 1, 4]
