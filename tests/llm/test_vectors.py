"""Vector search against all products of small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest

from posada.llm import vectors


def brute(rows, every, k):
    usable = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query, q in usable:
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query and len(v) == len(q))
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket,sample,cosine", [(8000, 2000, 0.3), (20, 10, 0.3), (20, 40, 2.0)])
def test_matches_all_products(spark, monkeypatch, bucket, sample, cosine):
    monkeypatch.setattr(vectors, "BUCKET", bucket)
    monkeypatch.setattr(vectors, "QUERIES", 7)
    monkeypatch.setattr(vectors, "SAMPLE", sample)
    monkeypatch.setattr(vectors, "BY_COORDINATE", cosine)
    rng = random.Random(4)
    rows = []
    for i in range(300):
        length = rng.choice([0.01, 0.5, 1.0, 1.0, 6.0])
        rows.append((i, [length * rng.gauss(0, 1) for _ in range(6)]))
    rows += [(300 + i, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(20)] + [rows[5], rows[10]]
    rows += [(400, None), (410, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (420, [float("nan")] * 6), (None, [1.0] * 6),
             (430, [0.0] * 6), (440, [1.0, 2.0]), (441, [2.0, 2.0]), (450, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.top_products(table, every=10).collect())) == brute(rows, 10, 5)


def test_empty_table(spark):
    assert vectors.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
