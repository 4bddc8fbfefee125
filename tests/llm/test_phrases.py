"""Collocations against SQL that counts every run of words, over stored and made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from posada.llm import phrases
from tests.conftest import duck, small_folders
from tests.llm.rows import documents, with_clashing_columns


def by_sql(folder):
    return sorted(duck(folder).execute(phrases.COLLOCATIONS_SQL).fetchall())


@pytest.mark.parametrize("folder", small_folders())
def test_collocations_equal_the_sql(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == by_sql(folder)


def test_odd_texts_and_many_small_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 50)
    monkeypatch.setattr(phrases, "BUCKET", 700)
    monkeypatch.setattr(phrases, "TILE", 4)
    texts = [None, "", " \t ", "one", "New York City. " * 40, "a a a a a a " * 30, "the new York city\nhall, the hall " * 35,
             "ÄB äb\tx  y " * 33, "no end " * 500, "x y" * 40, "same row " * 31, "same row " * 31]
    docs = with_clashing_columns(documents(spark, texts), "n", "word", "block", "phrase")
    docs.repartition(1).write.parquet(str(tmp_path / "t"))
    part = next(f for f in os.listdir(tmp_path / "t") if f.endswith(".parquet"))
    os.makedirs(tmp_path / "in")
    os.link(tmp_path / "t" / part, tmp_path / "in" / "documents.parquet")
    got = sorted(map(tuple, phrases.collocations(docs).collect()))
    assert got == by_sql(str(tmp_path / "in")) and len(got) > 5
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_blocks_take_less_than_three_bytes_a_word(spark):
    docs = documents(spark, [" ".join(f"w{(i * i + j) % 997}" for i in range(400)) for j in range(100)]).repartition(1)
    size = phrases._blocks(docs).selectExpr("sum(octet_length(words))").first()[0]
    assert size < 3 * 400 * 100


def test_shrunk_numbers_come_back():
    for values in ([], [-1], [0, -1, 5, 1 << 20], [(7 << 33) + 1, (1 << 62)]):
        assert phrases.restored(phrases.shrunk(np.array(values, np.int64))).tolist() == values
    assert phrases.restored(None).tolist() == []


def test_tiles_count_like_sorting(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    random = np.random.default_rng(1)
    first, second = (np.minimum(random.geometric(0.1, 5000) - 1, 70) for _ in range(2))
    codes, n = phrases.pair_counts(first, second, 71)
    want = np.unique(first * 71 + second, return_counts=True)
    order = np.argsort(codes)
    assert (codes[order] == want[0]).all() and (n[order] == want[1]).all()


def test_rare_pairs_get_no_rows_of_their_own(spark, monkeypatch):
    rows, stored = [], phrases.stored

    def counted(df, *names, **options):
        found = stored(df, *names, **options)
        rows.append(found.count())
        return found

    monkeypatch.setattr(phrases, "stored", counted)
    words = np.random.default_rng(3).integers(0, 90, (20, 1000))
    phrases.collocations(documents(spark, [" ".join(f"w{i}" for i in text) for text in words]).repartition(1))
    assert max(rows) < 500  # of some 7,500 different pairs
