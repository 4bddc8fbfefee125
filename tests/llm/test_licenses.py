"""Licence scans against plain word-by-word search; the texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from posada.llm import licenses
from tests.llm.rows import documents, with_clashing_columns


@pytest.mark.parametrize("expression,labels,score", [
    ("mit", {"mit"}, 1.0),
    ("mit or gpl-3.0-only", {"mit", "gpl"}, 1.0),
    ("mit and gpl-3.0-only", {"mit", "gpl"}, 0.4),
    ("gpl-2.0-only with classpath-exception-2.0 or cc-by-nc-4.0", {"gpl", "cc-by-nc"}, 0.4),
    ("mit and gpl-2.0 or apache-2.0", {"mit", "gpl", "apache-2"}, 1.0),
    ("mit and (gpl-2.0 or cc-by-nc-4.0)", {"mit", "gpl", "cc-by-nc"}, 0.4),
    ("((mit", {"mit"}, 1.0),
    ("mit or", {"mit"}, 1.0),
    ("mit and (", {"mit"}, 1.0),
    ("mit and gpl or (", {"mit", "gpl"}, 0.4),
    ("mit apache-2.0", {"mit"}, 1.0),
    ("own-terms", set(), 0.0),
])
def test_expressions(expression, labels, score):
    assert licenses.evaluate(expression) == (frozenset(labels), score)


@pytest.mark.parametrize("identifier,label", [
    ("cc-by-nd-4.0", "cc-by-nd"), ("cc-by-nc-sa-3.0-igo", "cc-by-nc-sa"), ("cc-by-3.0-de", "cc-by"), ("cc0-1.0", "cc0"), ("mitnfa", None),
    ("isc", "isc"), ("epl-2.0", "epl"), ("apache-1.1", "apache-1"), ("apache-2.0", "apache-2"), ("bsd-3-clause", "bsd"), ("mit-0", "mit"),
    ("lgpl-2.1-or-later", "lgpl"), ("gpl-2.0+", "gpl"), ("agpl-3.0-only", "agpl"), ("mpl-2.0", "mpl"), ("reserved", None), ("-1.0", None)])
def test_identifiers_count_as_a_whole(identifier, label):
    assert licenses.label_of(identifier) == label


def test_expressions_without_meaning():
    assert licenses.evaluate("") is None
    assert licenses.evaluate(") or and") is None


def brute(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for i in range(len(words)) for phrase, label in licenses.NOTICES.items()
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_documents_match_word_search(spark):
    rng = random.Random(1)
    parts = ["Under the MIT", "license", "apache", "License,", "version 2", "2.0", "CC-BY", "NC", "under", "é", "\n", "--", "_"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "under the mit license", "CC BY-NC CC BY NC", "under the\x00mit license " * 9000, "éunder the mit license"]
    docs = with_clashing_columns(documents(spark, texts), "labels", "n_words")
    got = licenses.scan_documents(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [brute(t) for t in texts]
    assert licenses.scan_documents(docs.limit(0)).count() == 0


def test_tags_add_labels():
    found = licenses.scan("# SPDX-License-Identifier: (MIT OR GPL-2.0)\nunder the Apache License, Version 2.0\nAll rights reserved")
    assert found["labels"] == ["apache-2", "gpl", "mit", "reserved"]
    assert found["expressions"] == ["(mit or gpl-2.0)"] and found["score"] == 0.0
