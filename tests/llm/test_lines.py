"""Line deduplication against a brute-force comparison of all lines; the texts are made up."""

from __future__ import annotations

import random

import pytest

from posada.llm import lines
from tests.llm.rows import documents, with_clashing_columns


def one_word_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def is_repeat(line, other):
    words, others = line.split(" "), other.split(" ")
    by_word = len(words) >= lines.EDIT_WORDS
    if line == other or by_word != (len(others) >= lines.EDIT_WORDS):
        return line == other
    if by_word:
        return one_word_apart(words, others)
    return min(len(line), len(other)) >= lines.EDIT_CHARACTERS and one_word_apart(line, other)


def brute(texts):
    seen, out = [], []
    for text in texts:
        kept, dropped = [], False
        for line in (text or "").split("\n"):
            if line.strip(lines.BLANKS):
                repeat = any(is_repeat(line.strip(" "), other) for other in seen)
                seen.append(line.strip(" "))
                if repeat:
                    dropped = True
                    continue
            kept.append(line)
        if dropped and not any(line.strip(lines.BLANKS) for line in kept):
            kept = []
        out.append(None if text is None else "\n".join(kept))
    return out


def sample_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(9)] + ["é", "日本"]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([2, 4, 7, 8, 9, 15, 16, 17, 18, 40]))] for _ in range(25)]
    texts = [None, "", "\n\n", " padded line of words \npadded line of words"]
    for _ in range(60):
        part = []
        for words in rng.sample(base, 4):
            words = list(words)
            edit, at = rng.choice(["none", "change", "add", "drop", "two"]), rng.randrange(len(words))
            if edit in ("change", "two"):
                words[at] = rng.choice(vocabulary)
            if edit == "two":
                words[rng.randrange(len(words))] = "new"
            if edit == "add":
                words.insert(at, rng.choice(vocabulary))
            if edit == "drop":
                del words[at]
            part.append(" ".join(words))
        short = list(rng.choice(["All rights reserved.", "Read on", "日本語の文章には単語の間に空白がありません。", "sixteen letters!", "a b c d e f g😀hij"]))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(short))
            short[at:at + rng.choice([0, 1])] = rng.choice(["", "x", "語", " "])
        texts.append("\n".join([*part, "".join(short), rng.choice(["", "\t", "end"])]))
    return texts + ["one very long line " * 500, "one very long line " * 500 + "indeed"]


@pytest.mark.parametrize("broadcast_rows", [lines.BROADCAST_ROWS, -1])
def test_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lines, "BROADCAST_ROWS", broadcast_rows)
    texts = sample_texts()
    got = lines.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == brute(texts)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)


def test_odd_rows_keep_their_columns(spark):
    line = "this line has just enough words to count"
    docs = documents(spark, [(None, line), (5, line), (5, line), (5, "other text under one id here"), (6, line)])
    docs = with_clashing_columns(docs, "line", "pos", "a", "place", "parts", "doc", "kept_id", "text_hash")
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [
        (0, ""), (5, "other text under one id here"), (5, line), (5, line), (6, "")]
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_go(spark):
    long = "この文章は空白を含まない長い一行であり、二つの文書に現れます。"
    texts = [f"First text.\nAll rights reserved.\n\n{long}", f"Second text.\n\nAll rights reserved.\n{long}", f"All rights reserved!\n\n{long}"]
    got = lines.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "Second text.\n", ""]


def test_lines_with_the_same_first_hash_are_kept_apart(spark):
    """The two texts are made up so that their 64-bit hashes are equal."""
    rest = "x" * 24
    texts = [f"someword{rest}andmore1{rest}", f"ZjofGznd{rest}Oaibp2eV{rest}"]
    docs = documents(spark, texts)
    assert docs.selectExpr("xxhash64(text)").distinct().count() == 1
    assert sorted(r.text for r in lines.without_repeated_lines(docs).collect()) == sorted(texts)
