"""Aligned tokens against a plain version that encodes whole texts and lists every link."""

from __future__ import annotations

import hashlib
import os
import sys
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece

from posada.llm import alignment, tokens
from tests.llm.rows import documents, with_clashing_columns

TEXTS = [None, "", " ", "  a  b ", "a \n b\n\n  c\t d", "x▁y", "<|endoftext|> hi <s> </s> <unk>", "日本語のテキスト" * 50, "é é ﬁ   　 x",
         "\x00 a\x01", "aaaa" * 500, " lead  ", "a  b \x1c c \x85 d", "🙂🙃" * 20, "a" + " " * 77 + "b" + " " * 33,
         "unbelievable tokenization, again", "unbelievable tokenization, again", "Long words. " * 20_000]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return alignment.Aligner(tokens.tokenizer_text(os.path.join(folder, "byte_bpe_50k.json")), file.read())


def plainly(texts, first, second):
    """Every text's result from whole texts, with all links in one list."""
    values, linked, found, counts = tokens.byte_values(), [], [], Counter()
    vocabulary = {i: bytes(values[c] for c in t) for t, i in first.get_vocab(with_added_tokens=False).items() if all(c in values for c in t)}
    pieces = alignment.second_bytes(second)
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        left, right = [vocabulary[i] for i in a], [pieces[i] for i in b]
        if not text or b"".join(left) != f" {text}".encode() or b"".join(right) != f" {text}".encode():
            found.append(None)
            continue
        ends = [list(accumulate(map(len, side))) for side in (left, right)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        parts, i, j = [], 0, 0
        for cut in cuts:
            to_i, to_j = (bisect_right(side, cut) for side in ends)
            parts.append([a[i:to_i], b[j:to_j]])
            i, j = to_i, to_j
        links = [(x, y) for xs, ys in parts for x in xs for y in ys]
        counts.update(set(links))
        found.append((a, b, parts, links))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for result in found:
        if result is None:
            linked.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, parts, links = result
        text = ";".join("|".join(",".join(map(str, side)) for side in part) for part in parts)
        linked.append((len(a), len(b), len(parts), len(links), sum(counts[link] == highest[link[0]] for link in links),
                       sum(counts[link] for link in links), hashlib.sha256(text.encode()).hexdigest()))
    return linked


def test_alignment_equals_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 2000)
    monkeypatch.setattr(alignment, "TOGETHER", 2)
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = with_clashing_columns(documents(spark, TEXTS), "n_a", "block", "codes").repartition(4)
    got = [tuple(r)[1:] for r in alignment.aligned_tokens(docs, *paths).orderBy("doc_id").collect()]
    first = tokens.tokenizer(tokens.tokenizer_text(paths[0]), special=False)
    assert got == plainly(TEXTS, first, sentencepiece.SentencePieceProcessor(model_file=paths[1]))
    assert alignment.aligned_tokens(docs.limit(0), *paths).count() == 0


def test_perfect_hash_is_minimal_and_knows_foreign_keys():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**48, 10_000))
    hashed = alignment.PerfectHash(keys)
    assert sorted(hashed.places(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        hashed.places(np.array([2**50]))


def test_texts_are_split_alike_with_and_without_uneven_spaces(aligner):
    even = "One, two.\nThree x. y! 4. é."
    assert aligner.split(even) == [" One", ",", " two", ".\nThree", " x", ".", " y", "!", " 4.", " é."]
    assert aligner.split(f"{even}  z") == [*aligner.split(even)[:-1], " é.  z"]
    assert aligner.split(f"{even}\0 z") == [*aligner.split(even)[:-1], " é.\0", " z"]


def test_many_new_words_are_aligned_in_one_go(aligner):
    """Python code runs once for all new words, not once for each: the number of calls hardly grows with them."""
    def calls(words):
        made = []
        sys.setprofile(lambda frame, event, _: made.append(frame) if event == "call" else None)
        try:
            aligner._aligned([[1000, 1001]] * words, [aligner.second.encode(text)] * words)
        finally:
            sys.setprofile(None)
        return len(made)

    text = b"".join(aligner.bytes[0][i] for i in (1000, 1001)).decode()
    assert calls(5000) < 2 * calls(5)


def test_plain_words_are_encoded_by_merges_alone():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        aligner = alignment.Aligner(tokens.tokenizer_text(os.path.join(folder, "byte_bpe_50k.json")), file.read())
    plain, others = [" word", " Unbelievable", " Größe", " a", " étéª"], [" it's", " x1", ".", " 日本", "  b", " ", " a\n"]
    whole, asked = aligner.first, []

    class Recorded:
        def encode_batch(self, words, **options):
            asked.extend(words)
            return whole.encode_batch(words, **options)

    aligner.first = Recorded()
    found = aligner.words(plain + others)
    assert asked == others
    for word, text in zip(plain + others, (row[5].decode() for row in found)):
        ids = [int(i) for group in text.split(";") for i in group.split("|")[0].split(",")]
        assert ids == whole.encode(word, add_special_tokens=False).ids
