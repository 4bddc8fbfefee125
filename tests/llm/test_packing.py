"""Packed sequences against a round-robin that really takes turns, and against whole encoded texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from posada.llm import packing, tokens
from tests.llm.rows import documents, with_clashing_columns


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def taking_turns(totals, quantum, grain):
    """The queue and token at each place: balances grow by the quantum and are spent by the grain."""
    sent, balance, order = [0] * len(totals), [0] * len(totals), []
    while any(s < t for s, t in zip(sent, totals)):
        for q, total in enumerate(totals):
            if sent[q] == total:
                continue
            balance[q] += quantum[q]
            left = total - sent[q]
            covered = balance[q] >> 16
            turn = left if covered >= left else covered // grain * grain
            order += [(q, sent[q] + i) for i in range(turn)]
            sent[q] += turn
            balance[q] -= turn << 16
    return order


def test_only_marks_after_letters_and_digits_stand_apart():
    assert tokens.lower_case_words("Ab.c, 7!? (x). é. \n.;") == ["ab", ".c", ",", "7", "!?", "(x).", "é.", "", ".;"]


@pytest.mark.parametrize("totals, weights", [([700, 40, 333], [700, 40, 333]), ([50, 900, 0, 1], [5, 1, 1, 2]), ([64], [1])])
def test_places_are_those_of_a_real_round_robin(totals, weights):
    rounds = packing.Rounds(totals, weights, window=64, grain=8)
    place = {}
    for queue, total in enumerate(totals):
        for low in range(0, total, 37):
            stop = min(total, low + 37)
            start, length, at = packing.cut(*rounds.places(queue, low, stop), stop, 64)
            for s, n, p in zip(start.tolist(), length.tolist(), at.tolist()):
                assert p // 64 == (p + n - 1) // 64
                place.update({p + i: (queue, s + i) for i in range(n)})
    assert [place[i] for i in range(sum(totals))] == taking_turns(totals, rounds.quantum.tolist(), 8)


def test_documents_placed_together_lie_where_each_would_alone():
    rounds, sizes = packing.Rounds([700, 40, 333], [700, 40, 333], window=64, grain=8), np.array([300, 40, 1, 399, 33, 200, 100])
    queue, begin = np.array([0, 1, 0, 0, 2, 2, 2]), np.array([0, 0, 300, 301, 0, 33, 233])
    kept = np.array([6, 0, 3, 4, 2, 1])  # one document is in another batch
    of, *found = packing.divided(rounds, queue[kept], begin[kept], sizes[kept], 64)
    for i, document in enumerate(kept):
        low, stop = int(begin[document]), int(begin[document] + sizes[document])
        start, length, place = packing.cut(*rounds.places(int(queue[document]), low, stop), stop, 64)
        assert [column[of == i].tolist() for column in found] == [(start - low).tolist(), length.tolist(), place.tolist()]


def test_pieces_hold_every_token_once_and_windows_keep_the_mixture(spark, path):
    texts = ["It's 2 late\n\nagain ", None, "", "ÉCOLE Σίσυφος é ́x", "<|endoftext|>a <|startoftext|> b", "x" * 5000,
             "日本語" * 900, *(f"word{i} and some more words, " * 150 for i in range(40)), "tab\tand space wide", "same", "same"]
    docs = with_clashing_columns(documents(spark, texts), "start", "queue", "tokens")
    rows = packing.packed(docs, path, grain=64).orderBy("sequence_id", "offset").collect()
    encoder, place, found = tokens.tokenizer(tokens.tokenizer_text(path), special=True), 0, {}
    for r in rows:
        assert r.sequence_id * 2048 + r.offset == place and r.offset + r.length <= 2048 and len(r.tokens) == 4 * r.length
        place += r.length
        found.setdefault(r.doc_id, {})[r.start] = r.tokens
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(found[i][s] for s in sorted(found[i])), "<u4").tolist()
        assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [packing.END], text
    shares = {}
    for r in rows:
        shares.setdefault(r.sequence_id, {}).setdefault(r.source, []).append(r.length)
    whole = sum(r.length for r in rows if r.source == "s0") / place
    for sequence, parts in list(shares.items())[:-1]:
        assert abs(sum(parts["s0"]) - 2048 * whole) <= 3 * 64
    assert packing.packed(docs.limit(0), path).count() == 0


def test_a_target_raises_a_source_until_it_runs_out(spark, path):
    docs = documents(spark, ["many words of text " * 200] * 12)
    rows = packing.packed(docs, path, targets={"s0": 0.9, "s1": 0.1}).filter("sequence_id = 0").collect()
    assert sum(r.length for r in rows if r.source == "s0") > 0.8 * 2048
