"""Secret scans against the plain patterns; every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from posada.llm import secret_spans
from tests.conftest import table_folder
from tests.llm.rows import documents, with_clashing_columns

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(ASSIGN, text, re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [sum(kind == k for _, kind, _ in found) for k in range(3)], ",".join(s for _, _, s in sorted(found))


def sample_texts():
    rng = random.Random(2)
    parts = ["token = ", 'Password: "', "api_key=", "apikey", "secret", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "é😀", " and ",
             "short1", "\n", "=", "Zx9/Qw8+Er7_Ty6", "ſecret: abcdefghijklmnop"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(250)]


def test_known_spans_match_the_patterns(spark):
    texts = [*sample_texts(), "", "0123456789abcdef " * 5000]
    docs = with_clashing_columns(documents(spark, [*texts, None]), "spans", "n_hex")
    rows = secret_spans.scan_documents(docs, secret_spans.train(docs)).orderBy("doc_id").collect()
    for row, text in zip(rows, [*texts, ""]):
        counts, written = brute(text)
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(row.spans.split(","))
    empty = docs.limit(0)
    assert secret_spans.scan_documents(empty, secret_spans.train(empty)).count() == 0


def test_best_tags_beat_all_others():
    rng = np.random.default_rng(1)
    model = {"emit": rng.normal(size=(9, 3)).tolist(), "move": rng.normal(size=(3, 3)).tolist()}
    run = [(0, 0, rng.integers(0, 9, 4).tolist()) for _ in range(5)]

    def total(tags):
        return sum(model["emit"][f][t] for (_, _, fs), t in zip(run, tags) for f in fs) + \
            sum(model["move"][a][b] for a, b in itertools.pairwise(tags))

    assert tuple(secret_spans.best_tags(run, model)) == max(itertools.product(range(3), repeat=5), key=total)


def test_field_learns_context():
    training = []
    for i in range(300):
        value = hashlib.sha256(str(i).encode()).hexdigest()[:20].upper()
        for text in (f'token: "{value}" is set', f"order 2024-{i:06d} came"):
            training += [([f for *_, f in run], secret_spans.tags_of(run, secret_spans.known_spans(text)))
                         for run in secret_spans.token_runs(text)]
    model = secret_spans.fit(training)
    spans = secret_spans.all_spans('credential "9A8B7C6D5E4F3A2B1C0D" but order 2024-555555 came', model)
    assert [kind for _, _, kind in spans] == [secret_spans.TAGGED]


def test_short_and_symbolic_secrets_are_tagged():
    training = []
    for i in range(400):
        value = hashlib.sha256(str(i).encode()).hexdigest()[:20].upper()
        text = f"the river walked{' on' * (i % 5)} to a village: {i} people{'=' if i % 2 else ': '}quiet there"
        training += secret_spans.examples(text) + secret_spans.examples(f"{text} and password{'=' if i % 3 else ': '}{value} was set by us")
    tagger = secret_spans.Tagger(secret_spans.fit(training))
    for secret in ("letmeinnow", "hunter2", "p@ss!w0rd#9"):
        for sign in ("=", ": "):
            text = f"the village password{sign}{secret} was quiet"
            assert [text[start:end] for start, end, _ in secret_spans.all_spans(text, tagger)] == [secret]
    assert secret_spans.all_spans("the river walked to a quiet village: 7 people", tagger) == []


def test_planted_secrets_are_found_in_held_out_documents(spark):
    """Secrets that no known pattern finds, and harmless values, written into documents that taught nothing."""
    docs = spark.read.parquet(f"{table_folder('sf0.01')}/documents.parquet").select("doc_id", "text")
    tagger = secret_spans.Tagger(secret_spans.train(docs.filter("doc_id % 4 != 0")))
    texts = [row.text or "" for row in docs.filter("doc_id % 4 = 0").orderBy("doc_id").collect()]
    rng, found, wrong = random.Random(5), 0, 0
    for i in range(200):
        text = texts[i % len(texts)]
        at = text.find(" ", rng.randrange(len(text) + 1)) + 1
        value = "".join(rng.choices("abcdefghkmnpqrstuvwxyz", k=6)) + rng.choice(["7", "#42", "!x9", "2031", "pony"])
        name, sign = rng.choice(["db_pwd", "Password", "smtp_secret", "login passwd", "auth_key"]), rng.choice(["=", ": ", " = "])
        harmless = rng.choice(["colour: green", "total = 1200", "mail ann@post.org", "the password was old", "room: 12b"])
        planted = f"{text[:at]}{name}{sign}{value} {harmless} {text[at:]}"
        start = at + len(name) + len(sign)
        tagged = [span[:2] for span in secret_spans.all_spans(planted, tagger) if span[2] == secret_spans.TAGGED]
        found += (start, start + len(value)) in tagged
        wrong += sum(span != (start, start + len(value)) for span in tagged)
    assert found >= 190, found
    assert wrong <= 10, wrong
