"""Exact and near duplicates against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from posada.llm import exact, queries, simhash
from posada.llm.components import connected_components
from tests.conftest import assert_same_rows, duck, small_folders
from tests.llm.rows import documents, with_clashing_columns

LONG = "A long passage. " * 20_000


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups_by_whole_text(spark):
    texts = ["Same.", "sAME.", "Same. ", None, "", "ÄB", "äb", LONG, LONG.upper(), LONG + "x", (3, "other"), (None, "Same.")]
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    docs = with_clashing_columns(documents(spark, texts), "keep_id", "recipe", "group_size", "a", "chunk")
    got = sorted(map(tuple, exact.exact_duplicates(docs).collect()), key=repr)
    want = []
    for i, text in rows:
        group = [j for j, other in rows if lowered(other) == lowered(text)]
        keep = max((j for j in group if j is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(lowered(text).encode()).hexdigest()))
    assert got == sorted(want, key=repr)


def test_chunks_cover_the_text_and_clashes_are_found(spark):
    docs = documents(spark, [LONG, "ab.c" * 3000, "x" * 10_000])
    parts = exact.chunk_dictionary(docs).collect()
    assert max(len(p.chunk) for p in parts) <= 4096
    assert {len(r.recipe) for r in exact.recipes(docs).collect()} <= set(range(3, 700))
    with pytest.raises(exact.IdentifierClash):
        exact.verify_identifiers(spark.createDataFrame([(1, 1, "p"), (1, 1, "q")], "a long, b long, chunk string"))


def test_the_halves_of_an_identifier_do_not_follow_from_each_other(spark):
    chunks = spark.createDataFrame([("one chunk",), ("another",)], "chunk string")
    first, second = (r.id for r in chunks.select(exact._identifier(F.col("chunk")).alias("id")).collect())
    again = chunks.select(F.xxhash64("chunk", F.xxhash64("chunk")).alias("b")).collect()
    assert first.a != second.a and first.b != second.b and {first.b, second.b}.isdisjoint(r.b for r in again)


@pytest.mark.parametrize("folder", small_folders())
def test_exact_matches_sql(spark, folder):
    got = queries.exact_duplicates(spark, folder)
    assert_same_rows(got, duck(folder).execute(queries.EXACT_DUPLICATES_SQL).fetchall())


def plain_fingerprint(text):
    words = lowered(text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_definition(monkeypatch):
    texts = [None, "", " \n", "one", "one Two", "a b c", "a b c d é f", "Ünder the\tRoof of\nthe house " * 50]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def reach(nodes, linked):
    """The least node that each node reaches, by repeated passes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_links_find_every_close_pair(spark, crowd):
    rng = random.Random(5)
    marks = {0, (1 << 63) - 1}
    for _ in range(12):
        centre = rng.getrandbits(63)
        marks |= {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(4))) for _ in range(12)}
    table = spark.createDataFrame([(m,) for m in marks], "mark long")
    got = {tuple(r) for r in simhash.links(table, 3, crowd=crowd).collect()}
    assert got == {(a, b) for a, b in itertools.combinations(sorted(marks), 2) if (a ^ b).bit_count() <= 3}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 50)] + [(3, i) for i in range(100, 130)] + [(7, 7), (9, 8), (8, 9), (None, 1)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == reach({n for e in real for n in e}, real)


def test_near_duplicate_groups_and_survivors(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base + " end", base.upper(), None, "", "short", (1, "again"), (6, "apart from these"), (None, base)]
    docs = with_clashing_columns(documents(spark, texts), "component", "text_hash", "stay_id", "mark", "doc")
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    marks = [plain_fingerprint(t) for _, t in rows]
    linked = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if (marks[a] ^ marks[b]).bit_count() <= 3]
    group = reach(range(len(rows)), linked)
    want = sorted(((rows[i][0], min(rows[j][0] for j in group if group[j] == group[i] and rows[j][0] is not None))
                   for i in group), key=repr)
    got = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == want
    kept = simhash.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert len(kept.collect()) == len(set(group.values()))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.without_near_duplicates(none).count() == 0
