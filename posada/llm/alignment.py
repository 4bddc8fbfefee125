"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

A document's tokens by both tokenizers fall into groups at the places where tokens of both end.
Tokens of one group are linked.  How many documents link a pair of token numbers is counted over the
whole corpus, and every document then learns the counts of its own links.

The pairs of a first-tokenizer number lie in one bucket, so a bucket never holds more pairs than the two
vocabularies allow.  A minimal perfect hash gives each pair of a bucket its place in a dense vector of
counts; vectors are added up in a tree.  Blocks of documents send their different pairs to the buckets and
get the counts back, so no task and no machine holds all pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from posada.llm.common import ship, stored
from posada.llm.tokens import Numbered, byte_values, is_latin, merged_ids, tokenizer, tokenizer_text

#: Characters of a block of documents; a block ends with a document.
BLOCK = 4_000_000
#: Buckets of pairs.
BUCKETS = 512
#: Blocks whose requests one task answers together, and vectors that it adds up.
TOGETHER = 1024
#: Characters of words whose alignment a task remembers.
REMEMBERED = 3_000_000

ship(__name__)


def first_bytes(encoder) -> dict[int, bytes]:
    """The bytes of each token of a byte-level tokenizer."""
    values = byte_values()
    return {i: bytes(values[c] for c in token) for token, i in encoder.get_vocab(with_added_tokens=False).items()
            if all(c in values for c in token)}


def second_bytes(model) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


def keeps_words(definition: str) -> bool:
    """Whether a byte-level tokenizer takes a space and the letters after it as they are and by merges alone."""
    parts = json.loads(definition)
    cut = parts["pre_tokenizer"] or {}
    return (parts["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space") and all(token["special"] for token in parts["added_tokens"]))


#: Stands for a space in byte-level vocabularies.
_SPACE = next(character for character, byte in byte_values().items() if byte == ord(" "))
#: Words begin at the single space before them, or at a mark after a letter.
_SPACES = re.compile(r"(?<! )(?= \S)")
_SPACES_AND_MARKS = re.compile(r"(?<! )(?= \S)|(?<=[A-Za-z])(?=[.,;:!?])")
#: Such a mark, and what texts must not have for every space in them to begin a word.
_MARK = re.compile(r"[.,;:!?](?<=[A-Za-z].)")
_UNEVEN = re.compile(r" (?!\S)|\0")


class Aligner:
    """Aligns words; a word is (exact, tokens by both, groups, links, their text, the pairs it links and how often).

    Pairs and how often are arrays of 64-bit numbers as bytes.  A word that either tokenizer cannot give back has no tokens.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        self.first = tokenizer(definition, special=False)
        self.merges, self.plain = self.first.model, keeps_words(definition)
        # Texts bring their own first space, since only the first of their words has one put before it.
        changed = sentencepiece_model_pb2.ModelProto.FromString(model)
        changed.normalizer_spec.add_dummy_prefix = False
        self.second = sentencepiece.SentencePieceProcessor(model_proto=changed.SerializeToString())
        known = first_bytes(self.first)
        self.bytes = [known.get(i, b"") for i in range(max(known) + 1)], second_bytes(self.second)
        self.lengths = [np.array([len(data) for data in side], np.int64) for side in self.bytes]
        # Each token's number as text, as it stands inside a group and at the end of its side of one.
        self.labels = [b"%d%c" % (i, mark) for side, end in zip(self.bytes, b"|;") for i in range(len(side)) for mark in (b","[0], end)]
        self.widths = np.array([len(label) for label in self.labels], np.int64)
        joined = any(re.search(b"[A-Za-z][.,;:!?]", data) for data in self.bytes[1])
        self.parts = _SPACES if joined else _SPACES_AND_MARKS

    def split(self, text: str | None) -> list[str]:
        """A text with a space before it as words that both tokenizers encode one by one as they do the whole."""
        if not text:
            return []
        text = f" {text}"
        if _UNEVEN.search(text):
            return [word for word in self.parts.split(text) if word]
        if self.parts is _SPACES_AND_MARKS:
            text = _MARK.sub("\0\\g<0>", text)
        return text.replace(" ", "\0 ").split("\0")[1:]

    def words(self, words: list[str]) -> list[tuple]:
        plain = [self.plain and word[0] == " " and word[1:].isalpha() and is_latin(word) for word in words]
        others = iter(self.first.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        merged = iter(merged_ids(self.merges, (word[1:] for word in compress(words, plain)), before=_SPACE))
        firsts = [next(merged) if p else next(others).ids for p in plain]
        seconds = self.second.encode(words, num_threads=1)
        self._empty_unless_exact(words, firsts, seconds, 0, len(words))
        return self._aligned(firsts, seconds)

    def _empty_unless_exact(self, words: list[str], firsts: list[list[int]], seconds: list[list[int]], low: int, high: int) -> None:
        """Takes the tokens from words that they do not give back, which halving finds."""
        data = "".join(words[low:high]).encode("utf-8", "surrogatepass")
        if all(b"".join(map(values.__getitem__, chain.from_iterable(side[low:high]))) == data
               for values, side in zip(self.bytes, (firsts, seconds))):
            return
        if high - low == 1:
            firsts[low], seconds[low] = [], []
            return
        middle = (low + high) // 2
        self._empty_unless_exact(words, firsts, seconds, low, middle)
        self._empty_unless_exact(words, firsts, seconds, middle, high)

    def _aligned(self, firsts: list[list[int]], seconds: list[list[int]]) -> list[tuple]:
        """Cuts all words at once wherever tokens of both sides end; words end there too."""
        sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (firsts, seconds)]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, size.sum()) for side, size in zip((firsts, seconds), sizes)]
        ends = [np.cumsum(lengths[tokens]) for lengths, tokens in zip(self.lengths, ids)]
        last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        groups = [np.cumsum(side) - side for side in last]
        held = [np.diff(np.flatnonzero(side), prepend=-1) for side in last]
        word = np.repeat(np.arange(len(firsts)), sizes[0])[last[0]]

        # The first side of a group stands before its second one.
        place = [np.arange(len(ids[0])) + (np.cumsum(held[1]) - held[1])[groups[0]],
                 np.arange(len(ids[1])) + np.cumsum(held[0])[groups[1]]]
        label = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        label[place[0]] = 2 * ids[0] + last[0]
        label[place[1]] = 2 * (len(self.bytes[0]) + ids[1]) + last[1]
        text = b"".join(map(self.labels.__getitem__, label.tolist()))
        upto = np.append(0, np.cumsum(self.widths[label]))[np.append(0, np.cumsum(sizes[0] + sizes[1]))]

        # Each different token of a group's first side meets each of its second side.
        (left, n), (right, m) = (np.unique(group << 32 | tokens, return_counts=True) for group, tokens in zip(groups, ids))
        many = np.bincount(right >> 32, minlength=len(word))
        start, many = (np.cumsum(many) - many)[left >> 32], many[left >> 32]
        other = _ranges(start, many)
        pairs = np.repeat(left << 32, many) | right[other] & 0xFFFFFFFF
        times = np.repeat(n, many) * m[other]
        pair_ends = 8 * np.cumsum(np.bincount(np.repeat(word[left >> 32], many), minlength=len(firsts)))

        pairs, times, pair_ends = pairs.tobytes(), times.tobytes(), pair_ends.tolist()
        bounds, upto = list(zip([0, *pair_ends], pair_ends)), upto.tolist()
        return list(zip((sizes[0] > 0).tolist(), sizes[0].tolist(), sizes[1].tolist(), np.bincount(word, minlength=len(firsts)).tolist(),
                        _sums(word, held[0] * held[1], len(firsts)).tolist(),
                        [text[a:max(a, b - 1)] for a, b in zip(upto, upto[1:])],
                        [pairs[a:b] for a, b in bounds], [times[a:b] for a, b in bounds]))


class Words:
    """What is known of each numbered word: its text, and in arrays the rest, which takes a fraction of the memory of rows."""

    def __init__(self) -> None:
        self.texts, self.figures = [], np.empty((0, 5), np.int64)
        self.links = [np.empty((2, 0), np.int64)]

    def take(self, words: list[tuple]) -> None:
        """Moves words from their rows, as :meth:`Aligner.words` gives them, to the end of the arrays."""
        if not words:
            return
        self.texts += [word[5] for word in words]
        self.figures = np.concatenate([self.figures, [(*word[1:5], len(word[6]) // 8) for word in words]])
        self.links.append(np.stack([np.frombuffer(b"".join([word[i] for word in words]), np.int64) for i in (6, 7)]))
        words.clear()

    def chosen(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens by both, groups, links and pairs of some words, and their pairs with how often each is linked."""
        self.links = [np.concatenate(self.links, axis=1)]
        sizes, ends = self.figures[numbers, 4], np.cumsum(self.figures[:, 4])
        return self.figures[numbers], self.links[0][:, _ranges(ends[numbers] - sizes, sizes)]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Block:
    """Documents of one task as the numbers of their words, with the words' links."""

    def __init__(self, name: int, words: Words) -> None:
        self.name, self.words, self.size, self.documents, self.units = name, words, 0, [], []

    def add(self, doc_id, numbers: list[int]) -> None:
        groups = list(map(self.words.texts.__getitem__, numbers))
        if not groups or b"" in groups:
            numbers, digest = [], ""
        else:
            digest = hashlib.sha256(b";".join(groups)).hexdigest()
        self.documents.append((doc_id, digest))
        self.units.append(np.array(numbers, np.int32))

    def rows(self, schema: pa.Schema):
        """The documents, the words' links, and the pairs to be counted by bucket."""
        count, units = len(self.documents), np.concatenate(self.units)
        there = np.bincount(units) > 0
        used = np.flatnonzero(there)
        figures, (links, times) = self.words.chosen(used)
        # Documents keep their different words and how often they have each.
        owner = np.repeat(np.arange(count), [len(numbers) for numbers in self.units])
        held, repeats = np.unique(owner * len(used) + (np.cumsum(there) - 1)[units], return_counts=True)
        owner, units = np.divmod(held, max(1, len(used)))

        *figures, sizes = figures.T
        codes, links = np.unique(links, return_inverse=True)
        # Pairs are numbered by bucket and code, the order in which their counts come back.
        bucket = (codes >> 32) % BUCKETS
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        links, codes, bucket = place[links], codes[order], bucket[order]

        sums = [_sums(owner, repeats * figure[units], count) for figure in figures]
        ends = np.cumsum(np.bincount(owner, minlength=count)).tolist()
        parts = list(zip([0, *ends], ends))
        packed = [[values[a:b].tobytes() for a, b in parts] for values in (units.astype(np.int32), repeats.astype(np.int64))]
        documents = [*zip(*self.documents), *packed, *sums]
        for low in range(0, count, 500):
            columns = [values[low:low + 500] for values in documents]
            yield _batch(schema, len(columns[0]), block=[self.name] * len(columns[0]), **dict(zip(_DOCUMENT, columns)))
        yield _batch(schema, 1, block=[self.name], sizes=[sizes.tobytes()], links=[links.tobytes()], times=[times.tobytes()])
        # A document counts once for each of its pairs, whichever of its words have it.
        seen, starts = np.zeros(len(codes), np.int64), np.cumsum(sizes) - sizes
        for low in range(0, count, 100):
            some = slice(parts[low][0], parts[min(count, low + 100) - 1][1])
            many = sizes[units[some]]
            held = np.sort(np.repeat(owner[some], many) * len(codes) + links[_ranges(starts[units[some]], many)])
            seen += np.bincount(held[np.diff(held, prepend=-1) > 0] % max(1, len(codes)), minlength=len(codes))
        found, starts = np.unique(bucket, return_index=True)
        parts = list(zip(starts, [*starts[1:], len(order)]))
        yield _batch(schema, len(found), block=[self.name] * len(found), bucket=found.tolist(),
                     codes=[codes[a:b].tobytes() for a, b in parts], seen=[seen[a:b].tobytes() for a, b in parts])


def _sums(owner: np.ndarray, values: np.ndarray, owners: int) -> np.ndarray:
    """The sum of each owner's values, which lie together."""
    upto = np.append(0, np.cumsum(values))
    ends = np.cumsum(np.bincount(owner, minlength=owners))
    return np.diff(upto[ends], prepend=0)


_DOCUMENT = ["doc_id", "groups_sha256", "units", "repeats", "n_a", "n_b", "n_groups", "n_links"]
_BLOCK = ("block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, units binary, repeats binary, "
          "sizes binary, links binary, times binary, bucket int, codes binary, seen binary")


def _batch(schema: pa.Schema, rows: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * rows), f.type) for f in schema], schema=schema)


def _aligned_blocks(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(_BLOCK)])

    def of_batches(batches):
        aligner, serial, part = Aligner(*shared.value), count(), TaskContext.get().partitionId() << 32
        known, words, schema = Numbered(aligner.words, REMEMBERED), Words(), None
        block = Block(part + next(serial), words)
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("doc_id"), *_FIELDS])
            for low in range(0, batch.num_rows, 200):
                rows = batch.slice(low, 200)
                bodies = rows.column("text").to_pylist()
                numbers = known.numbers(map(aligner.split, bodies))
                words.take(known.made)
                for doc_id, text, found in zip(rows.column("doc_id").to_pylist(), bodies, numbers):
                    block.add(doc_id, found)
                    block.size += len(text or "")
                    if block.size >= BLOCK:
                        yield from block.rows(schema)
                        block = Block(part + next(serial), words)
                if known.full():
                    # A block's words keep their numbers until it ends.
                    if block.documents:
                        yield from block.rows(schema)
                    known.forget()
                    words = Words()
                    block = Block(part + next(serial), words)
        if block.documents:
            yield from block.rows(schema)

    return docs.select("doc_id", "text").mapInArrow(of_batches, result)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_FIELDS = [pa.field(name, _ARROW[kind]) for name, kind in (field.split() for field in _BLOCK.split(", "))]


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of each key that differs from level to level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Gives each of ``n`` different keys its own place from 0 to ``n - 1``, and knows any other key as foreign.

    Level by level, keys that meet no other in a table twice their number keep their cell; the others go on.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables, rest, placed = [], keys, 0
        while len(rest):
            cell = (_mixed(rest, len(self.tables)) % np.uint64(2 * len(rest))).astype(np.int64)
            alone = np.bincount(cell)[cell] == 1
            table = np.full(2 * len(rest), -1, np.int32)
            table[cell[alone]] = placed + np.arange(alone.sum())
            self.tables.append(table)
            placed, rest = placed + int(alone.sum()), rest[~alone]
        self.keys = np.empty_like(keys)
        self.keys[self._place(keys)] = keys

    def _place(self, keys: np.ndarray) -> np.ndarray:
        place = np.full(len(keys), -1, np.int64)
        for level, table in enumerate(self.tables):
            open_ = np.flatnonzero(place < 0)
            place[open_] = table[(_mixed(keys[open_], level) % np.uint64(len(table))).astype(np.int64)]
        return place

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; raises KeyError for a foreign one."""
        place = self._place(keys)
        if (place < 0).any() or (self.keys[place] != keys).any():
            raise KeyError("a pair was not there when the hash was made")
        return place

    def packed(self) -> dict[str, list]:
        """The hash as a row's columns."""
        return {"levels": [[len(table) for table in self.tables]], "cells": [b"".join(t.tobytes() for t in self.tables)],
                "keys": [self.keys.tobytes()]}

    @classmethod
    def unpacked(cls, row: pa.Table) -> PerfectHash:
        found = cls.__new__(cls)
        ends = np.cumsum(row.column("levels")[0].as_py(), dtype=np.int64)
        found.tables = np.split(_numbers(row.column("cells")[0], np.int32), ends[:-1]) if len(ends) else []
        found.keys = _numbers(row.column("keys")[0])
        return found


def _numbers(value, kind=np.int64) -> np.ndarray:
    return np.frombuffer(value.as_py(), kind)


def _tree(parts: DataFrame, chunks: int, merge, schema: str) -> DataFrame:
    """One row per bucket, merged from those of up to ``TOGETHER`` chunks at a time."""
    while True:
        parts = parts.groupBy("bucket", "chunk").applyInArrow(merge, schema)
        if chunks == 1:
            return parts
        chunks = -(-chunks // TOGETHER)
        parts = parts.withColumn("chunk", F.col("chunk") % chunks)


def _merged_codes(rows: pa.Table) -> pa.Table:
    codes = np.unique(np.concatenate([_numbers(value) for value in rows.column("codes")]))
    return rows.select(["bucket", "chunk"]).slice(0, 1).append_column("codes", pa.array([codes.tobytes()], pa.binary()))


def _added_counts(rows: pa.Table) -> pa.Table:
    counts = _numbers(rows.column("counts")[0]).copy()
    for value in rows.column("counts")[1:]:
        counts += _numbers(value)
    return rows.select(["bucket", "chunk"]).slice(0, 1).append_column("counts", pa.array([counts.tobytes()], pa.binary()))


def _hashed(rows: pa.Table) -> pa.Table:
    packed = PerfectHash(_numbers(rows.column("codes")[0])).packed()
    return pa.table({"bucket": rows.column("bucket"), "levels": pa.array(packed["levels"], pa.list_(pa.int64())),
                     "cells": pa.array(packed["cells"], pa.binary()), "keys": pa.array(packed["keys"], pa.binary())})


def _counted(asked: pa.Table, bucket: pa.Table) -> pa.Table:
    """A dense vector of the documents of a chunk that hold each pair."""
    hashed = PerfectHash.unpacked(bucket)
    counts = np.zeros(len(hashed.keys), np.int64)
    for codes, seen in zip(asked.column("codes"), asked.column("seen")):
        counts[hashed.places(_numbers(codes))] += _numbers(seen)
    # A chunk that asks nothing of this bucket adds nothing to it.
    return asked.select(["bucket", "chunk"]).slice(0, 1).append_column(
        "counts", pa.array([counts.tobytes()] * min(1, asked.num_rows), pa.binary()))


def _answered(asked: pa.Table, bucket: pa.Table) -> pa.Table:
    """The counts of each block's pairs, and which are the highest of their first-tokenizer number."""
    hashed, counts = PerfectHash.unpacked(bucket), _numbers(bucket.column("counts")[0])
    owner = hashed.keys >> 32
    highest = np.zeros(int(owner.max()) + 1, np.int64)
    np.maximum.at(highest, owner, counts)
    best = counts == highest[owner]
    places = [hashed.places(_numbers(codes)) for codes in asked.column("codes")]
    return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"),
                     "counts": pa.array([counts[p].tobytes() for p in places], pa.binary()),
                     "best": pa.array([best[p].tobytes() for p in places], pa.binary())})


def _summed(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document of a block with the counts of its links."""
    answers = answers.sort_by("bucket")
    counts = np.concatenate([np.empty(0, np.int64), *map(_numbers, answers.column("counts"))])
    best = np.concatenate([np.empty(0, bool), *(_numbers(value, bool) for value in answers.column("best"))])
    words = rows.filter(pc.is_valid(rows.column("sizes")))
    documents = rows.filter(pc.is_null(rows.column("sizes")))
    ends = np.append(0, np.cumsum(_numbers(words.column("sizes")[0])))
    links, times = _numbers(words.column("links")[0], np.int32), _numbers(words.column("times")[0])
    sums = []
    for value in (best, counts):
        upto = np.append(0, np.cumsum(value[links] * times))
        word = upto[ends[1:]] - upto[ends[:-1]]
        sums.append([int(word[_numbers(units, np.int32)] @ _numbers(repeats))
                     for units, repeats in zip(documents.column("units"), documents.column("repeats"))])
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(sums[0], pa.int64())).append_column(
        "count_sum", pa.array(sums[1], pa.int64())).append_column("groups_sha256", documents.column("groups_sha256"))


def aligned_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How the tokens of each document by two tokenizers correspond.

    ``first_path`` names a byte-level tokenizer, ``second_path`` a SentencePiece model that puts a space before a
    text; the first one encodes that space too.  Returns one row per row of ``docs`` (doc_id, text): doc_id,
    n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is in as many documents as any pair of
    the same first token), count_sum (of the links' numbers of documents) and groups_sha256, a digest of all
    groups.  Null and empty texts, and those that either tokenizer cannot give back, have no tokens: zeros and an
    empty digest.  A row repeated counts as often as it is there; no rows give no rows.
    """
    with open(second_path, "rb") as file:
        model = file.read()
    rows = stored(_aligned_blocks(docs, tokenizer_text(first_path), model), "alignment")
    chunks = max(1, -(-rows.filter("sizes is not null").count() // TOGETHER))
    chunk = F.pmod(F.xxhash64("block"), F.lit(chunks)).cast("int").alias("chunk")
    asked = rows.filter("codes is not null").select("block", "bucket", chunk, "codes", "seen")

    codes = _tree(asked.select("bucket", "chunk", "codes"), chunks, _merged_codes, "bucket int, chunk int, codes binary")
    hashes = stored(codes.groupBy("bucket").applyInArrow(
        _hashed, "bucket int, levels array<long>, cells binary, keys binary"), "alignment")

    def with_buckets(buckets: DataFrame, work, schema: str) -> DataFrame:
        everywhere = buckets.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        return asked.groupBy("bucket", "chunk").cogroup(everywhere.groupBy("bucket", "chunk")).applyInArrow(work, schema)

    vectors = "bucket int, chunk int, counts binary"
    counts = _tree(stored(with_buckets(hashes, _counted, vectors), "alignment"), chunks, _added_counts, vectors)
    answers = with_buckets(hashes.join(counts.select("bucket", "counts"), "bucket"), _answered,
                           "block long, bucket int, counts binary, best binary")
    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")])
    return rows.filter("codes is null").groupBy("block").cogroup(
        answers.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(_summed, result)
