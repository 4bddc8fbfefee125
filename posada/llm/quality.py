"""Quality scores by a vote of the nearest labelled documents in a latent space."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.llm.common import bounded_sample, ship

#: Most labelled documents that vote.
MAX_LABELLED = 6000
#: Word shapes and words are hashed to so many columns; the latent space keeps so many directions of each.
SHAPES, WORDS, DIRECTIONS = 1024, 4096, 32
COLUMNS = SHAPES + WORDS
#: Steps of the iteration that finds the leading directions.
STEPS = 12
#: Documents that vote on each one, and the power of their cosine that weighs the vote.
NEIGHBOURS, POWER = 15, 8
#: Documents scored at once.
BLOCK = 256
_KINDS = bytes(32 if c <= 32 else 97 if c >= 128 or 97 <= c <= 122 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c
               for c in range(256))
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_RUN = re.compile(rb"(.)\1+")

ship(__name__)


def text_vector(text: str | None) -> np.ndarray:
    """What the words of a text look like and which they are, as square roots of shares.

    The first :data:`SHAPES` columns hold word shapes: ``a`` for small letters, ``A`` for capitals and
    ``0`` for digits, each run once.  One of them holds the share of words that repeat the word before.
    The other columns hold the words themselves, without case and punctuation.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    vector = np.zeros(COLUMNS, np.float32)
    if words:
        kinds = data.translate(_KINDS)
        for letter in (b"a", b"A", b"0"):
            for times in (16, 4, 2, 2):
                kinds = kinds.replace(letter * times, letter)
        for shape, count in Counter(kinds.split()).items():
            vector[1 + zlib.crc32(_RUN.sub(rb"\1", shape)) % (SHAPES - 1)] += count
        vector[0] = sum(map(eq, words, words[1:]))
        vector[:SHAPES] /= len(words)
    known = Counter((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    if known:
        places = np.fromiter(map(zlib.crc32, known), np.int64, len(known)) % WORDS
        vector[SHAPES:] = np.bincount(places, np.fromiter(known.values(), float, len(known)), WORDS) / known.total()
    return np.sqrt(vector)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _directions(rows: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration."""
    basis = np.random.default_rng(0).normal(size=(rows.shape[1], DIRECTIONS + 8)).astype(np.float32)
    for _ in range(STEPS):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    seen = rows @ basis
    _, turn = np.linalg.eigh((seen.T @ seen).astype(np.float64))
    return basis @ turn[:, ::-1][:, :DIRECTIONS]


def places(vectors: np.ndarray, project: list[np.ndarray]) -> np.ndarray:
    """Where texts lie in the latent space; their words and the shapes of these weigh the same."""
    shapes, words = project
    return _unit(np.hstack([_unit(vectors[:, :SHAPES] @ shapes), _unit(vectors[:, SHAPES:] @ words)]))


def fit(vectors: np.ndarray, labels: np.ndarray) -> dict:
    """The latent space of the labelled documents and their places in it.

    Columns are weighted by how rare they are; the space is spanned by the leading singular vectors
    of the shapes and by those of the words.
    """
    if not len(vectors):
        return {"project": [np.zeros((n, 1), np.float32) for n in (SHAPES, WORDS)], "places": np.zeros((1, 2), np.float32),
                "labels": np.array([0.5], np.float32)}
    project = []
    for part in (vectors[:, :SHAPES], vectors[:, SHAPES:]):
        rarity = np.log1p(len(part) / (1 + (part > 0).sum(0))).astype(np.float32)
        project.append((rarity[:, None] * _directions(part * rarity)).astype(np.float32))
    return {"project": project, "places": places(vectors, project), "labels": labels.astype(np.float32)}


def vote(vectors: np.ndarray, model: dict) -> np.ndarray:
    """The mean label of the nearest labelled documents, weighted by cosine; their mean without any."""
    cosines = places(vectors, model["project"]) @ model["places"].T
    k = min(NEIGHBOURS, cosines.shape[1])
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** POWER
    mean = float(model["labels"].mean())
    return ((weights * model["labels"][near]).sum(1) + 1e-9 * mean) / (weights.sum(1) + 1e-9)


def train(docs: DataFrame, examples: DataFrame) -> dict:
    """Fits the voters to up to :data:`MAX_LABELLED` of ``examples`` (doc_id, label) with texts in ``docs``."""
    examples = examples.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = bounded_sample(examples, "doc_id", MAX_LABELLED)

    def of_batches(batches):
        for batch in batches:
            vectors = [text_vector(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([np.flatnonzero(v).astype(np.int32).tobytes() for v in vectors], pa.binary()),
                 pa.array([v[v > 0].tobytes() for v in vectors], pa.binary())], ["label", "at", "size"])

    found = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("label").cast("int").alias("label"), "text")
    rows = found.mapInArrow(of_batches, "label int, at binary, size binary").collect()
    vectors = np.zeros((len(rows), COLUMNS), np.float32)
    for i, row in enumerate(rows):
        vectors[i, np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["size"], np.float32)
    return fit(vectors, np.array([row.label for row in rows]))


def scored(docs: DataFrame, model: dict, *keep: str) -> DataFrame:
    """The columns ``keep`` and a last column, the score from 0 to 1, of every document.

    Only the whole text counts.  Null and empty texts get the labelled documents' mean; repeated
    rows are scored alike; an empty table gives no rows.
    """
    names = [f"c{i}" for i in range(len(keep))] + ["score"]
    schema = T.StructType([T.StructField(n, docs.schema[c].dataType) for n, c in zip(names, keep)] +
                          [T.StructField("score", T.DoubleType())])

    def of_batches(batches):
        for batch in batches:
            texts, scores = batch.column("text_read"), []
            for start in range(0, len(texts), BLOCK):
                vectors = [text_vector(t.as_py()) for t in texts[start:start + BLOCK]]
                scores.append(vote(np.stack(vectors), model))
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names)

    read = docs.select(*[F.col(f"`{c}`").alias(n) for n, c in zip(names, keep)], F.col("text").alias("text_read"))
    return read.mapInArrow(of_batches, schema)
