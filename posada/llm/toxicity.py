"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.llm.common import bounded_sample, ship

#: Most confirmed toxic and most unlabelled texts that the classifier is fitted on.
MAX_POSITIVE = 3000
MAX_UNLABELLED = 9000
#: Words are hashed to this many numbers; a power of two.
WORD_NUMBERS = 1 << 20
#: Beginnings of so many letters count as words of their own, which covers endings not seen before.
BEGINNINGS = range(4, 9)
#: Words used by the classifier: in this many toxic texts at least, and this many times as
#: frequent among them as among unlabelled ones.
MIN_TEXTS, MIN_LIFT = 3, 6.0
STEPS, RATE, DECAY = 400, 0.1, 1e-4

ship(__name__)


def word_numbers(text: str | None) -> np.ndarray:
    """The distinct words of a text and their beginnings, as sorted numbers.

    Words are lower-cased and lose their outer punctuation.
    """
    words = {word.strip(string.punctuation) for word in set((text or "").lower().split())} - {""}
    words |= {word[:length] + "*" for word in words for length in BEGINNINGS if len(word) > length}
    found = {zlib.crc32(word.encode("utf-8", "surrogatepass")) & (WORD_NUMBERS - 1) for word in words}
    return np.array(sorted(found), np.int32)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Word numbers (sorted), their weights and the bias of a logistic classifier.

    Minimises the non-negative positive-unlabelled risk: ``prior`` times the loss of the positive
    texts as positives, plus the loss of the unlabelled texts as negatives less the share of it that
    positives among them cause.  Where that difference would fall below zero, which only
    overfitting can bring about, the step undoes it instead of following it.
    """
    count = lambda texts: np.bincount(np.concatenate(texts), minlength=WORD_NUMBERS) if texts else np.zeros(WORD_NUMBERS)
    if not positive or not unlabelled:
        return np.array([], np.int32), np.array([]), -20.0
    toxic, other = count(positive), count(unlabelled)
    lift = (toxic / len(positive)) / ((other + 1) / (len(unlabelled) + 1))
    known = np.flatnonzero((toxic >= min(MIN_TEXTS, len(positive))) & (lift >= MIN_LIFT)).astype(np.int32)

    def cells(texts):
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        number = np.concatenate(texts)
        place = np.searchsorted(known, number)
        there = (place < len(known)) & (known[np.minimum(place, len(known) - 1)] == number) if len(known) else place < 0
        return row[there], place[there], len(texts)

    groups = cells(positive), cells(unlabelled)
    weights = np.zeros(len(known) + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    weights[-1] = np.log(prior / (1 - prior))

    def toxic_chance(group):
        row, place, n = group
        return 1 / (1 + np.exp(-(np.bincount(row, weights[place], n) + weights[-1])))

    def slope(group, each):
        row, place, n = group
        return np.append(np.bincount(place, each[row], len(known)), each.sum()) / n

    for step in range(1, STEPS + 1):
        p, u = map(toxic_chance, groups)
        negative = np.mean(-np.log1p(-np.minimum(u, 1 - 1e-12))) - prior * np.mean(-np.log1p(-np.minimum(p, 1 - 1e-12)))
        as_negative = slope(groups[1], u) - prior * slope(groups[0], p)
        change = prior * slope(groups[0], p - 1) + as_negative if negative >= 0 else -as_negative
        change[:-1] += DECAY * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * change, 0.999 * spread + 0.001 * change ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return known, weights[:-1], float(weights[-1])


def score(text: str | None, known: np.ndarray, weights: np.ndarray, bias: float) -> float:
    """How likely a text is toxic, from 0 to 1."""
    found = np.intersect1d(word_numbers(text), known, assume_unique=True)
    return float(1 / (1 + np.exp(-(weights[np.searchsorted(known, found)].sum() + bias))))


def _numbers_of(docs: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """The word numbers of the texts of a bounded set of documents."""
    def of_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([word_numbers(t.as_py()) for t in batch.column("text")], pa.list_(pa.int32()))], ["numbers"])

    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text")
    return [np.array(r.numbers, np.int32) for r in texts.mapInArrow(of_batches, "numbers array<int>").collect()]


def train(docs: DataFrame, examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fits the classifier to ``examples`` (doc_id, label) and to texts of ``docs`` taken as unlabelled.

    The share of toxic texts among the examples is the class prior; beyond it only those with
    label 1 are used.  At most :data:`MAX_POSITIVE` and :data:`MAX_UNLABELLED` texts are read.
    """
    examples = examples.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    prior = examples.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    positive = _numbers_of(docs, bounded_sample(examples.filter("label = 1").select("doc_id").distinct(), "doc_id", MAX_POSITIVE))
    unlabelled = _numbers_of(docs, bounded_sample(docs.select("doc_id"), "doc_id", MAX_UNLABELLED))
    return fit(positive, unlabelled, min(max(prior, 1e-6), 0.5))


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """One row (doc_id, score) per document, from its whole text alone.

    Null and empty texts get the score of a text without known words; repeated rows are scored
    alike; an empty table gives no rows.
    """
    def of_batches(batches):
        for batch in batches:
            scores = pa.array([score(t.as_py(), *model) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)
