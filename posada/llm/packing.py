"""Packing of a corpus into training sequences whose tokens keep a given mixture of sources.

Every source is a queue of its documents' tokens.  In each round of a deficit round-robin a queue
earns its share of one sequence and sends the whole grains that its balance covers; the rest of the
balance is carried to the next round.  The rounds follow one another without gaps and are cut into
sequences, so only the last sequence of a corpus is not full.

What a queue has sent after r rounds depends on r and its share alone.  So a task finds the place of
its own tokens from the queues' lengths, and balances carry over from task to task without any of
them waiting for another.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.llm.common import ship, stored
from posada.llm.tokens import Numbered, WordEncoder, lower_case_words, packed_ids, tokenizer_text

#: Tokens of a full sequence.
WINDOW = 2048
#: Tokens that a queue sends at least, which is how far its part of a sequence may be off.
GRAIN = 128
#: Sources with a smaller part of all characters share one queue, so there are 1,001 queues at most.
OWN_QUEUE = 0.001
#: Follows each document.
END = 1
#: Shares are counted in this part of a token.
_BITS = 16

ship(__name__)


class Rounds:
    """Which token of which queue goes to which place of the packed corpus."""

    def __init__(self, totals: list[int], weights: list[float], window: int, grain: int) -> None:
        self.total, self.grain = np.array(totals, np.int64), grain
        shares = np.array(weights) / sum(weights)
        self.quantum = np.maximum(1, np.rint(shares * window * (1 << _BITS))).astype(np.int64)
        #: The round in which each queue runs out.
        self.last = -(-(self.total << _BITS) // self.quantum)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens sent after each of ``rounds``, a column for each queue."""
        rounds = np.minimum(rounds[:, None], self.last)
        covered = (rounds * self.quantum >> _BITS) // self.grain * self.grain
        return np.where(rounds == self.last, self.total, covered)

    def places(self, queue: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens ``start`` to ``stop`` of a queue as runs: the first token of each run, and its place."""
        grains = np.arange(start // self.grain, -(-stop // self.grain))
        first = np.maximum(grains * self.grain, start)
        rounds = np.minimum(self.last[queue], -(-((grains + 1) * self.grain << _BITS) // self.quantum[queue]))
        before = self.sent(rounds - 1)
        place = self.sent(rounds)[:, :queue].sum(1) + before[:, queue:].sum(1) + first - before[:, queue]
        new = np.diff(place - first, prepend=-1 - first[0]) != 0
        return first[new], place[new]


def cut(first: np.ndarray, place: np.ndarray, stop: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and place of the pieces that runs up to ``stop`` fall into at the ends of sequences."""
    length = np.diff(first, append=stop)
    pieces = (place + length - 1) // window - place // window + 1
    run = np.repeat(np.arange(len(first)), pieces)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.where(nth == 0, place[run], (place[run] // window + nth) * window)
    start = first[run] + at - place[run]
    return start, np.minimum(length[run] - (at - place[run]), window - at % window), at


def divided(rounds: Rounds, queue: np.ndarray, begin: np.ndarray, size: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The pieces of documents that begin at given tokens of their queues: document, start in it, length and place.

    Documents that follow one another in a queue are placed together.
    """
    order = np.lexsort((begin, queue))
    queue, begin, end = queue[order], begin[order], (begin + size)[order]
    apart = np.flatnonzero((np.diff(queue) != 0) | (begin[1:] != end[:-1])) + 1
    found = []
    for a, b in pairwise([0, *apart.tolist(), len(order)]):
        low, stop = int(begin[a]), int(end[b - 1])
        step = 1024 * rounds.grain
        runs = [rounds.places(int(queue[a]), at, min(stop, at + step)) for at in range(low, stop, step)]
        first, place = map(np.concatenate, zip(*runs))
        new = np.diff(place - first, prepend=-1 - first[0]) != 0
        start, _, place = cut(first[new], place[new], stop, window)
        first = np.union1d(start, begin[a:b])
        piece = np.searchsorted(start, first, "right") - 1
        of = a + np.searchsorted(begin[a:b], first, "right") - 1
        found.append((order[of], first - begin[of], np.diff(first, append=stop), place[piece] + first - start[piece]))
    of, *columns = map(np.concatenate, zip(*found))
    by_document = np.argsort(of, kind="stable")
    return of[by_document], *(column[by_document] for column in columns)


def _large_sources(docs: DataFrame) -> list[str | None]:
    size = F.sum(F.length(F.coalesce("text", F.lit(""))) + 1)
    sizes = stored(docs.groupBy("source").agg(size.alias("size")), "packing")
    whole = sizes.agg(F.sum("size")).first()[0] or 0
    return [row[0] for row in sizes.filter(F.col("size") >= whole * OWN_QUEUE).orderBy("source").collect()]


def _encoded(docs: DataFrame, definition: str, sources: list[str | None]) -> DataFrame:
    """Every document's tokens, and their place among those of the same task and queue."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    queues = {source: i for i, source in enumerate(sources)}

    def of_batches(batches):
        words = Numbered(WordEncoder(shared.value))
        part, before, end = TaskContext.get().partitionId(), [0] * (len(queues) + 1), packed_ids([END])
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                queue, starts, found = [], [], []
                if words.full():
                    words.forget()
                numbers = words.numbers(lower_case_words(text or "") for text in rows.column("text").to_pylist())
                for text, source in zip(numbers, rows.column("source").to_pylist()):
                    found.append(b"".join(map(words.made.__getitem__, text)) + end)
                    queue.append(queues.get(source, len(queues)))
                    starts.append(before[queue[-1]])
                    before[queue[-1]] += len(found[-1]) // 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("source"), pa.array([part] * len(found), pa.int32()),
                     pa.array(queue, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(ids) // 4 for ids in found], pa.int64()), pa.array(found, pa.binary())],
                    ["doc_id", "source", "part", "queue", "start", "doc_tokens", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "text").mapInArrow(
        of_batches, f"doc_id {kind}, source string, part int, queue int, start long, doc_tokens long, tokens binary")


def packed(docs: DataFrame, tokenizer_path: str, targets: dict[str | None, float] | None = None,
           window: int = WINDOW, grain: int = GRAIN) -> DataFrame:
    """All documents as pieces of sequences of ``window`` tokens.

    ``docs`` needs the columns doc_id, source and text.  Returns one row (doc_id, source, start,
    length, tokens, doc_tokens, sequence_id, offset) per piece: ``tokens`` holds the piece as
    32-bit little-endian numbers, ``start`` is its place in its document, ``offset`` that in its sequence.
    ``targets`` gives sources other weights than their number of tokens; once a source has run out, the
    others share its part.  A null text is empty, and an empty one is its end mark alone; repeated rows
    are packed as often as they are there; no rows give no rows.
    """
    sources = _large_sources(docs)
    rows = stored(_encoded(docs, tokenizer_text(tokenizer_path), sources), "packing")
    sums = stored(rows.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("size")), "packing")
    totals = dict(sums.groupBy("queue").agg(F.sum("size")).collect())
    sizes = [totals.get(i, 0) for i in range(len(sources) + 1)]
    whole = max(1, sum(sizes))
    weights = [(targets or {}).get(source, size / whole) for source, size in zip([*sources, object()], sizes)]
    rounds = Rounds(sizes, weights if sum(weights) else [1.0] * len(sizes), window, grain)

    earlier = F.sum("size").over(Window.partitionBy("queue").orderBy("part")) - F.col("size")
    placed = rows.join(sums.select("part", "queue", earlier.alias("earlier")), ["part", "queue"])
    placed = placed.withColumn("start", F.col("start") + F.col("earlier")).select(
        "doc_id", "source", "queue", "start", "doc_tokens", "tokens")

    def of_batches(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                queue, begin, size = (rows.column(name).to_numpy() for name in ("queue", "start", "doc_tokens"))
                of, start, length, place = divided(rounds, queue, begin, size, window)
                data, ends = rows.column("tokens").to_pylist(), start + length
                ids = [data[i][4 * a:4 * b] for i, a, b in zip(of.tolist(), start.tolist(), ends.tolist())]
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(of), rows.column("source").take(of), pa.array(start), pa.array(length),
                     pa.array(ids, pa.binary()), rows.column("doc_tokens").take(of), pa.array(place // window),
                     pa.array(place % window)], result.names)

    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "source string, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")])
    return placed.mapInArrow(of_batches, result)
