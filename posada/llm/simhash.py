"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

import itertools
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.llm.common import ascii_lower, ship, stored
from posada.llm.components import connected_components

#: Bytes of text whose words are held at once.
BLOCK = 1 << 20
#: Distinct fingerprints that may share one block key before the key is made longer.
CROWD = 1000
_SPACE = re.compile(rb"[\x20\x09-\x0d]")

ship(__name__)


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of about :data:`BLOCK` bytes."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + BLOCK)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A bit is set when over half of the shingles' XXH64 hashes (seed 42) have it, repeats
    included.  A text shorter than a shingle is one shingle; one without words gives zero.
    """
    total, ones, tail = 0, np.zeros(64, np.int64), []
    for words in _word_blocks(ascii_lower(text or "").encode("utf-8", "surrogatepass")):
        words = tail + words
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = b"".join([xxhash.xxh64_digest(run, 42) for run in runs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes) // 8
        tail = words[max(0, len(words) - shingle + 1):]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42) if tail else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row (doc_id, text_hash, fingerprint) per document; the fingerprint is a signed long."""
    def of_batches(batches):
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            marks = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), marks],
                                             ["doc_id", "text_hash", "fingerprint"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("text_hash", T.LongType()), T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(of_batches, schema)


def _block_masks(bits: range, blocks: int, equal: int) -> list[int]:
    """Masks of every choice of ``equal`` out of ``blocks`` nearly even blocks of the given bits."""
    cuts = [bits.start + len(bits) * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [sum(choice) for choice in itertools.combinations(parts, equal)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keyed(marks: DataFrame, masks: list[int], *within: str) -> DataFrame:
    """A row per fingerprint and mask, with the masked value as join key."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("mark").bitwiseAND(F.lit(_signed(m))).alias("value"))
                     for i, m in enumerate(masks)])
    return marks.select(*within, "mark", F.explode(keys).alias("k")).select(*within, "mark", "k.mask", "k.value")


def _joined(keyed: DataFrame, on: list[str], distance: int) -> DataFrame:
    other = keyed.withColumnRenamed("mark", "other")
    near: Column = F.bit_count(F.col("mark").bitwiseXOR(F.col("other"))) <= distance
    return keyed.join(other, on).filter(F.col("mark") < F.col("other")).filter(near).select("mark", "other")


def links(marks: DataFrame, distance: int = 3, blocks: int | None = None, crowd: int = CROWD) -> DataFrame:
    """All pairs (mark, other) of distinct fingerprints that differ in at most ``distance`` bits.

    The 64 bits are cut into twice as many blocks as a pair may have differing bits.  Such a pair
    agrees on at least half of the blocks, so fingerprints are joined on every choice of half the
    blocks, about 32 bits, and the pairs' distance is then checked.  Where over ``crowd``
    fingerprints share a key, they are joined on keys of about 48 bits instead, which few distinct
    fingerprints can share; no pair is lost, as it agrees on these for some choice too.
    """
    blocks = blocks or max(2, 2 * distance)
    marks = marks.select("mark").filter("mark IS NOT NULL").distinct()
    keyed = _keyed(marks, _block_masks(range(64), blocks, blocks - distance))
    crowded = stored(keyed.groupBy("mask", "value").count().filter(F.col("count") > crowd), "simhash")
    crowded = crowded.select("mask", "value")
    pairs = _joined(keyed.join(crowded, ["mask", "value"], "left_anti"), ["mask", "value"], distance)
    if not crowded.isEmpty():
        fine = distance + 9
        members = keyed.join(crowded, ["mask", "value"], "left_semi").select("mark").distinct()
        pairs = pairs.union(_joined(_keyed(members, _block_masks(range(64), fine, fine - distance)),
                                    ["mask", "value"], distance))
    return pairs.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, text_hash, fingerprint, component, component_id) with one row per row of
    ``docs``, which needs the columns doc_id and text.  ``component`` is the group's least
    fingerprint and ``component_id`` its least doc_id.  Null and empty texts have fingerprint
    zero and form one group; a null doc_id stays null and never names a group unless the group
    has no other; repeated rows stay repeated; an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle), "simhash")
    marks = rows.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("first_id"))
    marks = stored(marks, "simhash")
    linked = connected_components(links(marks, distance).toDF("a", "b"))
    linked = marks.join(linked.withColumnRenamed("node", "mark"), "mark", "left").select(
        "mark", F.coalesce("component", "mark").alias("component"), "first_id")
    linked = stored(linked, "simhash")
    groups = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash")
    named = stored(linked.select("mark", "component").join(groups, "component"), "simhash")
    return rows.join(named.withColumnRenamed("mark", "fingerprint"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the least doc_id.

    Of several texts under that doc_id the one with the least hash stays, and of repeated rows
    one.  A row without doc_id stays only when no row of its group has one.  All columns are kept.
    """
    found = near_duplicates(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    stay = found.groupBy("component").agg(F.min(order).alias("stays")).select(
        F.col("stays.doc_id").alias("stay_id"), F.col("stays.text_hash").alias("stay_hash"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kept = row.join(stay, F.col("doc.doc_id").eqNullSafe(F.col("stay_id")) &
                    (F.xxhash64("doc.text") == F.col("stay_hash")))
    return kept.dropDuplicates(["stay_id", "stay_hash"]).select("doc.*")
