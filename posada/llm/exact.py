"""Exact duplicates of whole documents, found through recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.common import ascii_lower_column, stored

#: A chunk ends after the first full stop or line end past 512 characters, and at 4,096 at most.
CHUNK = r"(?s).{512,4096}?(?<=[.\n])|.{1,4096}"


class IdentifierClash(RuntimeError):
    """Two different chunks have the same 128-bit identifier."""


def _identifier(chunk: Column) -> Column:
    """Two hashes with seeds of their own, so that chunks with one of them in common still differ."""
    return F.struct(F.xxhash64(chunk).alias("a"), F.xxhash64(F.lit("second half"), chunk).alias("b"))


def recipes(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text_sha256, recipe) per document.

    The recipe is the ordered list of the identifiers of the chunks of the text, whose A-Z are
    lower-cased first.  Null counts as the empty text, whose recipe is empty.
    """
    text = docs.select("doc_id", ascii_lower_column(F.col("text")).alias("body"))
    chunks = F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0))
    return text.select("doc_id", F.sha2("body", 256).alias("text_sha256"),
                       F.transform(chunks, _identifier).alias("recipe"))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Every different chunk (a, b, chunk) of the documents with its identifier, once."""
    body = ascii_lower_column(F.col("text"))
    chunks = docs.select(F.explode(F.regexp_extract_all(body, F.lit(CHUNK), F.lit(0))).alias("chunk"))
    return chunks.select(_identifier(F.col("chunk")).alias("id"), "chunk").select("id.a", "id.b", "chunk").distinct()


def verify_identifiers(dictionary: DataFrame) -> None:
    """Raises :class:`IdentifierClash` if one identifier stands for two different chunks."""
    clash = dictionary.groupBy("a", "b").count().filter(F.col("count") > 1)
    if not clash.isEmpty():
        raise IdentifierClash("two different chunks share an identifier; their documents cannot be compared by it")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents whose texts are identical after lower-casing A-Z.

    ``docs`` needs the columns doc_id and text.  Returns one row (doc_id, keep_id, group_size,
    kept, text_sha256) per row of ``docs``: the row with the largest doc_id of a group stays.
    Each different chunk moves once, to verify that its identifier is its own; after that only
    recipes move.  Null texts equal empty ones.  A null doc_id is less than any other, and a row
    repeated under the largest doc_id is kept as often as it is there.  No rows give no rows.
    """
    verify_identifiers(chunk_dictionary(docs))
    rows = stored(recipes(docs), "exact")
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.filter("group_size > 1"), "exact")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "recipe", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
