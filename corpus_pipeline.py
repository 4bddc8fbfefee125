"""Turns a table of raw documents into token sequences for training a language model.

Low-quality documents go first, then lines that repeat earlier ones, then near duplicates.  What is
left is sampled to a mixture of sources, languages and topics, and encoded.  Each stage takes
(spark, docs, folder) and returns the documents that it keeps, with their columns; the last
returns the encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import lines, mixing, pieces, quality, queries, simhash
from posada.llm.common import stored
from posada.session import apply_conf
from posada.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their nearest labelled neighbours vote good, by the threshold of the quality scores."""
    model = queries.quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    kept = quality.scored(docs, model, *docs.columns).filter(F.col("score") >= queries.THRESHOLD)
    return kept.drop("score").toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; one that only repeats is left empty."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; all empty ones are such a group."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which rare sources, languages and topics weigh more than before.

    Each document is taken once at most, so values that need copies stay below their targets.
    """
    return mixing.mixed(docs).filter("sampled").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as numbers of SentencePiece pieces."""
    return pieces.encode_documents(docs, pieces.load(queries.default_model()))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each written before the next reads it."""
    apply_conf(spark)
    pieces.load(queries.default_model())  # a missing model shows now, not after all other work
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
