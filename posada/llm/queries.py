"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import (alignment, exact, licenses, lines, mixing, packing, phrases, pieces, quality, secret_spans,
                        simhash, toxicity, vectors)
from posada.session import apply_conf
from posada.sources.tables import table_path


#: A document counts as toxic, or as good, from this score on.
THRESHOLD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_conf(spark)
    return spark.read.parquet(table_path(folder, name))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document belongs to, and which one stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


#: The same groups as :func:`exact_duplicates`, over the whole text at once.
EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER g AS kept, sha256(body) AS text_sha256
FROM t WINDOW g AS (PARTITION BY body)
"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to, by its SimHash."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated lines taken out."""
    return lines.without_repeated_lines(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document belongs in a mixture of tempered shares, and its expected rate."""
    found = mixing.mixed(_table(spark, folder, "documents"))
    return found.select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "rate", "copies", "probability",
                        "sampled")


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifiers of every document, and how freely it may be reused."""
    return licenses.scan_documents(_table(spark, folder, "documents"))


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = _table(spark, folder, "documents")
    return secret_spans.scan_documents(docs, secret_spans.train(docs))


def in_fold(doc_id, folds: int, fold: int):
    """Whether a document belongs to one of ``folds`` parts that its doc_id alone decides."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _judged(found: DataFrame, held_out) -> DataFrame:
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned without the labels of a held-out third."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    examples = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs.filter(~held_out), examples)
    return _judged(toxicity.score_documents(docs, model), held_out)


def quality_model(docs: DataFrame, labels: DataFrame) -> dict:
    """The voters on quality, without the labels of a held-out quarter of the documents."""
    examples = labels.filter(~in_fold(F.col("doc_id"), 4, 2)).select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, examples)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned without the labels of a held-out quarter."""
    docs = _table(spark, folder, "documents")
    found = quality.scored(docs, quality_model(docs, _table(spark, folder, "labels")), "doc_id")
    return _judged(found.toDF("doc_id", "score"), in_fold(F.col("doc_id"), 4, 2))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return vectors.top_products(_table(spark, folder, "embeddings"), every=50, k=5)


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as SentencePiece numbers; the model is by default that in ``TOKENIZER_DIR``."""
    return pieces.encode_documents(_table(spark, folder, "documents"), pieces.load(model_path or default_model()))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return _tokenizer_file("piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of all documents in full training sequences that mix the sources evenly."""
    pieces = packing.packed(_table(spark, folder, "documents"), tokenizer_path or _tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most firmly."""
    return phrases.collocations(_table(spark, folder, "documents"), least=30, top=2000)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens by a byte-level and a SentencePiece tokenizer correspond."""
    return alignment.aligned_tokens(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"), default_model())
