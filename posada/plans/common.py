"""Shared pieces of the runnable jobs: table loading and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.session import apply_conf, run_folder
from posada.sources.tables import read_table


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named stored tables of a folder, under their declared schemas."""
    apply_conf(spark)
    return [read_table(spark, root, n) for n in names]


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for this run's written tables."""
    return run_folder(spark, job)


def write_and_read(df: DataFrame, folder: str, partition_by=None) -> DataFrame:
    """Writes ``df`` as Parquet and returns the written table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder) if not partition_by else \
        df.sparkSession.read.parquet(folder)


def validated_calls(api_requests: DataFrame, folder: str) -> DataFrame:
    """The distinct write calls, validated once and written, read back for every later use.

    Writing them first keeps later filters on ``valid`` from being pushed into the JSON
    parsing (which would parse each body again for every predicate).
    """
    from posada.operators.validation import validated_requests

    return write_and_read(validated_requests(api_requests), folder)
