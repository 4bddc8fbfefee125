"""Table layouts for the usual filters: partitions by a low-cardinality column, sorted files.

Writing bookings partitioned by status and sorted by check-in inside each partition lets a
status filter skip whole folders and a check-in range skip row groups by their min/max
statistics.  The rows themselves do not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def folder_value(value: Column) -> Column:
    """The folder name part for a value of a partition column: ``=value``, or ``null``."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def clustered_write(df: DataFrame, folder: str, partition_by: list[str], sort_by: list[str],
                    files_per_partition: int | None = None) -> None:
    """Writes ``df`` partitioned by ``partition_by`` and range-clustered by ``sort_by``.

    Rows are range-partitioned on (partition columns, sort columns) so each task writes a
    contiguous slice of one partition, then sorted within tasks; every file covers a narrow
    range of the sort key.  Folders are named by encoded copies of the partition columns, since a
    folder name cannot tell an empty text from null; the columns themselves stay in the files.
    Without ``files_per_partition`` the size of the data sets the number of ranges.
    """
    keys = [F.col(c) for c in partition_by + sort_by]
    ranges = [files_per_partition] if files_per_partition else []
    laid = df.repartitionByRange(*ranges, *keys).sortWithinPartitions(*keys)
    laid = laid.withColumns({f"in_{c}": folder_value(F.col(c)) for c in partition_by})
    (laid.write.mode("errorifexists").partitionBy(*[f"in_{c}" for c in partition_by])
     .option("parquet.bloom.filter.enabled#id", "true").parquet(folder))


def read_clustered(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The written table read back with its columns in the original order."""
    return spark.read.parquet(folder).select(*columns)
