"""Continuous ingestion of the activity log and hourly counts per action.

The stored table is partitioned by event date and deduplicated by id.  Each micro-batch
drops ids already stored, looking only at the date partitions the batch touches (copies of
a row share its date), and appends the rest.  Because that test also covers rows the same
batch wrote before a failure, replaying a batch after a restart adds nothing twice.  No
watermark is used, so a row is kept however late it arrives.

Hourly counts are recomputed from the stored rows for the hours a batch touched and merged
into a small counts table written as a new version per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada import schemas
from posada.sources.tables import current_version, path_exists, stream_path, write_version


#: The stored log has the date of each row as partition column.
STORED = T.StructType([*schemas.ACTIVITY_LOG.fields, T.StructField("event_date", T.DateType())])


def _touched_dates(batch: DataFrame) -> list:
    return [r[0] for r in batch.select("event_date").distinct().collect()]


def ingest_batch(batch: DataFrame, target: str) -> DataFrame:
    """Appends the batch's new rows to the target table; returns the rows that were new."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["id"]).withColumn("event_date", F.to_date("created_at"))
    dates = _touched_dates(rows)
    if path_exists(spark, target) and dates:
        stored = spark.read.schema(STORED).parquet(target).where(F.col("event_date").isin(dates)).select("id")
        rows = rows.join(stored, "id", "left_anti")
    rows.write.mode("append").partitionBy("event_date").parquet(target)
    return rows


def hourly_counts_batch(batch: DataFrame, target: str, counts_root: str) -> None:
    """Ingests the batch, then rewrites the counts of the hours it touched from the stored rows."""
    spark = batch.sparkSession
    ingest_batch(batch, target)
    touched = batch.select(F.date_trunc("hour", "created_at").alias("hour"), F.to_date("created_at").alias("d")).distinct()
    pairs = touched.collect()
    if not pairs:
        return
    dates = sorted({r["d"] for r in pairs})
    hours = sorted({r["hour"] for r in pairs})
    stored = spark.read.schema(STORED).parquet(target).where(F.col("event_date").isin(dates))
    fresh = stored.where(F.date_trunc("hour", "created_at").isin(hours)).groupBy(
        F.date_trunc("hour", "created_at").alias("hour"), "action").agg(F.countDistinct("id").alias("events"))
    previous = current_version(spark, counts_root)
    if previous is not None:
        old = spark.read.parquet(previous).where(~F.col("hour").isin(hours))
        fresh = old.unionByName(fresh)
    write_version(fresh.coalesce(1), counts_root)


def activity_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ACTIVITY_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Processes everything available in ``source`` and stops (restartable from ``checkpoint``)."""
    q = (activity_source(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(lambda df, _batch_id: ingest_batch(df, target))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_hourly_counts(spark: SparkSession, source: str, target: str, counts_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    q = (activity_source(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(lambda df, _batch_id: hourly_counts_batch(df, target, counts_root))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
