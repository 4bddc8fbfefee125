"""Continuous settlement of pending bookings from payment notices.

Approved notices are joined to the pending bookings (a stream-static join) and reduced to
the earliest approval per booking in Spark's state store, so repeated and late notices
change nothing twice.  Every micro-batch merges the updated bookings into the settled
table and writes the bookings table with those bookings confirmed, each as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada import schemas
from posada.sources.tables import latest_batch_version, stream_path, version_before, write_batch_version

SETTLED_SCHEMA = "booking_id bigint, settled_at timestamp"


def settled_updates(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Earliest approved attempt per pending booking, as a streaming aggregation."""
    pending = bookings.where(F.col("status") == "pendiente").select(F.col("id").alias("booking_id"))
    approved = payments.where(F.col("ok") == F.lit(True)).join(pending, "booking_id", "inner")
    return approved.groupBy("booking_id").agg(F.min("attempt_at").alias("settled_at"))


def run_settlement(spark: SparkSession, source: str, bookings: DataFrame, settled_root: str, bookings_root: str,
                   checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    def each(updates: DataFrame, batch_id: int) -> None:
        prev = version_before(spark, settled_root, batch_id)
        merged = updates if prev is None else spark.read.schema(SETTLED_SCHEMA).parquet(prev).unionByName(updates)
        merged = merged.groupBy("booking_id").agg(F.min("settled_at").alias("settled_at"))
        folder = write_batch_version(merged, settled_root, batch_id)
        settled = spark.read.schema(SETTLED_SCHEMA).parquet(folder).select(F.col("booking_id").alias("id"),
                                                                           F.lit(True).alias("_paid"))
        confirmed = bookings.join(settled, "id", "left").withColumn(
            "status", F.when(F.col("_paid").isNotNull() & (F.col("status") == "pendiente"), F.lit("confirmada"))
            .otherwise(F.col("status"))).select(*schemas.BOOKING_COLUMNS)
        write_batch_version(confirmed, bookings_root, batch_id)

    reader = spark.readStream.schema(schemas.PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (settled_updates(reader.parquet(stream_path(spark, source)), bookings).writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def settled(spark: SparkSession, settled_root: str) -> DataFrame:
    folder = latest_batch_version(spark, settled_root)
    if folder is None:
        return spark.createDataFrame([], SETTLED_SCHEMA)
    return spark.read.schema(SETTLED_SCHEMA).parquet(folder)
