"""Runnable streaming jobs over a folder of tables.

Each job reads one stored table as a file stream, processes everything available
(``availableNow``), and returns the resulting table.  Checkpoints and outputs live under a
fresh folder of the session's checkpoint root; running again with the same folders resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada import schemas
from posada.plans.common import load, output_folder, write_and_read
from posada.sources.tables import latest_batch_version, table_path, write_version
from posada.streaming import activity, admission, listings, payments, retention


def booking_admission_stream(spark: SparkSession, root: str) -> DataFrame:
    bookings, lst, users = load(spark, root, "bookings", "listings", "users")
    out = output_folder(spark, "booking_admission_stream")
    admission.run_admission(spark, table_path(root, "api_requests"), bookings, lst, users, out, f"{out}/_checkpoint")
    return admission.outcomes(spark, out).select("seq", "endpoint", "outcome", "booking_id")


def booking_stream_state_compaction(spark: SparkSession, root: str) -> DataFrame:
    """How long the admission stream must keep each listing's past stays; writes its state without the others."""
    bookings, lst, users = load(spark, root, "bookings", "listings", "users")
    out = output_folder(spark, "booking_stream_state_compaction")
    admission.run_admission(spark, table_path(root, "api_requests"), bookings, lst, users, out, f"{out}/_checkpoint")
    days = [tuple(row) for row in admission.days(spark, out).select("day", "first_seq").collect()]
    keep = write_and_read(retention.keep_days(admission.outcomes(spark, out), days), f"{out}/keep_days")
    marked = write_and_read(retention.mark_dropped(admission.bookings(spark, out), keep, days), f"{out}/marked")
    write_version(marked.where("NOT dropped").drop("dropped"), f"{out}/compacted")
    write_version(marked.where("dropped").select("id"), f"{out}/dropped_ids")  # status changes still find them
    return retention.summary(lst, keep, marked)


def payment_settlement_stream(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    out = output_folder(spark, "payment_settlement_stream")
    payments.run_settlement(spark, table_path(root, "payments"), bookings, f"{out}/settled", f"{out}/bookings",
                            f"{out}/_checkpoint")
    return payments.settled(spark, f"{out}/settled")


def activity_log_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    load(spark, root, "activity_log")
    out = output_folder(spark, "activity_log_stream_ingest")
    activity.run_ingest(spark, table_path(root, "activity_log"), f"{out}/activity_log", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/activity_log").select(*schemas.ACTIVITY_LOG.names, "event_date")


def activity_hourly_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    load(spark, root, "activity_log")
    out = output_folder(spark, "activity_hourly_counts_stream")
    activity.run_hourly_counts(spark, table_path(root, "activity_log"), f"{out}/activity_log", f"{out}/counts",
                               f"{out}/_checkpoint")
    from posada.sources.tables import current_version

    folder = current_version(spark, f"{out}/counts")
    if folder is None:
        return spark.createDataFrame([], "hour timestamp, action string, events bigint")
    return spark.read.parquet(folder).select("hour", "action", F.col("events").cast("bigint"))


def listing_cdc_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    (lst,) = load(spark, root, "listings")
    out = output_folder(spark, "listing_cdc_stream_upsert")
    listings.run_upsert(spark, table_path(root, "listing_changes"), lst, f"{out}/listings", f"{out}/_checkpoint")
    return listings.visible(spark.read.parquet(latest_batch_version(spark, f"{out}/listings")))
