"""Continuous booking admission and status changes over the API call log.

Each micro-batch runs the same sequential replay as the batch job
(:func:`posada.operators.admission.replay`) against the bookings as left by the previous
batch, so micro-batch boundaries change no decision.  Per batch it writes the outcomes
and the new bookings table as folders named by the batch id; a batch replayed after a
restart starts again from the previous batch's bookings and writes the same rows.  Calls
are delivered in seq order, so a call whose seq is not above the highest already decided
is a repeat and is skipped.  New ids are ``id_base + seq`` with ``id_base`` fixed when the
stream first starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada import schemas
from posada.operators import admission, validation

from posada.plans.common import write_and_read
from posada.sources.tables import (batch_versions, current_version, latest_batch_version, stream_path, version_before,
                                   write_batch_version, write_version)

OUTCOME_SCHEMA = "seq bigint, endpoint string, outcome string, booking_id bigint, property_id bigint, blocked_until date"
#: The first call of each day of receipt.
DAY_SCHEMA = "day date, first_seq bigint"


def _id_base(spark: SparkSession, root: str, bookings: DataFrame) -> int:
    """The id base fixed for the life of the stream, recorded on first start."""
    folder = current_version(spark, f"{root}/id_base")
    if folder is None:
        value = admission.default_id_base(bookings)
        folder = write_version(spark.createDataFrame([(value,)], "id_base bigint").coalesce(1), f"{root}/id_base")
    return int(spark.read.parquet(folder).first()[0])


def run_admission(spark: SparkSession, source: str, bookings: DataFrame, listings: DataFrame, users: DataFrame,
                  root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Admits every available call in ``source`` (restartable from ``checkpoint``)."""
    id_base = _id_base(spark, root, bookings)
    state_root, outcome_root = f"{root}/bookings", f"{root}/outcomes"
    if not batch_versions(spark, state_root):
        write_batch_version(bookings.select(*schemas.BOOKING_COLUMNS), state_root, -1)

    def each(batch: DataFrame, batch_id: int) -> None:
        state = spark.read.schema(schemas.BOOKINGS).parquet(version_before(spark, state_root, batch_id))
        done = [f for b, f in batch_versions(spark, outcome_root) if b < batch_id]
        calls = batch.dropDuplicates(["seq"])
        if done:
            high = spark.read.schema(OUTCOME_SCHEMA).parquet(*done).agg(F.max("seq")).first()[0]
            if high is not None:
                calls = calls.where(F.col("seq") > F.lit(high))
        days = calls.groupBy(F.to_date("received_at").alias("day")).agg(F.min("seq").alias("first_seq"))
        write_batch_version(days, f"{root}/days", batch_id)
        req_folder = f"{root}/requests/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        validation.validated_requests(calls).write.mode("errorifexists").parquet(req_folder)
        validated = spark.read.parquet(req_folder)
        outcomes, new_bookings = admission.replay(state, listings, users, validated, id_base=id_base,
                                                  with_status_changes=True,
                                                  materialize=lambda folded: write_and_read(
                                                      folded, f"{root}/folds/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"))
        folder = f"{root}/decisions/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        outcomes.write.mode("errorifexists").parquet(folder)
        decided = spark.read.schema(OUTCOME_SCHEMA).parquet(folder)
        write_batch_version(new_bookings, state_root, batch_id)
        write_batch_version(decided, outcome_root, batch_id)

    reader = spark.readStream.schema(schemas.API_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(stream_path(spark, source)).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _all_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all batches wrote: the newest committed version of each."""
    latest = dict(batch_versions(spark, folder))
    return spark.read.schema(schema).parquet(*latest.values()) if latest else spark.createDataFrame([], schema)


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every decision so far."""
    return _all_batches(spark, f"{root}/outcomes", OUTCOME_SCHEMA)


def days(spark: SparkSession, root: str) -> DataFrame:
    """The first call of each day of receipt so far."""
    return _all_batches(spark, f"{root}/days", DAY_SCHEMA).groupBy("day").agg(F.min("first_seq").alias("first_seq"))


def bookings(spark: SparkSession, root: str) -> DataFrame:
    """All stays as the last batch left them."""
    return spark.read.schema(schemas.BOOKINGS).parquet(latest_batch_version(spark, f"{root}/bookings"))
