"""Continuous merge of the listing change feed into the listings table.

The merged table carries, per id, the (changed_at, change_id) of the newest change applied
and a deletion mark, so a late change older than what is applied has no effect, a repeated
change applies once, and a deleted id stays deleted until a newer upsert.  Each micro-batch
writes a new version of the table; a replayed batch finds its changes already applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada import schemas
from posada.operators.history import latest_changes
from posada.sources.tables import latest_batch_version, stream_path, version_before, write_batch_version

_VALUES = schemas.LISTING_COLUMNS[1:]


def initial_state(listings: DataFrame) -> DataFrame:
    return listings.select(*schemas.LISTING_COLUMNS, F.lit(None).cast("timestamp").alias("_at"),
                           F.lit(None).cast("bigint").alias("_cid"), F.lit(False).alias("_deleted"))


def merge_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The state with the batch's newest change per id applied where it is newer than the applied one."""
    last = latest_changes(batch).alias("c")
    s = state.alias("s")
    j = s.join(last, F.col("s.id") == F.col("c.id"), "full_outer")
    newer = F.col("c.id").isNotNull() & (
        F.col("s.id").isNull() | F.col("s._at").isNull()
        | (F.struct(F.col("c.changed_at"), F.col("c.change_id")) > F.struct(F.col("s._at"), F.col("s._cid"))))
    cols = [F.coalesce(F.col("s.id"), F.col("c.id")).alias("id")]
    cols += [F.when(newer, F.col(f"c.{v}")).otherwise(F.col(f"s.{v}")).alias(v) for v in _VALUES]
    cols += [F.when(newer, F.col("c.changed_at")).otherwise(F.col("s._at")).alias("_at"),
             F.when(newer, F.col("c.change_id")).otherwise(F.col("s._cid")).alias("_cid"),
             F.when(newer, F.col("c.op") == "delete").otherwise(F.col("s._deleted")).alias("_deleted")]
    return j.select(*cols)


def visible(state: DataFrame) -> DataFrame:
    """The listings table: rows not deleted, with the listings columns."""
    return state.where(~F.col("_deleted")).select(*schemas.LISTING_COLUMNS)


def run_upsert(spark: SparkSession, source: str, listings: DataFrame, state_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Merges every available change (restartable from ``checkpoint``)."""
    if latest_batch_version(spark, state_root) is None:
        write_batch_version(initial_state(listings), state_root, -1)

    def each(batch: DataFrame, batch_id: int) -> None:
        base = spark.read.parquet(version_before(spark, state_root, batch_id))
        write_batch_version(merge_batch(base, batch), state_root, batch_id)

    reader = spark.readStream.schema(schemas.LISTING_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(stream_path(spark, source)).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(latest_batch_version(spark, state_root))
