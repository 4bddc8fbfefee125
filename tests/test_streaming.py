"""Streams equal their batch counterparts across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from posada.operators import history
from posada.plans.common import load, validated_calls
from posada.streaming import activity, listings, payments

from .conftest import rows_of, small_folders


def _split(df, order_col: str, parts: int, folder: str) -> list[str]:
    """Writes ``df`` as ``parts`` files in order of ``order_col``; returns their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    out = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _stage(parts: list[str], upto: int, source: str) -> None:
    """Moves the first ``upto`` part files into the stream's source folder (by hard link)."""
    os.makedirs(source, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                dest = os.path.join(source, f"{i:03d}-{name}")
                if not os.path.exists(dest):
                    os.link(os.path.join(part, name), dest)


def test_activity_streams_equal_batch(spark):
    folder = small_folders()[-1]
    (log,) = load(spark, folder, "activity_log")
    work = tempfile.mkdtemp(prefix="posada-stream-")
    parts = _split(log, "id", 3, f"{work}/parts")
    source = f"{work}/source"
    _stage(parts, 2, source)
    activity.run_hourly_counts(spark, source, f"{work}/log", f"{work}/counts", f"{work}/ckpt", 1)
    _stage(parts, 3, source)
    activity.run_hourly_counts(spark, source, f"{work}/log", f"{work}/counts", f"{work}/ckpt", 1)
    stored = spark.read.parquet(f"{work}/log")
    assert stored.count() == log.select("id").distinct().count() == stored.select("id").distinct().count()
    from posada.sources.tables import current_version

    counts = spark.read.parquet(current_version(spark, f"{work}/counts"))
    want = log.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "action").agg(
        F.countDistinct("id").alias("events"))
    assert rows_of(counts.collect(), ["hour", "action", "events"]) == rows_of(want.collect(), ["hour", "action", "events"])


def test_change_feed_stream_equals_batch(spark):
    folder = small_folders()[-1]
    lst, changes = load(spark, folder, "listings", "listing_changes")
    work = tempfile.mkdtemp(prefix="posada-stream-")
    parts = _split(changes, "change_id", 4, f"{work}/parts")
    source = f"{work}/source"
    _stage(parts, 2, source)
    listings.run_upsert(spark, source, lst, f"{work}/state", f"{work}/ckpt", 1)
    _stage(parts, 4, source)
    listings.run_upsert(spark, source, lst, f"{work}/state", f"{work}/ckpt", 1)
    got = listings.visible(listings.current_state(spark, f"{work}/state"))
    assert rows_of(got.collect()) == rows_of(history.listing_cdc_upsert(lst, changes).collect())


def test_payment_stream_equals_batch(spark):
    folder = small_folders()[-1]
    bookings, pays = load(spark, folder, "bookings", "payments")
    work = tempfile.mkdtemp(prefix="posada-stream-")
    parts = _split(pays, "attempt_at", 3, f"{work}/parts")
    source = f"{work}/source"
    _stage(parts, 1, source)
    payments.run_settlement(spark, source, bookings, f"{work}/settled", f"{work}/bookings", f"{work}/ckpt", 1)
    _stage(parts, 3, source)
    payments.run_settlement(spark, source, bookings, f"{work}/settled", f"{work}/bookings", f"{work}/ckpt", 1)
    got = payments.settled(spark, f"{work}/settled")
    pending = bookings.where(F.col("status") == "pendiente").select(F.col("id").alias("booking_id"))
    want = pays.where(F.col("ok") == F.lit(True)).join(pending, "booking_id").groupBy("booking_id").agg(
        F.min("attempt_at").alias("settled_at"))
    assert rows_of(got.collect(), ["booking_id", "settled_at"]) == rows_of(want.collect(), ["booking_id", "settled_at"])
