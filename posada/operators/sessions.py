"""Visits in the activity log: runs of one user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns that count a session's events with one action.
STEPS = {"searches": "search", "views": "view_listing", "requests": "book_request"}


def activity_sessions(activity_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: user, first and last event, and how many events of each step it has.

    An event belongs to the session of the one before it unless more than ``gap_minutes`` lie
    between them.  Repeated rows count once and anonymous ones not at all.  Events are first added
    up in time slots as long as the gap, which no session break can cut; so the busiest account
    sorts one row per slot of the calendar, not one per event.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.unix_micros("created_at")
    events = activity_log.where("user_id IS NOT NULL").select("id", "user_id", "action", "created_at").distinct()
    slots = events.groupBy("user_id", F.floor(at / gap).alias("slot")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("events"),
        *[F.count_if(F.col("action") == action).alias(name) for name, action in STEPS.items()])
    by_user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_user))
    opened = F.when(pause.isNull() | (pause > gap), F.col("first"))
    return (slots.withColumn("opened", opened)
            .withColumn("started_at", F.last("opened", ignorenulls=True).over(by_user))
            .groupBy("user_id", "started_at")
            .agg(F.max("last").alias("ended_at"), *[F.sum(name).alias(name) for name in ("events", *STEPS)]))
