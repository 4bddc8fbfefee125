"""How long continuous admission must remember past stays.

A past stay matters only while a request may still clash with it.  Of all stays that block a request, the one with
the latest check-out is enough to turn it away.  So a listing's stays must be kept for as many days after
check-out as ever passed between that check-out and the day of such a request; older ones change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_of(seq: Column, days: list[tuple[dt.date, int]]) -> Column:
    """The latest day of receipt among all calls up to ``seq``; ``days`` has each day once with its first call.

    The list is as long as the calendar, whatever the number of calls.
    """
    if not days:
        return F.lit(None).cast("date")
    known = F.array(*[F.struct(F.lit(first).cast("bigint").alias("first"), F.lit(day).alias("day")) for day, first in days])
    return F.array_max(F.transform(F.filter(known, lambda d: d["first"] <= seq), lambda d: d["day"]))


def keep_days(outcomes: DataFrame, days: list[tuple[dt.date, int]]) -> DataFrame:
    """One row (property_id, keep_days) per listing that turned a request away."""
    late = F.datediff(day_of(F.col("seq"), days), "blocked_until")
    conflicts = outcomes.where("outcome = 'conflict'")
    return conflicts.groupBy("property_id").agg(F.greatest(F.max(late), F.lit(0)).alias("keep_days"))


def mark_dropped(bookings: DataFrame, keep: DataFrame, days: list[tuple[dt.date, int]]) -> DataFrame:
    """The stays with ``dropped``: checked out longer ago than their listing needs, as of the last day received."""
    today = F.lit(max((day for day, _ in days), default=None)).cast("date")
    gone = F.datediff(today, "check_out") > F.coalesce("keep_days", F.lit(0))
    return bookings.join(keep, "property_id", "left").select(*bookings.columns, F.coalesce(gone, F.lit(False)).alias("dropped"))


def summary(listings: DataFrame, keep: DataFrame, marked: DataFrame) -> DataFrame:
    """One row per listing: listing_id, keep_days, stays and how many of them are dropped."""
    counts = marked.groupBy("property_id").agg(F.count("*").alias("stays"), F.count_if("dropped").alias("dropped"))
    found = listings.select(F.col("id").alias("property_id")).join(keep, "property_id", "left").join(counts, "property_id", "left")
    return found.select(F.col("property_id").alias("listing_id"), *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
        ("keep_days", "int"), ("stays", "bigint"), ("dropped", "bigint"))])
