"""Availability: free listings for dates, overlapping stays, request conflicts and free calendars.

Interval conditions between stays run as equi-joins on ``(listing, date bucket)`` with an
exact residual test (see :mod:`posada.functions.intervals`), never as a per-listing
all-pairs comparison.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada import ACTIVE_STATUSES
from posada.functions import intervals
from posada.operators.search import active, listings_search


def free_listings(listings: DataFrame, bookings: DataFrame, city: str, price_min, price_max,
                  check_in: _dt.date, check_out: _dt.date) -> DataFrame:
    """Listed properties in a city and price band with no active booking overlapping the dates.

    Only bookings that overlap the requested stay are read (the date predicates reach the
    scan); the anti-join then removes their listings.
    """
    candidates = listings_search(listings, city=city, price_min=price_min, price_max=price_max)
    candidates = candidates.where(F.col("status") == "disponible")
    blocking = active(bookings).where(
        intervals.overlaps(F.col("check_in"), F.col("check_out"), F.lit(check_in), F.lit(check_out))
    ).select(F.col("property_id").alias("id"))
    return candidates.join(blocking, "id", "left_anti").select("id", "name", "price", "rating")


def double_booking_audit(bookings: DataFrame, bucket_days: int = intervals.DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs (first_id < second_id) of active bookings of one listing whose stays overlap."""
    act = active(bookings).select("id", "property_id", "check_in", "check_out")
    a = act.select(*[F.col(c).alias(f"a_{c}") for c in act.columns])
    b = act.select(*[F.col(c).alias(f"b_{c}") for c in act.columns])
    pairs = intervals.overlap_pairs(a, b, "a_property_id", "b_property_id",
                                    ("a_check_in", "a_check_out"), ("b_check_in", "b_check_out"), bucket_days)
    return pairs.where(F.col("a_id") < F.col("b_id")).select(
        F.col("a_property_id").alias("property_id"), F.col("a_id").alias("first_id"), F.col("b_id").alias("second_id"))


def booking_request_conflicts(book_requests: DataFrame, bookings: DataFrame,
                              bucket_days: int = intervals.DEFAULT_BUCKET_DAYS) -> DataFrame:
    """(seq, booking_id) for each valid booking request and each active stored stay it overlaps.

    ``book_requests`` has seq, property_id, check_in, check_out.
    """
    req = book_requests.select(
        "seq", F.col("property_id").alias("r_property_id"),
        F.col("check_in").alias("r_in"), F.col("check_out").alias("r_out"))
    stored = active(bookings).select(
        F.col("id").alias("booking_id"), "property_id", F.col("check_in").alias("b_in"), F.col("check_out").alias("b_out"))
    pairs = intervals.overlap_pairs(req, stored, "r_property_id", "property_id", ("r_in", "r_out"), ("b_in", "b_out"),
                                    bucket_days)
    return pairs.select("seq", "booking_id")


def taken_runs(listings: DataFrame, bookings: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Maximal runs of nights in ``[start, end)`` taken by active bookings, per listed listing.

    Returns (listing_id, run_start, run_end) with run_end exclusive.
    """
    clipped = (
        bookings.where(F.col("status").isin(*ACTIVE_STATUSES)
                       & (F.col("check_in") < F.lit(end)) & (F.col("check_out") > F.lit(start))
                       & (F.col("check_in") < F.col("check_out")))
        .select(F.col("property_id").alias("listing_id"),
                F.greatest(F.col("check_in"), F.lit(start)).alias("s"),
                F.least(F.col("check_out"), F.lit(end)).alias("e"))
    )
    listed = listings.where(F.col("status") == "disponible").select(F.col("id").alias("listing_id"))
    clipped = clipped.join(listed, "listing_id", "left_semi")
    return intervals.merge_runs(clipped, "listing_id", "s", "e")


def free_date_ranges(listings: DataFrame, bookings: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Maximal free runs ``[free_from, free_to)`` of each listed listing within ``[start, end)``."""
    from pyspark.sql import Window

    runs = taken_runs(listings, bookings, start, end)
    w = Window.partitionBy("listing_id").orderBy("run_start")
    gaps = runs.select(
        "listing_id",
        F.coalesce(F.lag("run_end").over(w), F.lit(start)).alias("free_from"),
        F.col("run_start").alias("free_to"),
        F.lead("run_start").over(w).isNull().alias("_last"),
        "run_end",
    )
    inner = gaps.where(F.col("free_from") < F.col("free_to")).select("listing_id", "free_from", "free_to")
    tail = gaps.where(F.col("_last") & (F.col("run_end") < F.lit(end))).select(
        "listing_id", F.col("run_end").alias("free_from"), F.lit(end).alias("free_to"))
    listed = listings.where(F.col("status") == "disponible").select(F.col("id").alias("listing_id")).distinct()
    untouched = listed.join(runs.select("listing_id"), "listing_id", "left_anti").select(
        "listing_id", F.lit(start).alias("free_from"), F.lit(end).alias("free_to"))
    return inner.unionByName(tail).unionByName(untouched)
