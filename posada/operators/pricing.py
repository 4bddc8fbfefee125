"""Booking totals against the listing prices in force when the bookings were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def booking_price_audit(bookings: DataFrame, listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each booking's nightly listing price at its creation, the total that follows, and the difference.

    A listing has its stored price until its first change; a change counts from its very instant
    on, and a deletion leaves no price.  Bookings and changes are lined up per listing and day, and
    each day starts from the last change of the days before, so a popular listing's bookings are
    spread over as many groups as there are days.
    """
    change = F.struct("changed_at", "change_id", "op", "price")
    events = changes.select(
        F.col("id").alias("property_id"), F.col("changed_at").alias("at"), change.alias("change")).distinct()
    made = bookings.select("property_id", F.col("created_at").alias("at"), F.struct(
        "id", "check_in", "check_out", "total_price").alias("booking"))
    rows = events.unionByName(made, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    days = rows.groupBy("property_id", "day").agg(F.max("change").alias("latest"))
    earlier = Window.partitionBy("property_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("property_id", "day", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))

    so_far = Window.partitionBy("property_id", "day").orderBy(
        "at", F.col("booking").isNotNull(), "change.change_id").rowsBetween(Window.unboundedPreceding, 0)
    lined_up = rows.withColumn("today", F.last("change", ignorenulls=True).over(so_far)).where("booking IS NOT NULL")
    stored = listings.select(F.col("id").alias("property_id"), F.col("price").alias("stored_price"))
    priced = lined_up.join(carried, ["property_id", "day"], "left").join(stored, "property_id", "left").withColumn(
        "last", F.coalesce("today", "carried"))

    price = F.when(F.col("last").isNull(), F.col("stored_price")).when(F.col("last.op") != "delete", F.col("last.price"))
    nights = F.date_diff("booking.check_out", "booking.check_in")
    return priced.select(F.col("booking.id").alias("booking_id"), price.alias("listed_price"), nights.alias("nights"),
                         "booking.total_price").select(
        "booking_id", "listed_price", "nights",
        (F.col("nights") * F.col("listed_price")).cast("decimal(20,2)").alias("expected_total"),
        (F.col("total_price") - F.col("nights") * F.col("listed_price")).cast("decimal(20,2)").alias("difference"))
