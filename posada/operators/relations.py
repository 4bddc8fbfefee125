"""Joins along the model's relationships: listing owners, booking listings and guests, reviews.

Public user columns never include the password hash.  Inner joins drop rows whose reference
has no parent; left joins keep them with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listings_with_owner(listings: DataFrame, users: DataFrame) -> DataFrame:
    owners = users.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"),
                          F.col("email").alias("owner_email"))
    return listings.select("id", "name", "city", "status", "owner_id").join(owners, "owner_id", "inner").select(
        "id", "name", "city", "status", "owner_id", "owner_name", "owner_email")


def bookings_with_listing(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    lst = listings.select(F.col("id").alias("property_id"), F.col("name").alias("listing_name"), "city", "kind")
    return bookings.select("id", "property_id", "guest_id", "check_in", "check_out", "total_price", "status").join(
        lst, "property_id", "inner").select(
        "id", "property_id", "guest_id", "check_in", "check_out", "total_price", "status", "listing_name", "city", "kind")


def bookings_with_guest(bookings: DataFrame, users: DataFrame) -> DataFrame:
    guests = users.select(F.col("id").alias("guest_id"), F.col("name").alias("guest_name"),
                          F.col("email").alias("guest_email"))
    return bookings.select("id", "guest_id", "property_id", "status").join(guests, "guest_id", "inner").select(
        "id", "guest_id", "property_id", "status", "guest_name", "guest_email")


def bookings_with_review(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    rev = reviews.select(F.col("booking_id").alias("id"), F.col("id").alias("review_id"), "score")
    return bookings.select("id", "status").join(rev, "id", "left").select("id", "status", "review_id", "score")


def reviews_with_context(reviews: DataFrame, listings: DataFrame, users: DataFrame) -> DataFrame:
    lst = listings.select(F.col("id").alias("property_id"), F.col("name").alias("listing_name"), "city")
    authors = users.select(F.col("id").alias("guest_id"), F.col("name").alias("author_name"))
    return (reviews.select("id", "score", "comment", "created_at", "property_id", "guest_id")
            .join(lst, "property_id", "inner").join(authors, "guest_id", "inner")
            .select("id", "score", "comment", "created_at", "listing_name", "city", "author_name"))


def activity_with_user(activity_log: DataFrame, users: DataFrame) -> DataFrame:
    """Every activity row, repeats included, with the user's name and role (null if anonymous or unknown).

    The busiest accounts make this join skewed; adaptive execution splits the skewed
    partitions of the log side.
    """
    people = users.select(F.col("id").alias("user_id"), "name", "role")
    return activity_log.select("id", "user_id", "action", "created_at").join(people, "user_id", "left").select(
        "id", "user_id", "action", "created_at", "name", "role")


def _id_lists(child: DataFrame, fk: str, name: str) -> DataFrame:
    """Distinct child ids per parent key, ascending; duplicates are removed before collecting."""
    pairs = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_key"), F.col("id").alias("_cid")).distinct()
    return pairs.groupBy("_key").agg(F.sort_array(F.collect_list("_cid")).alias(name))


def _attach(parent: DataFrame, lists: list[tuple[DataFrame, str]]) -> DataFrame:
    out = parent
    for df, name in lists:
        out = out.join(df.withColumnRenamed("_key", "id"), "id", "left").withColumn(
            name, F.coalesce(F.col(name), F.array().cast("array<bigint>")))
    return out


def user_collections(users: DataFrame, listings: DataFrame, bookings: DataFrame, reviews: DataFrame,
                     activity_log: DataFrame) -> DataFrame:
    """For each user, the ids of its listings, bookings, reviews and activity rows."""
    lists = [
        (_id_lists(listings, "owner_id", "listing_ids"), "listing_ids"),
        (_id_lists(bookings, "guest_id", "booking_ids"), "booking_ids"),
        (_id_lists(reviews, "guest_id", "review_ids"), "review_ids"),
        (_id_lists(activity_log, "user_id", "activity_ids"), "activity_ids"),
    ]
    return _attach(users.select("id"), lists)


def listing_collections(listings: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each listing, the ids of its bookings and reviews."""
    lists = [
        (_id_lists(bookings, "property_id", "booking_ids"), "booking_ids"),
        (_id_lists(reviews, "property_id", "review_ids"), "review_ids"),
    ]
    return _attach(listings.select("id"), lists)
