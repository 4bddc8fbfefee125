"""Declared schemas of the stored tables.  Files are read under these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(10, 2)
_RATING = T.DecimalType(3, 2)

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

_LISTING_FIELDS = [
    T.StructField("owner_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("price", _MONEY),
    T.StructField("amenities", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("rating", _RATING),
    T.StructField("created_at", T.TimestampType()),
]

LISTINGS = T.StructType([T.StructField("id", T.LongType())] + _LISTING_FIELDS)

BOOKINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("guest_id", T.LongType()),
    T.StructField("check_in", T.DateType()),
    T.StructField("check_out", T.DateType()),
    T.StructField("total_price", _MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("booking_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("guest_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ACTIVITY_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("detail", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("client_ip", T.StringType()),
])

LISTING_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + _LISTING_FIELDS
)

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("booking_id", T.LongType()),
    T.StructField("attempt_at", T.TimestampType()),
    T.StructField("amount", _MONEY),
    T.StructField("ok", T.BooleanType()),
    T.StructField("method", T.StringType()),
    T.StructField("result_code", T.StringType()),
    T.StructField("provider_ref", T.StringType()),
])

#: The eight stored tables of the service, by name.
TABLES = {
    "users": USERS,
    "listings": LISTINGS,
    "bookings": BOOKINGS,
    "reviews": REVIEWS,
    "activity_log": ACTIVITY_LOG,
    "api_requests": API_REQUESTS,
    "listing_changes": LISTING_CHANGES,
    "payments": PAYMENTS,
}

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
BOOKING_COLUMNS = [f.name for f in BOOKINGS.fields]
USER_PUBLIC_COLUMNS = ["id", "name", "email", "role", "created_at"]
