"""Filters and key lookups over users, listings, bookings and the activity log.

Every filter is a plain column predicate on a scan, so Catalyst pushes it into the Parquet
reader; money bounds are ``Decimal`` literals (a float bound on a decimal column would not be
pushed).  An argument of ``None`` applies no filter; any other value applies, even ``''`` or 0.
Equality on text is exact: case and spaces matter.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada import ACTIVE_STATUSES, schemas
from posada.functions import jsonx, text


def money(value) -> Column:
    """A money literal compared as a decimal."""
    return F.lit(Decimal(str(value)))


def listings_search(listings: DataFrame, city: str | None = None, kind: str | None = None,
                    price_min=None, price_max=None) -> DataFrame:
    """The listing endpoint: AND of the filters given, deleted listings included."""
    out = listings
    if city is not None:
        out = out.where(F.col("city") == F.lit(city))
    if kind is not None:
        out = out.where(F.col("kind") == F.lit(kind))
    if price_min is not None:
        out = out.where(F.col("price") >= money(price_min))
    if price_max is not None:
        out = out.where(F.col("price") <= money(price_max))
    return out


def listed_in_city(listings: DataFrame, city: str, lo, hi) -> DataFrame:
    """Name, price and rating of listed ('disponible') properties in a city and price band."""
    return (
        listings.where((F.col("city") == city) & (F.col("status") == "disponible")
                       & (F.col("price") >= money(lo)) & (F.col("price") <= money(hi)))
        .select("id", "name", "price", "rating")
    )


def listing_catalog(listings: DataFrame) -> DataFrame:
    """The main listing view: id, price, name, rating of every listing."""
    return listings.select("id", "price", "name", "rating")


def bookings_search(bookings: DataFrame, status: str | None = None, guest_id: int | None = None,
                    property_id: int | None = None) -> DataFrame:
    """The booking endpoint: AND of the equalities given."""
    out = bookings
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    if guest_id is not None:
        out = out.where(F.col("guest_id") == F.lit(int(guest_id)))
    if property_id is not None:
        out = out.where(F.col("property_id") == F.lit(int(property_id)))
    return out


def bookings_in_dates(bookings: DataFrame, column: str = "check_in", start: _dt.date | None = None,
                      end: _dt.date | None = None, status: str | None = None) -> DataFrame:
    """Bookings whose check-in or check-out falls in ``[start, end]``, optionally of one status."""
    if column not in ("check_in", "check_out"):
        raise ValueError("column must be 'check_in' or 'check_out'")
    out = bookings
    if start is not None:
        out = out.where(F.col(column) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(column) <= F.lit(end))
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    return out


def bookings_not_cancelled(bookings: DataFrame) -> DataFrame:
    """Bookings whose status is not exactly 'cancelada' (wider than the active ones)."""
    return bookings.where(F.col("status") != "cancelada")


def active(bookings: DataFrame) -> DataFrame:
    """Bookings that block their dates."""
    return bookings.where(F.col("status").isin(*ACTIVE_STATUSES))


def users_public_list(users: DataFrame) -> DataFrame:
    """Every account without its password hash."""
    return users.select(*schemas.USER_PUBLIC_COLUMNS)


def users_by_role(users: DataFrame, role: str) -> DataFrame:
    """Accounts whose role equals ``role`` exactly."""
    return users_public_list(users.where(F.col("role") == F.lit(role)))


def _lookup(table: DataFrame, ids: Iterable[int], columns: Sequence[str]) -> DataFrame:
    """One row per distinct requested id with ``found`` and the stored columns (null if absent).

    The ids are a caller-given list, pushed into the scan as an ``IN`` filter; only the
    matching rows take part in the final join against the id list.
    """
    wanted = sorted({int(i) for i in ids})
    spark = table.sparkSession
    requested = spark.createDataFrame([(i,) for i in wanted], T.StructType([T.StructField("id", T.LongType())]))
    hits = table.where(F.col("id").isin(wanted)).select("id", *columns).withColumn("_hit", F.lit(True))
    joined = requested.join(hits, "id", "left")
    return joined.select("id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), *columns)


def users_by_id(users: DataFrame, ids: Iterable[int]) -> DataFrame:
    return _lookup(users, ids, ["name", "email", "role", "created_at"])


def listings_by_id(listings: DataFrame, ids: Iterable[int]) -> DataFrame:
    return _lookup(listings, ids, schemas.LISTING_COLUMNS[1:])


def bookings_by_id(bookings: DataFrame, ids: Iterable[int]) -> DataFrame:
    return _lookup(bookings, ids, schemas.BOOKING_COLUMNS[1:])


def users_by_email_table(users: DataFrame, queries: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Accounts matching each query email (column ``query`` or the first column of ``queries``).

    Exact mode compares the text as is; ignore-case mode compares Unicode lower-case forms.
    Nothing is trimmed.  One row per (query, id) match.
    """
    q = queries.select(F.col(queries.columns[0]).alias("query")).distinct()
    public = users.select("id", "name", "email", "role")
    if ignore_case:
        left = q.withColumn("_key", F.lower("query"))
        right = public.withColumn("_key", F.lower("email"))
    else:
        left = q.withColumn("_key", F.col("query"))
        right = public.withColumn("_key", F.col("email"))
    return left.join(right, "_key", "inner").select("query", "id", "name", "email", "role")


def users_by_email(users: DataFrame, emails: Iterable[str], ignore_case: bool = False) -> DataFrame:
    """Accounts matching a caller-given list of emails; the exact mode pushes an IN filter to the scan."""
    wanted = list(dict.fromkeys(emails))
    queries = users.sparkSession.createDataFrame([(e,) for e in wanted], "query string")
    if not ignore_case:
        users = users.where(F.col("email").isin(wanted))
    return users_by_email_table(users, queries, ignore_case)


def activity_in_range(activity_log: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Activity rows with ``start <= created_at < end``; repeats kept."""
    return activity_log.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))


def tag_search(listings: DataFrame, tags: Sequence[str], mode: str = "all") -> DataFrame:
    """Listings carrying all, or any, of the tags; tags compare exactly."""
    wanted = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    if mode == "all":
        cond = F.size(F.array_except(wanted, F.col("tags"))) == 0
    elif mode == "any":
        cond = F.coalesce(F.arrays_overlap(F.col("tags"), wanted), F.lit(False)) if tags else F.lit(False)
    else:
        raise ValueError("mode must be 'all' or 'any'")
    return listings.where(F.col("tags").isNotNull() & cond).select("id", "tags")


def description_search(listings: DataFrame, terms: Sequence[str], mode: str = "all") -> DataFrame:
    """Listings whose description has all, or any, of the terms as whole lower-cased words."""
    wanted = F.array(*[F.lower(F.lit(t)) for t in terms]).cast("array<string>")
    found = text.words(F.col("description"))
    if mode == "all":
        cond = F.size(F.array_except(wanted, found)) == 0
    elif mode == "any":
        cond = F.coalesce(F.arrays_overlap(found, wanted), F.lit(False)) if terms else F.lit(False)
    else:
        raise ValueError("mode must be 'all' or 'any'")
    return listings.where(F.col("description").isNotNull() & cond).select("id")


def _json_equals(value: Column, expected) -> Column:
    """A variant value equal to a Python JSON value, including its JSON type; numbers by value."""
    import json as _json

    if isinstance(expected, bool) or expected is None or isinstance(expected, (str, list, dict)):
        literal = F.to_json(F.parse_json(F.lit(_json.dumps(expected))))
        return F.coalesce(F.to_json(value) == literal, F.lit(False))
    if isinstance(expected, (int, float)):
        number = jsonx.json_type(value) == "number"
        return F.coalesce(number & (F.try_variant_get(value, "$", "double") == F.lit(float(expected))), F.lit(False))
    raise TypeError(f"unsupported JSON value {expected!r}")


def amenity_search(listings: DataFrame, has_keys: Sequence[str] = (), equals: dict | None = None) -> DataFrame:
    """Listings whose amenities object has every key in ``has_keys`` and every (key, value) in ``equals``."""
    v = jsonx.parse(F.col("amenities"))
    cond = jsonx.is_object(v)
    for key in has_keys:
        cond = cond & jsonx.get(v, key).isNotNull()
    for key, expected in (equals or {}).items():
        cond = cond & _json_equals(jsonx.get(v, key), expected)
    return listings.where(F.col("amenities").isNotNull() & cond).select("id", "amenities")
