"""Jobs answering the search and lookup queries over a folder of stored tables.

Each job reads what it needs from ``root`` (one ``<table>.parquet`` per table) and applies
one operator with the service's example parameters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from posada.operators import availability, geo, search
from posada.plans.common import load

#: The availability search: listed Mendoza properties priced 5000-15000 free 2026-03-10 to 2026-03-15.
FREE_LISTINGS_SQL = """
SELECT l.id, l.name, l.price, l.rating
FROM listings l
WHERE l.status = 'disponible' AND l.city = 'Mendoza' AND l.price BETWEEN 5000 AND 15000
  AND NOT EXISTS (
    SELECT 1 FROM bookings b
    WHERE b.property_id = l.id AND b.status IN ('confirmada', 'pendiente')
      AND b.check_in < DATE '2026-03-15' AND b.check_out > DATE '2026-03-10')
"""

#: The demo search: listed Mendoza properties priced 5000-15000.
LISTED_IN_CITY_SQL = """
SELECT id, name, price, rating FROM listings
WHERE city = 'Mendoza' AND status = 'disponible' AND price BETWEEN 5000 AND 15000
"""

LISTINGS_SEARCH_SQL = "SELECT * FROM listings WHERE city = 'Mendoza' AND price <= 15000"
LISTING_CATALOG_SQL = "SELECT id, price, name, rating FROM listings"
BOOKINGS_SEARCH_SQL = "SELECT * FROM bookings WHERE status = 'pendiente' AND property_id = 3"
BOOKINGS_IN_DATES_SQL = """
SELECT * FROM bookings
WHERE check_in BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' AND status = 'confirmada'
"""
BOOKINGS_NOT_CANCELLED_SQL = "SELECT * FROM bookings WHERE status <> 'cancelada'"
USERS_PUBLIC_LIST_SQL = "SELECT id, name, email, role, created_at FROM users"
USERS_BY_ROLE_SQL = "SELECT id, name, email, role, created_at FROM users WHERE role = 'propietario'"
ACTIVITY_IN_RANGE_SQL = """
SELECT * FROM activity_log
WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""
TAG_SEARCH_SQL = """
SELECT id, tags FROM listings
WHERE tags IS NOT NULL AND list_contains(tags, 'wifi') AND list_contains(tags, 'pileta')
"""

EXAMPLE_USER_IDS = (1, 7, 42, 999999999999)
EXAMPLE_LISTING_IDS = (1, 3, 20, 999999999999)
EXAMPLE_BOOKING_IDS = (1, 2, 999999999999)
#: The reference's demo point (lon, lat) and radius in metres.
DEMO_POINT = (-68.8272, -32.8895)
DEMO_RADIUS_M = 5000.0


def free_listings(spark: SparkSession, root: str) -> DataFrame:
    listings, bookings = load(spark, root, "listings", "bookings")
    return availability.free_listings(listings, bookings, "Mendoza", 5000, 15000,
                                      _dt.date(2026, 3, 10), _dt.date(2026, 3, 15))


def listed_in_city(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.listed_in_city(listings, "Mendoza", 5000, 15000)


def listings_search(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.listings_search(listings, city="Mendoza", price_max=15000)


def listing_catalog(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.listing_catalog(listings)


def listings_by_id(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.listings_by_id(listings, EXAMPLE_LISTING_IDS)


def bookings_search(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    return search.bookings_search(bookings, status="pendiente", property_id=3)


def bookings_by_id(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    return search.bookings_by_id(bookings, EXAMPLE_BOOKING_IDS)


def bookings_in_dates(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    return search.bookings_in_dates(bookings, "check_in", _dt.date(2026, 3, 1), _dt.date(2026, 3, 31), "confirmada")


def bookings_not_cancelled(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    return search.bookings_not_cancelled(bookings)


def users_public_list(spark: SparkSession, root: str) -> DataFrame:
    (users,) = load(spark, root, "users")
    return search.users_public_list(users)


def users_by_id(spark: SparkSession, root: str) -> DataFrame:
    (users,) = load(spark, root, "users")
    return search.users_by_id(users, EXAMPLE_USER_IDS)


def users_by_role(spark: SparkSession, root: str) -> DataFrame:
    (users,) = load(spark, root, "users")
    return search.users_by_role(users, "propietario")


def users_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Case-insensitive lookup of every stored email, so each account finds itself and its case twins."""
    (users,) = load(spark, root, "users")
    return search.users_by_email_table(users, users.select("email").distinct(), ignore_case=True)


def activity_in_range(spark: SparkSession, root: str) -> DataFrame:
    (activity,) = load(spark, root, "activity_log")
    utc = _dt.timezone.utc
    return search.activity_in_range(activity, _dt.datetime(2026, 3, 1, tzinfo=utc), _dt.datetime(2026, 4, 1, tzinfo=utc))


def tag_search(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.tag_search(listings, ["wifi", "pileta"], "all")


def description_search(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.description_search(listings, ["pileta", "montaña"], "all")


def amenity_search(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return search.amenity_search(listings, equals={"wifi": True})


def radius_search(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return geo.radius_search(listings, DEMO_POINT[0], DEMO_POINT[1], DEMO_RADIUS_M)


def nearby_listings(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return geo.nearby_listings(listings, 1000.0)


def double_booking_audit(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    return availability.double_booking_audit(bookings)


def free_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    listings, bookings = load(spark, root, "listings", "bookings")
    return availability.free_date_ranges(listings, bookings, _dt.date(2026, 6, 1), _dt.date(2026, 9, 1))

#: Overlapping active pairs of one listing.
DOUBLE_BOOKING_AUDIT_SQL = """
SELECT a.property_id, a.id AS first_id, b.id AS second_id
FROM bookings a JOIN bookings b ON a.property_id = b.property_id AND a.id < b.id
WHERE a.status IN ('confirmada', 'pendiente') AND b.status IN ('confirmada', 'pendiente')
  AND a.check_in < b.check_out AND a.check_out > b.check_in
"""

#: Example lookups by id.
USERS_BY_ID_SQL = """
SELECT q.id, u.id IS NOT NULL AS found, u.name, u.email, u.role, u.created_at
FROM (VALUES (1), (7), (42), (999999999999)) q(id) LEFT JOIN users u ON u.id = q.id
"""
LISTINGS_BY_ID_SQL = """
SELECT q.id, l.id IS NOT NULL AS found, l.owner_id, l.name, l.description, l.kind, l.city, l.address, l.location,
       l.price, l.amenities, l.tags, l.status, l.rating, l.created_at
FROM (VALUES (1), (3), (20), (999999999999)) q(id) LEFT JOIN listings l ON l.id = q.id
"""
BOOKINGS_BY_ID_SQL = """
SELECT q.id, b.id IS NOT NULL AS found, b.property_id, b.guest_id, b.check_in, b.check_out, b.total_price, b.status,
       b.created_at
FROM (VALUES (1), (2), (999999999999)) q(id) LEFT JOIN bookings b ON b.id = q.id
"""

#: Free runs of listed listings within June to August 2026, from a calendar of nights.
FREE_DATE_RANGES_SQL = """
WITH nights AS (
  SELECT l.id AS listing_id, CAST(d AS DATE) AS d
  FROM listings l, generate_series(DATE '2026-06-01', DATE '2026-08-31', INTERVAL 1 DAY) g(d)
  WHERE l.status = 'disponible'),
free AS (
  SELECT n.listing_id, n.d FROM nights n
  WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.property_id = n.listing_id
                    AND b.status IN ('confirmada', 'pendiente') AND b.check_in <= n.d AND n.d < b.check_out)),
grp AS (SELECT listing_id, d, d - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY d) AS INT) AS g FROM free)
SELECT listing_id, min(d) AS free_from, CAST(max(d) + 1 AS DATE) AS free_to FROM grp GROUP BY listing_id, g
"""
