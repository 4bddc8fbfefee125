"""Jobs for the aggregate reports, relationship joins and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada import schemas
from posada.operators import pricing, quality, relations, reports, sessions
from posada.plans.common import load

BOOKINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS bookings, CAST(sum(total_price) AS DECIMAL(20,2)) AS total
FROM bookings GROUP BY 1
"""

BOOKINGS_BY_STATUS_KIND_SQL = """
SELECT b.status, l.kind, count(*) AS bookings
FROM bookings b JOIN listings l ON b.property_id = l.id GROUP BY 1, 2
"""

CITY_PRICE_STATS_SQL = """
SELECT city, kind, count(*) AS listings, min(price) AS min_price, max(price) AS max_price,
       CAST(floor((sum(CAST(price * 100 AS HUGEINT)) * 2 + count(*)) / (2 * count(*))) / 100 AS DECIMAL(12,2))
         AS avg_price
FROM listings WHERE status = 'disponible' GROUP BY 1, 2
"""

REVENUE_BY_CITY_MONTH_SQL = """
SELECT l.city, CAST(date_trunc('month', b.check_in) AS DATE) AS month, count(*) AS bookings,
       CAST(sum(b.total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(CASE WHEN b.check_out > b.check_in THEN b.check_out - b.check_in ELSE 0 END) AS BIGINT) AS nights
FROM bookings b JOIN listings l ON b.property_id = l.id
WHERE b.status IN ('confirmada', 'finalizada') GROUP BY 1, 2
"""

OWNER_PORTFOLIO_SUMMARY_SQL = """
WITH per AS (
  SELECT property_id, count(*) AS n, sum(total_price) AS v FROM bookings
  WHERE status IN ('confirmada', 'pendiente') GROUP BY 1)
SELECT l.owner_id, count(*) AS listings, count(*) FILTER (WHERE l.status = 'disponible') AS listed,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS active_bookings,
       CAST(coalesce(sum(per.v), 0) AS DECIMAL(20,2)) AS booked_value
FROM listings l LEFT JOIN per ON per.property_id = l.id GROUP BY 1
"""

ACTIVITY_BY_ACTION_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, action,
       count(DISTINCT id) AS events, count(DISTINCT user_id) AS users
FROM activity_log GROUP BY 1, 2
"""

TAG_FREQUENCY_SQL = """
SELECT tag, count(DISTINCT id) AS listings FROM (
  SELECT id, lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) AS tag FROM listings, unnest(tags) AS u(t))
WHERE tag <> '' GROUP BY 1
"""

BOOKING_PAYMENT_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT booking_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS approved,
       CAST(coalesce(sum(amount) FILTER (WHERE ok), 0) AS DECIMAL(20,2)) AS approved_amount,
       min(attempt_at) FILTER (WHERE ok) AS first_approved_at
FROM p WHERE booking_id IN (SELECT id FROM bookings) GROUP BY 1
"""

LISTING_RATING_RECOMPUTE_SQL = """
SELECT l.id, count(*) AS reviews,
       CAST(floor((sum(r.score) * 200 + count(*)) / (2 * count(*))) / 100 AS DECIMAL(3,2)) AS avg_score,
       l.rating AS stored_rating,
       coalesce(CAST(floor((sum(r.score) * 200 + count(*)) / (2 * count(*))) / 100 AS DECIMAL(3,2)) <> l.rating, true)
         AS differs
FROM reviews r JOIN listings l ON r.property_id = l.id WHERE r.score IS NOT NULL GROUP BY l.id, l.rating
"""

LISTINGS_WITH_OWNER_SQL = """
SELECT l.id, l.name, l.city, l.status, l.owner_id, u.name AS owner_name, u.email AS owner_email
FROM listings l JOIN users u ON l.owner_id = u.id
"""

BOOKINGS_WITH_LISTING_SQL = """
SELECT b.id, b.property_id, b.guest_id, b.check_in, b.check_out, b.total_price, b.status,
       l.name AS listing_name, l.city, l.kind
FROM bookings b JOIN listings l ON b.property_id = l.id
"""

BOOKINGS_WITH_GUEST_SQL = """
SELECT b.id, b.guest_id, b.property_id, b.status, u.name AS guest_name, u.email AS guest_email
FROM bookings b JOIN users u ON b.guest_id = u.id
"""

BOOKINGS_WITH_REVIEW_SQL = """
SELECT b.id, b.status, r.id AS review_id, r.score FROM bookings b LEFT JOIN reviews r ON r.booking_id = b.id
"""

REVIEWS_WITH_CONTEXT_SQL = """
SELECT r.id, r.score, r.comment, r.created_at, l.name AS listing_name, l.city, u.name AS author_name
FROM reviews r JOIN listings l ON r.property_id = l.id JOIN users u ON r.guest_id = u.id
"""

ACTIVITY_WITH_USER_SQL = """
SELECT a.id, a.user_id, a.action, a.created_at, u.name, u.role FROM activity_log a LEFT JOIN users u ON a.user_id = u.id
"""

EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(email) AS email_lower, list_sort(list(id)) AS user_ids, count(*) AS n
FROM users GROUP BY 1 HAVING count(*) >= 2
"""


def bookings_by_month(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    return reports.bookings_by_month(bookings)


def bookings_by_status_kind(spark: SparkSession, root: str) -> DataFrame:
    bookings, listings = load(spark, root, "bookings", "listings")
    return reports.bookings_by_status_kind(bookings, listings)


def occupancy_by_listing_month(spark: SparkSession, root: str) -> DataFrame:
    bookings, listings = load(spark, root, "bookings", "listings")
    return reports.occupancy_by_listing_month(bookings, listings, 2026)


def revenue_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    bookings, listings = load(spark, root, "bookings", "listings")
    return reports.revenue_by_city_month(bookings, listings)


def owner_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    listings, bookings = load(spark, root, "listings", "bookings")
    return reports.owner_portfolio_summary(listings, bookings)


def city_price_stats(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return reports.city_price_stats(listings)


def city_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return reports.city_price_quantiles_approx(listings)


def activity_by_action_day(spark: SparkSession, root: str) -> DataFrame:
    (activity,) = load(spark, root, "activity_log")
    return reports.activity_by_action_day(activity)


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.activity_sessions(*load(spark, root, "activity_log"))


#: Sessions straight from the event order of each user.
ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, action, created_at FROM activity_log WHERE user_id IS NOT NULL),
m AS (SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at, id) AS n FROM m)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
       count(*) FILTER (action = 'search') AS searches, count(*) FILTER (action = 'view_listing') AS views,
       count(*) FILTER (action = 'book_request') AS requests
FROM s GROUP BY user_id, n
"""


def booking_price_audit(spark: SparkSession, root: str) -> DataFrame:
    return pricing.booking_price_audit(*load(spark, root, "bookings", "listings", "listing_changes"))


#: The last change up to each booking, looked up booking by booking.
BOOKING_PRICE_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT change_id, id, op, changed_at, price FROM listing_changes),
p AS (SELECT b.id AS booking_id, b.total_price, date_diff('day', b.check_in, b.check_out) AS nights,
             CASE WHEN c.change_id IS NULL THEN l.price WHEN c.op <> 'delete' THEN c.price END AS listed_price
      FROM bookings b LEFT JOIN listings l ON l.id = b.property_id
      LEFT JOIN c ON c.id = b.property_id AND c.changed_at <= b.created_at
      QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC) = 1)
SELECT booking_id, listed_price, nights::int AS nights, (nights * listed_price)::decimal(20,2) AS expected_total,
       (total_price - nights * listed_price)::decimal(20,2) AS difference
FROM p
"""


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    (activity,) = load(spark, root, "activity_log")
    return reports.daily_active_users_approx(activity)


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return reports.tag_frequency(listings)


def amenity_key_profile(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = load(spark, root, "listings")
    return reports.amenity_key_profile(listings)


def booking_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    payments, bookings = load(spark, root, "payments", "bookings")
    return reports.booking_payment_summary(payments, bookings)


def most_viewed_listings(spark: SparkSession, root: str) -> DataFrame:
    (activity,) = load(spark, root, "activity_log")
    return reports.most_viewed_listings(activity)


def listing_rating_recompute(spark: SparkSession, root: str) -> DataFrame:
    listings, reviews = load(spark, root, "listings", "reviews")
    return reports.listing_rating_recompute(listings, reviews)


def listings_with_owner(spark: SparkSession, root: str) -> DataFrame:
    listings, users = load(spark, root, "listings", "users")
    return relations.listings_with_owner(listings, users)


def bookings_with_listing(spark: SparkSession, root: str) -> DataFrame:
    bookings, listings = load(spark, root, "bookings", "listings")
    return relations.bookings_with_listing(bookings, listings)


def bookings_with_guest(spark: SparkSession, root: str) -> DataFrame:
    bookings, users = load(spark, root, "bookings", "users")
    return relations.bookings_with_guest(bookings, users)


def bookings_with_review(spark: SparkSession, root: str) -> DataFrame:
    bookings, reviews = load(spark, root, "bookings", "reviews")
    return relations.bookings_with_review(bookings, reviews)


def reviews_with_context(spark: SparkSession, root: str) -> DataFrame:
    reviews, listings, users = load(spark, root, "reviews", "listings", "users")
    return relations.reviews_with_context(reviews, listings, users)


def activity_with_user(spark: SparkSession, root: str) -> DataFrame:
    activity, users = load(spark, root, "activity_log", "users")
    return relations.activity_with_user(activity, users)


def user_collections(spark: SparkSession, root: str) -> DataFrame:
    users, listings, bookings, reviews, activity = load(spark, root, "users", "listings", "bookings", "reviews",
                                                        "activity_log")
    return relations.user_collections(users, listings, bookings, reviews, activity)


def listing_collections(spark: SparkSession, root: str) -> DataFrame:
    listings, bookings, reviews = load(spark, root, "listings", "bookings", "reviews")
    return relations.listing_collections(listings, bookings, reviews)


def _all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = list(schemas.TABLES)
    return dict(zip(names, load(spark, root, *names)))


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    users, listings, bookings = load(spark, root, "users", "listings", "bookings")
    return quality.column_violations(users, listings, bookings)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_all_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(_all_tables(spark, root))


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    (users,) = load(spark, root, "users")
    return quality.email_case_collisions(users)


def review_booking_mismatch(spark: SparkSession, root: str) -> DataFrame:
    reviews, bookings = load(spark, root, "reviews", "bookings")
    return quality.review_booking_mismatch(reviews, bookings)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_summary(_all_tables(spark, root))

REVIEW_BOOKING_MISMATCH_SQL = """
SELECT r.id AS review_id, r.booking_id,
       CASE WHEN b.id IS NULL THEN 'unknown_booking'
            WHEN r.property_id IS DISTINCT FROM b.property_id THEN 'wrong_listing'
            WHEN r.guest_id IS DISTINCT FROM b.guest_id THEN 'wrong_guest'
            WHEN r.id > (SELECT min(r2.id) FROM reviews r2 WHERE r2.booking_id = r.booking_id) THEN 'second_review'
       END AS problem
FROM reviews r LEFT JOIN bookings b ON b.id = r.booking_id
WHERE problem IS NOT NULL
"""

ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'listings' AS child_table, id AS child_id, 'owner_id' AS "column", owner_id AS value FROM listings
    WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'bookings', id, 'guest_id', guest_id FROM bookings
    WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'reviews', id, 'guest_id', guest_id FROM reviews
    WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'activity_log', id, 'user_id', user_id FROM activity_log
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'bookings', id, 'property_id', property_id FROM bookings
    WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT id FROM listings)
  UNION ALL SELECT 'reviews', id, 'property_id', property_id FROM reviews
    WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT id FROM listings)
  UNION ALL SELECT 'reviews', id, 'booking_id', booking_id FROM reviews
    WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings)
  UNION ALL SELECT 'payments', payment_id, 'booking_id', booking_id FROM payments
    WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings))
"""

USER_COLLECTIONS_SQL = """
SELECT u.id,
  coalesce((SELECT list_sort(list(DISTINCT l.id)) FROM listings l WHERE l.owner_id = u.id), []) AS listing_ids,
  coalesce((SELECT list_sort(list(DISTINCT b.id)) FROM bookings b WHERE b.guest_id = u.id), []) AS booking_ids,
  coalesce((SELECT list_sort(list(DISTINCT r.id)) FROM reviews r WHERE r.guest_id = u.id), []) AS review_ids,
  coalesce((SELECT list_sort(list(DISTINCT a.id)) FROM activity_log a WHERE a.user_id = u.id), []) AS activity_ids
FROM users u
"""

LISTING_COLLECTIONS_SQL = """
SELECT l.id,
  coalesce((SELECT list_sort(list(DISTINCT b.id)) FROM bookings b WHERE b.property_id = l.id), []) AS booking_ids,
  coalesce((SELECT list_sort(list(DISTINCT r.id)) FROM reviews r WHERE r.property_id = l.id), []) AS review_ids
FROM listings l
"""

OCCUPANCY_BY_LISTING_MONTH_SQL = """
WITH nights AS (
  SELECT DISTINCT b.property_id AS listing_id, CAST(g.d AS DATE) AS d
  FROM bookings b, generate_series(CAST(b.check_in AS TIMESTAMP), CAST(b.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                   INTERVAL 1 DAY) g(d)
  WHERE b.status IN ('confirmada', 'pendiente') AND b.check_in < b.check_out
    AND b.property_id IN (SELECT id FROM listings))
SELECT listing_id, month, CAST(count(*) AS INT) AS booked_nights,
       count(*) / CAST(datediff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE)) AS DOUBLE) AS occupancy
FROM (SELECT listing_id, CAST(date_trunc('month', d) AS DATE) AS month FROM nights
      WHERE d >= DATE '2026-01-01' AND d < DATE '2027-01-01')
GROUP BY listing_id, month
"""

DUPLICATE_KEYS_SQL = """
SELECT * FROM (
  SELECT 'users' AS "table", 'id' AS "column", CAST(id AS VARCHAR) AS value, count(*) AS rows,
         count(DISTINCT users) AS distinct_rows FROM users WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'users', 'email', email, count(*), count(DISTINCT users) FROM users
    WHERE email IS NOT NULL GROUP BY email
  UNION ALL SELECT 'listings', 'id', CAST(id AS VARCHAR), count(*), count(DISTINCT listings) FROM listings
    WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'bookings', 'id', CAST(id AS VARCHAR), count(*), count(DISTINCT bookings) FROM bookings
    WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'reviews', 'id', CAST(id AS VARCHAR), count(*), count(DISTINCT reviews) FROM reviews
    WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'activity_log', 'id', CAST(id AS VARCHAR), count(*), count(DISTINCT activity_log) FROM activity_log
    WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'api_requests', 'seq', CAST(seq AS VARCHAR), count(*), count(DISTINCT api_requests)
    FROM api_requests WHERE seq IS NOT NULL GROUP BY seq
  UNION ALL SELECT 'listing_changes', 'change_id', CAST(change_id AS VARCHAR), count(*), count(DISTINCT listing_changes)
    FROM listing_changes WHERE change_id IS NOT NULL GROUP BY change_id
  UNION ALL SELECT 'payments', 'payment_id', CAST(payment_id AS VARCHAR), count(*), count(DISTINCT payments)
    FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id)
WHERE rows > 1
"""
