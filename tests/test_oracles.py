"""Queries whose result SQL can state, compared with the same SQL run by DuckDB."""

from __future__ import annotations

import pytest

from posada.plans import reports, search, tables

from .conftest import assert_same_rows, duck, small_folders

CASES = [
    (search.free_listings, search.FREE_LISTINGS_SQL),
    (search.listed_in_city, search.LISTED_IN_CITY_SQL),
    (search.listings_search, search.LISTINGS_SEARCH_SQL),
    (search.listing_catalog, search.LISTING_CATALOG_SQL),
    (search.bookings_search, search.BOOKINGS_SEARCH_SQL),
    (search.bookings_in_dates, search.BOOKINGS_IN_DATES_SQL),
    (search.bookings_not_cancelled, search.BOOKINGS_NOT_CANCELLED_SQL),
    (search.users_public_list, search.USERS_PUBLIC_LIST_SQL),
    (search.users_by_role, search.USERS_BY_ROLE_SQL),
    (search.activity_in_range, search.ACTIVITY_IN_RANGE_SQL),
    (search.tag_search, search.TAG_SEARCH_SQL),
    (reports.bookings_by_month, reports.BOOKINGS_BY_MONTH_SQL),
    (reports.bookings_by_status_kind, reports.BOOKINGS_BY_STATUS_KIND_SQL),
    (reports.city_price_stats, reports.CITY_PRICE_STATS_SQL),
    (reports.revenue_by_city_month, reports.REVENUE_BY_CITY_MONTH_SQL),
    (reports.owner_portfolio_summary, reports.OWNER_PORTFOLIO_SUMMARY_SQL),
    (reports.activity_by_action_day, reports.ACTIVITY_BY_ACTION_DAY_SQL),
    (reports.activity_sessions, reports.ACTIVITY_SESSIONS_SQL),
    (reports.booking_price_audit, reports.BOOKING_PRICE_AUDIT_SQL),
    (reports.tag_frequency, reports.TAG_FREQUENCY_SQL),
    (reports.booking_payment_summary, reports.BOOKING_PAYMENT_SUMMARY_SQL),
    (reports.listing_rating_recompute, reports.LISTING_RATING_RECOMPUTE_SQL),
    (reports.listings_with_owner, reports.LISTINGS_WITH_OWNER_SQL),
    (reports.bookings_with_listing, reports.BOOKINGS_WITH_LISTING_SQL),
    (reports.bookings_with_guest, reports.BOOKINGS_WITH_GUEST_SQL),
    (reports.bookings_with_review, reports.BOOKINGS_WITH_REVIEW_SQL),
    (reports.reviews_with_context, reports.REVIEWS_WITH_CONTEXT_SQL),
    (reports.activity_with_user, reports.ACTIVITY_WITH_USER_SQL),
    (reports.email_case_collisions, reports.EMAIL_CASE_COLLISIONS_SQL),
    (search.double_booking_audit, search.DOUBLE_BOOKING_AUDIT_SQL),
    (search.users_by_id, search.USERS_BY_ID_SQL),
    (search.listings_by_id, search.LISTINGS_BY_ID_SQL),
    (search.bookings_by_id, search.BOOKINGS_BY_ID_SQL),
    (search.free_date_ranges, search.FREE_DATE_RANGES_SQL),
    (reports.review_booking_mismatch, reports.REVIEW_BOOKING_MISMATCH_SQL),
    (reports.orphan_rows, reports.ORPHAN_ROWS_SQL),
    (reports.user_collections, reports.USER_COLLECTIONS_SQL),
    (reports.listing_collections, reports.LISTING_COLLECTIONS_SQL),
    (reports.occupancy_by_listing_month, reports.OCCUPANCY_BY_LISTING_MONTH_SQL),
    (reports.duplicate_keys, reports.DUPLICATE_KEYS_SQL),
    (tables.bookings_response_export, tables.BOOKINGS_RESPONSE_EXPORT_SQL),
    (tables.listing_cdc_upsert, tables.LISTING_CDC_UPSERT_SQL),
    (tables.listing_restore_as_of, tables.LISTING_RESTORE_AS_OF_SQL),
]


@pytest.mark.parametrize("folder", small_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    con = duck(folder)
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())
