"""Jobs that write tables: user and listing changes, the change feed, snapshots, exports, layouts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from posada import schemas
from posada.operators import history, mutations, serving
from posada.plans.common import load, output_folder, validated_calls, write_and_read
from posada.sources import json_export, layout, requests, snapshots
from posada.sources.tables import read_current, table_path, table_scan as scan, write_version

UTC = _dt.timezone.utc
#: Example times: the restore point, the compaction clock and the snapshot time.
RESTORE_AT = _dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC)
COMPACT_NOW = _dt.datetime(2026, 9, 1, 0, 0, 0, tzinfo=UTC)
SNAPSHOT_AT = _dt.datetime(2026, 9, 1, 3, 0, 0, tzinfo=UTC)


def user_registration_batch(spark: SparkSession, root: str) -> DataFrame:
    users, api = load(spark, root, "users", "api_requests")
    out = output_folder(spark, "user_registration_batch")
    outcomes, new_users = mutations.users_register(users, validated_calls(api, f"{out}/requests"))
    result = write_and_read(outcomes, f"{out}/outcomes")
    write_version(new_users, f"{out}/users")
    return result


def listing_create_batch(spark: SparkSession, root: str) -> DataFrame:
    listings, users, api = load(spark, root, "listings", "users", "api_requests")
    out = output_folder(spark, "listing_create_batch")
    outcomes, new_listings = mutations.listings_create(listings, users, validated_calls(api, f"{out}/requests"))
    result = write_and_read(outcomes, f"{out}/outcomes")
    write_version(new_listings, f"{out}/listings")
    return result


def listing_replace_batch(spark: SparkSession, root: str) -> DataFrame:
    listings, users, api = load(spark, root, "listings", "users", "api_requests")
    out = output_folder(spark, "listing_replace_batch")
    outcomes, new_listings = mutations.listings_replace(listings, users, validated_calls(api, f"{out}/requests"))
    write_and_read(outcomes, f"{out}/outcomes")
    folder = write_version(new_listings, f"{out}/listings")
    return spark.read.schema(schemas.LISTINGS).parquet(folder)


def listing_soft_delete_batch(spark: SparkSession, root: str) -> DataFrame:
    listings, api = load(spark, root, "listings", "api_requests")
    out = output_folder(spark, "listing_soft_delete_batch")
    calls = requests.route_calls(requests.distinct_calls(api)).drop("v")
    outcomes, new_listings = mutations.listings_soft_delete(listings, calls)
    write_and_read(outcomes, f"{out}/outcomes")
    folder = write_version(new_listings, f"{out}/listings")
    return spark.read.schema(schemas.LISTINGS).parquet(folder)


def listing_cdc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the change feed; the new listings table is written as a new version folder."""
    listings, changes = load(spark, root, "listings", "listing_changes")
    out = output_folder(spark, "listing_cdc_upsert")
    write_version(history.listing_cdc_upsert(listings, changes), f"{out}/listings")
    return read_current(spark, f"{out}/listings", schemas.LISTINGS)


def listing_restore_as_of(spark: SparkSession, root: str) -> DataFrame:
    listings, changes = load(spark, root, "listings", "listing_changes")
    return history.restore_as_of(listings, changes, RESTORE_AT)


def listing_history_compact(spark: SparkSession, root: str) -> DataFrame:
    """Writes the new base and the retained changes; older changes are not carried over."""
    listings, changes = load(spark, root, "listings", "listing_changes")
    out = output_folder(spark, "listing_history_compact")
    base, retained, _ = history.history_compact(listings, changes, COMPACT_NOW, 30)
    write_and_read(retained, f"{out}/listing_changes")
    return write_and_read(base, f"{out}/listings")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    listings, changes = load(spark, root, "listings", "listing_changes")
    return history.snapshot_diff(listings, history.listing_cdc_upsert(listings, changes))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = list(schemas.TABLES)
    return dict(zip(names, load(spark, root, *names)))


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "snapshot_export")
    return snapshots.snapshot_export(_tables(spark, root), f"{out}/snapshots", SNAPSHOT_AT)


def snapshot_restore(spark: SparkSession, root: str) -> DataFrame:
    """Exports the tables to a snapshot, then restores the newest snapshot into a live folder."""
    out = output_folder(spark, "snapshot_restore")
    snapshots.snapshot_export(_tables(spark, root), f"{out}/snapshots", SNAPSHOT_AT)
    return snapshots.snapshot_restore(spark, f"{out}/snapshots", f"{out}/live")


def snapshot_verify(spark: SparkSession, root: str) -> DataFrame:
    """Exports, restores, and checks the restored tables against the manifest."""
    out = output_folder(spark, "snapshot_verify")
    manifest = snapshots.snapshot_export(_tables(spark, root), f"{out}/snapshots", SNAPSHOT_AT)
    snapshots.snapshot_restore(spark, f"{out}/snapshots", f"{out}/live")
    live = {t: read_current(spark, f"{out}/live/{t}", schemas.TABLES[t]) for t in schemas.TABLES}
    return snapshots.snapshot_verify(live, manifest)


def response_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes listings and users (without password hashes) as JSON lines; returns the listings read back."""
    listings, users = load(spark, root, "listings", "users")
    out = output_folder(spark, "response_json_export")
    json_export.json_export(listings, json_export.LISTING_RESPONSE, f"{out}/listings")
    json_export.json_export(users, json_export.USER_RESPONSE, f"{out}/users")
    return json_export.read_export(spark, f"{out}/listings")


def bookings_response_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes all bookings as JSON lines in the API response shape; returns the lines read back."""
    (bookings,) = load(spark, root, "bookings")
    out = output_folder(spark, "bookings_response_export")
    json_export.json_export(bookings, json_export.BOOKING_RESPONSE, out)
    return json_export.read_bookings_export(spark, out)


def search_request_serving(spark: SparkSession, root: str) -> DataFrame:
    api, listings, bookings = load(spark, root, "api_requests", "listings", "bookings")
    calls = requests.route_calls(requests.distinct_calls(api)).drop("v")
    return serving.search_request_serving(calls, listings, bookings)


def lookup_request_serving(spark: SparkSession, root: str) -> DataFrame:
    api, users, listings, bookings = load(spark, root, "api_requests", "users", "listings", "bookings")
    calls = requests.route_calls(requests.distinct_calls(api)).drop("v")
    return serving.lookup_request_serving(calls, users, listings, bookings)


def clustered_layout_write(spark: SparkSession, root: str) -> DataFrame:
    (bookings,) = load(spark, root, "bookings")
    out = output_folder(spark, "clustered_layout_write")
    layout.clustered_write(bookings, f"{out}/bookings", ["status"], ["check_in"])
    return layout.read_clustered(spark, f"{out}/bookings", schemas.BOOKING_COLUMNS)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The listings files under the declared schema; a file with other column types is an error."""
    from posada.session import apply_conf

    apply_conf(spark)
    return scan(spark, table_path(root, "listings"), "listings", verify_all_files=True)



#: Stored bookings under the keys of the API response.
BOOKINGS_RESPONSE_EXPORT_SQL = """
SELECT id, property_id AS propiedad_id, guest_id AS huesped_id, check_in AS fecha_checkin,
       check_out AS fecha_checkout, total_price AS precio_total, status AS estado, created_at AS creado_en
FROM bookings
"""

#: Listings after every change: the last change per id by (changed_at, change_id) wins.
LISTING_CDC_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, owner_id, name, description, kind, city, address, location, price, amenities, tags, status, rating,
       created_at FROM last WHERE op <> 'delete'
UNION ALL
SELECT * FROM listings WHERE id NOT IN (SELECT id FROM last)
"""

#: Listings as they stood at 2026-06-30 23:59:59 UTC.
LISTING_RESTORE_AS_OF_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes WHERE changed_at <= TIMESTAMPTZ '2026-06-30 23:59:59+00'),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, owner_id, name, description, kind, city, address, location, price, amenities, tags, status, rating,
       created_at FROM last WHERE op <> 'delete'
UNION ALL
SELECT * FROM listings WHERE id NOT IN (SELECT id FROM last)
"""
