"""Validation, bulk writes, history laws, snapshots, exports, layouts and schema checks."""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from posada import schemas
from posada.operators import history, quality
from posada.plans.common import load
from posada.sources import json_export, layout, snapshots
from posada.sources.tables import SchemaMismatch, read_current, table_scan

from .conftest import rows_of, small_folders

UTC = _dt.timezone.utc
T0 = _dt.datetime(2026, 5, 1, tzinfo=UTC)


def _calls(spark, items):
    """Logged calls made up for the test: (seq, method, path, body)."""
    rows = [(seq, T0 + _dt.timedelta(seconds=seq), None, m, p, b, "192.0.2.1") for seq, m, p, b in items]
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


BOOK = {"propiedad_id": 1, "huesped_id": 2, "fecha_checkin": "2026-07-01", "fecha_checkout": "2026-07-03",
        "precio_total": 10.5}


def _book(**changes):
    body = dict(BOOK)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def _users(spark):
    """One account made up for the test."""
    return spark.createDataFrame([(1, "Ana", "a@x.com", "0" * 64, "huesped", T0)], schemas.USERS)


def _listing_body(price, **extra):
    body = {"propietario_id": 1, "nombre": "Casa", "tipo": "casa", "ciudad": "Mendoza", "direccion": "Calle 1",
            "precio": price}
    body.update(extra)
    return json.dumps(body)


@pytest.mark.parametrize("folder", small_folders())
def test_history_laws(spark, folder):
    listings, changes = load(spark, folder, "listings", "listing_changes")
    new = history.listing_cdc_upsert(listings, changes)
    diff = history.snapshot_diff(listings, new)
    assert rows_of(history.apply_diff(listings, diff).collect()) == rows_of(new.collect())
    now = _dt.datetime(2026, 9, 1, tzinfo=UTC)
    base, retained, cutoff = history.history_compact(listings, changes, now, 30)
    for at in (cutoff, cutoff + _dt.timedelta(days=10), now):
        assert rows_of(history.restore_as_of(base, retained, at).collect()) == \
            rows_of(history.restore_as_of(listings, changes, at).collect())
    early = history.restore_as_of(listings, changes, _dt.datetime(2025, 12, 31, tzinfo=UTC))
    assert rows_of(early.collect()) == rows_of(listings.collect())


def test_snapshot_round_trip(spark):
    folder = small_folders()[0]
    names = list(schemas.TABLES)
    tables = dict(zip(names, load(spark, folder, *names)))
    root = tempfile.mkdtemp(prefix="posada-snap-")
    with pytest.raises(snapshots.SnapshotNotFound):
        snapshots.snapshot_restore(spark, f"{root}/snaps", f"{root}/live")
    at = _dt.datetime(2026, 9, 1, 3, 0, 0, tzinfo=UTC)
    manifest = snapshots.snapshot_export(tables, f"{root}/snaps", at)
    assert {r["name"] for r in manifest.collect()} == {"backup_20260901_030000"}
    with pytest.raises(snapshots.SnapshotNotFound):
        snapshots.snapshot_restore(spark, f"{root}/snaps", f"{root}/live", name="backup_19990101_000000")
    restored = snapshots.snapshot_restore(spark, f"{root}/snaps", f"{root}/live")
    counts = {r["table"]: r["row_count"] for r in restored.collect()}
    assert counts == {r["table"]: r["row_count"] for r in manifest.collect()}
    live = {t: read_current(spark, f"{root}/live/{t}", schemas.TABLES[t]) for t in names}
    assert all(r["ok"] for r in snapshots.snapshot_verify(live, manifest).collect())
    changed = dict(live)
    changed["users"] = live["users"].withColumn("name", F.when(F.col("id") == F.lit(1), "X").otherwise(F.col("name")))
    changed["bookings"] = live["bookings"].unionAll(live["bookings"].limit(1))
    verdict = {r["table"]: r["ok"] for r in snapshots.snapshot_verify(changed, manifest).collect()}
    assert verdict["bookings"] is False and verdict["users"] is False and verdict["listings"] is True


def test_json_export_and_layout(spark):
    folder = small_folders()[0]
    listings, bookings = load(spark, folder, "listings", "bookings")
    root = tempfile.mkdtemp(prefix="posada-export-")
    json_export.json_export(listings, json_export.LISTING_RESPONSE, f"{root}/json")
    back = {r["id"]: json.loads(r["json"]) for r in json_export.read_export(spark, f"{root}/json").collect()}
    for r in listings.collect():
        doc = back[r["id"]]
        assert set(doc) == {k for k, _ in json_export.LISTING_RESPONSE}
        assert doc["precio"] == float(r["price"]) and doc["nombre"] == r["name"]
        assert doc["creado_en"].endswith("+00:00")
    layout.clustered_write(bookings, f"{root}/bookings", ["status"], ["check_in"])
    again = layout.read_clustered(spark, f"{root}/bookings", schemas.BOOKING_COLUMNS)
    assert rows_of(again.collect()) == rows_of(bookings.collect())


def test_table_scan_rejects_other_types(spark):
    root = tempfile.mkdtemp(prefix="posada-scan-")
    bad = spark.createDataFrame([(1, "x")], "id int, name string")
    bad.write.parquet(f"{root}/listings")
    with pytest.raises(SchemaMismatch):
        table_scan(spark, f"{root}/listings", "listings")


def test_column_violations_rules(spark):
    users = spark.createDataFrame([(1, "x" * 101, "e", "h", "r" * 21, T0), (2, None, "e2", "h", "huesped", T0)],
                                  schemas.USERS)
    listings = spark.createDataFrame([], schemas.LISTINGS)
    bookings = spark.createDataFrame([], schemas.BOOKINGS)
    got = {(r["id"], r["column"], r["rule"]) for r in quality.column_violations(users, listings, bookings).collect()}
    assert got == {(1, "name", "too_long"), (1, "role", "too_long"), (2, "name", "null")}
