"""Queries checked against plain-Python versions computed from the same stored rows."""

from __future__ import annotations

import collections
import json
import math
import re
import urllib.parse

import pytest

from posada.operators import geo, search
from posada.plans.common import load

from .conftest import small_folders


def _rows(df, *cols):
    return [r.asDict() for r in df.select(*cols).collect()]


def vincenty(lon1, lat1, lon2, lat2):
    """Inverse geodesic distance on WGS84 (Vincenty 1975), metres."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    if lon1 == lon2 and lat1 == lat2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sin_l, cos_l = math.sin(lam), math.cos(lam)
        sin_s = math.sqrt((cosU2 * sin_l) ** 2 + (cosU1 * sinU2 - sinU1 * cosU2 * cos_l) ** 2)
        if sin_s == 0:
            return 0.0
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cos_l
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sin_l / sin_s
        cos2a = 1 - sin_a ** 2
        cos2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        C = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev = lam
        lam = L + (1 - C) * f * sin_a * (sigma + C * sin_s * (cos2sm + C * cos_s * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = cos2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_s * (cos2sm + B / 4 * (cos_s * (-1 + 2 * cos2sm ** 2)
                                        - B / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
    return b * A * (sigma - ds)


_POINT = re.compile(r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$")


def _point(text):
    if text is None:
        return None
    m = _POINT.match(text)
    if not m:
        return None
    try:
        lon, lat = float(m.group(1)), float(m.group(2))
    except ValueError:
        return None
    return (lon, lat) if -90 <= lat <= 90 and -180 <= lon <= 180 else None


@pytest.mark.parametrize("folder", small_folders())
def test_radius_search_matches_vincenty(spark, folder):
    (listings,) = load(spark, folder, "listings")
    got = {r["id"]: r["distance_m"] for r in geo.radius_search(listings, -68.8272, -32.8895, 5000).collect()}
    want = {}
    for r in _rows(listings, "id", "location"):
        p = _point(r["location"])
        if p is not None:
            d = vincenty(-68.8272, -32.8895, *p)
            if d <= 5000:
                want[r["id"]] = d
    near_edge = {i for i in set(got) ^ set(want)
                 if abs((got.get(i) or want.get(i)) - 5000) < 0.01}
    assert set(got) - near_edge == set(want) - near_edge
    for i in set(got) & set(want):
        assert abs(got[i] - want[i]) < 0.01


@pytest.mark.parametrize("folder", small_folders())
def test_nearby_listings_matches_all_pairs(spark, folder):
    (listings,) = load(spark, folder, "listings")
    got = {(r["id"], r["other_id"]): r["distance_m"] for r in geo.nearby_listings(listings, 1000).collect()}
    pts = [(r["id"], _point(r["location"])) for r in _rows(listings, "id", "location")]
    pts = [(i, p) for i, p in pts if p is not None]
    want = {}
    for i, p in pts:
        for j, q in pts:
            if i != j:
                d = vincenty(*p, *q)
                if d <= 1000:
                    want[(i, j)] = d
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 0.01 for k in got)


@pytest.mark.parametrize("folder", small_folders())
def test_listings_near_centres_matches_all_pairs(spark, folder):
    """The centres are made up for the test; two of them overlap and one has no coordinates."""
    places = {"plaza": (-68.8272, -32.8895), "station": (-68.84, -32.89), "far": (10.0, 50.0), "unplaced": (None, None)}
    centres = spark.createDataFrame([(c, *p) for c, p in places.items()], "centre string, lon double, lat double")
    (listings,) = load(spark, folder, "listings")
    got = {(r.centre, r.id): r.distance_m for r in geo.listings_near_centres(listings, centres, 5000).collect()}
    want = {}
    for r in _rows(listings, "id", "location"):
        p = _point(r["location"])
        for centre, c in places.items():
            if p is not None and c[0] is not None and vincenty(*c, *p) <= 5000:
                want[(centre, r["id"])] = vincenty(*c, *p)
    assert want and set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-5 * want[k] + 1e-6 for k in got)


def _words(text):
    return set(re.findall(r"[^\W_]+", text.lower())) if text is not None else None


@pytest.mark.parametrize("folder", small_folders())
@pytest.mark.parametrize("mode", ["all", "any"])
def test_text_and_tag_search(spark, folder, mode):
    (listings,) = load(spark, folder, "listings")
    rows = _rows(listings, "id", "description", "tags")
    terms = ["pileta", "montaña"]
    got = {r["id"] for r in search.description_search(listings, terms, mode).collect()}
    pick = all if mode == "all" else any
    want = {r["id"] for r in rows if r["description"] is not None and pick(t in _words(r["description"]) for t in terms)}
    assert got == want
    tags = ["wifi", "pileta"]
    got = {r["id"] for r in search.tag_search(listings, tags, mode).collect()}
    want = {r["id"] for r in rows if r["tags"] is not None and pick(t in r["tags"] for t in tags)}
    assert got == want


def _json_object(text):
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None

    def has_dupes(node):
        if isinstance(node, list) and node and all(isinstance(x, tuple) and len(x) == 2 for x in node):
            keys = [k for k, _ in node]
            return len(keys) != len(set(keys)) or any(has_dupes(v) for _, v in node)
        if isinstance(node, list):
            return any(has_dupes(v) for v in node)
        return False
    if not isinstance(pairs, list) or (pairs and not all(isinstance(x, tuple) for x in pairs)) or has_dupes(pairs):
        return None
    return json.loads(text)


def _jtype(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _params(query):
    out = {}
    for part in (query or "").split("&"):
        k, _, v = part.partition("=")
        out[urllib.parse.unquote_plus(k)] = urllib.parse.unquote_plus(v)
    return out
