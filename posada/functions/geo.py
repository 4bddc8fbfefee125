"""Points as WKT text and geodesic distances on the WGS84 ellipsoid, as column expressions.

Each point is turned into Earth-centred, Earth-fixed coordinates on the ellipsoid; the
straight chord between two points is then bent into an arc of the mean Earth radius.  For
distances up to 100 km this stays within about a centimetre of the ellipsoidal geodesic, and
a chord is never longer than its arc, which makes a cube grid over the coordinates a safe
join key for distance joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (m) and flattening; the mean Earth radius (m) for chord-to-arc.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
MEAN_RADIUS = 6371008.8

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
#: WKT point text: ``POINT(lon lat)`` with optional spaces around the parentheses.
WKT_POINT = rf"^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"


def wkt_lon_lat(location: Column) -> tuple[Column, Column]:
    """(lon, lat) doubles of a WKT point, both null for null or other text or out-of-range values."""
    ok = location.rlike(WKT_POINT)
    lon = F.when(ok, F.regexp_extract(location, WKT_POINT, 1).cast("double"))
    lat = F.when(ok, F.regexp_extract(location, WKT_POINT, 2).cast("double"))
    valid = (lat.between(-90.0, 90.0)) & (lon.between(-180.0, 180.0))
    return F.when(valid, lon), F.when(valid, lat)


def ecef(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates (m) of a point on the WGS84 ellipsoid."""
    phi, lam = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1 - WGS84_E2) * F.sin(phi)
    return x, y, z


def ecef_py(lon: float, lat: float) -> tuple[float, float, float]:
    """The same coordinates for one driver-side parameter point."""
    phi, lam = math.radians(lat), math.radians(lon)
    n = WGS84_A / math.sqrt(1 - WGS84_E2 * math.sin(phi) ** 2)
    return (n * math.cos(phi) * math.cos(lam), n * math.cos(phi) * math.sin(lam), n * (1 - WGS84_E2) * math.sin(phi))


def chord_length(x1: Column, y1: Column, z1: Column, x2, y2, z2) -> Column:
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))


def arc_from_chord(chord: Column) -> Column:
    """Arc length (m) on the mean sphere for a chord length (m)."""
    two_r = F.lit(2 * MEAN_RADIUS)
    return two_r * F.asin(F.least(F.lit(1.0), chord / two_r))
