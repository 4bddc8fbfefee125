"""Distance search around a point and the distance self-join of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions import geo


def located(listings: DataFrame) -> DataFrame:
    """Listings with a readable WKT point, with Earth-centred coordinates x, y, z."""
    lon, lat = geo.wkt_lon_lat(F.col("location"))
    with_ll = listings.select("*", lon.alias("_lon"), lat.alias("_lat")).where(F.col("_lat").isNotNull())
    x, y, z = geo.ecef(F.col("_lon"), F.col("_lat"))
    return with_ll.select("*", x.alias("x"), y.alias("y"), z.alias("z")).drop("_lon", "_lat")


def radius_search(listings: DataFrame, lon: float, lat: float, metres: float) -> DataFrame:
    """Listings within ``metres`` of (lon, lat), any status, nearest first: id, name, distance_m.

    A box of half-side ``metres`` around the centre in Earth-centred coordinates is a cheap
    pre-filter: a chord is never longer than its arc.
    """
    cx, cy, cz = geo.ecef_py(lon, lat)
    pts = located(listings)
    box = ((F.abs(F.col("x") - cx) <= metres) & (F.abs(F.col("y") - cy) <= metres)
           & (F.abs(F.col("z") - cz) <= metres))
    dist = geo.arc_from_chord(geo.chord_length(F.col("x"), F.col("y"), F.col("z"), F.lit(cx), F.lit(cy), F.lit(cz)))
    return (pts.where(box).select("id", "name", dist.alias("distance_m"))
            .where(F.col("distance_m") <= metres).orderBy("distance_m", "id"))


def _within(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """Pairs of points (x, y, z) at most ``metres`` apart, with both sides' other columns and distance_m.

    Points are placed in cubes of side ``metres`` in Earth-centred coordinates; each left point
    is matched against the 27 cubes around its own, an equi-join on the cube key, and the
    exact distance filters the candidates.
    """
    side, axes = float(metres), ("x", "y", "z")
    probe = left.withColumnsRenamed({c: f"from_{c}" for c in axes})
    build = right
    for c in axes:
        cell = F.floor(F.col(f"from_{c}") / side)
        probe = probe.withColumn(f"cube_{c}", F.explode(F.array(cell - 1, cell, cell + 1)))
        build = build.withColumn(f"cube_{c}", F.floor(F.col(c) / side))
    pairs = probe.join(build, [f"cube_{c}" for c in axes])
    chord = geo.chord_length(*[F.col(f"from_{c}") for c in axes], *[F.col(c) for c in axes])
    return pairs.withColumn("distance_m", geo.arc_from_chord(chord)).where(F.col("distance_m") <= side)


def nearby_listings(listings: DataFrame, metres: float) -> DataFrame:
    """Ordered pairs (id, other_id) of distinct listings within ``metres`` of each other."""
    points = located(listings).select("id", "x", "y", "z")
    return _within(points, points.withColumnRenamed("id", "other_id"), metres).where(
        F.col("id") != F.col("other_id")).select("id", "other_id", "distance_m")


def listings_near_centres(listings: DataFrame, centres: DataFrame, metres: float) -> DataFrame:
    """Every listing, of any status, within ``metres`` of each centre (centre, lon, lat).

    A listing near several centres appears once for each.  Centres without coordinates match nothing.
    """
    x, y, z = geo.ecef(F.col("lon"), F.col("lat"))
    points = centres.select("centre", x.alias("x"), y.alias("y"), z.alias("z"))
    return _within(points, located(listings).select("id", "name", "x", "y", "z"), metres).select(
        "centre", "id", "name", "distance_m")
