"""The raw API call log turned into one typed row per call.

Each logged HTTP call is routed to its endpoint from the method and the path without its
query string, and its body is checked to be one JSON object without repeated keys.  Calls
whose body fails the check form the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.functions import jsonx

#: Endpoint names, with the method and path pattern each one serves.
ROUTES = [
    ("book", "POST", r"^/reservas/$"),
    ("set_status", "PATCH", r"^/reservas/([0-9]+)/estado$"),
    ("register", "POST", r"^/usuarios/$"),
    ("create_listing", "POST", r"^/propiedades/$"),
    ("replace_listing", "PUT", r"^/propiedades/([0-9]+)$"),
    ("delete_listing", "DELETE", r"^/propiedades/([0-9]+)$"),
    ("search_listings", "GET", r"^/propiedades/$"),
    ("search_bookings", "GET", r"^/reservas/$"),
    ("lookup", "GET", r"^/(?:usuarios|propiedades|reservas)/([0-9]+)$"),
]

#: Endpoints whose calls carry a JSON body that changes data.
WRITE_ENDPOINTS = ("book", "set_status", "register", "create_listing", "replace_listing")


def distinct_calls(api_requests: DataFrame) -> DataFrame:
    """One row per seq.

    The log stores a repeated call as an exact copy of the whole row, so a hash
    aggregation over all columns removes repeats (map-side first) without the sort that
    keeping the first value of each string column per seq would need.
    """
    return api_requests.distinct()


def _endpoint(method: Column, route: Column) -> tuple[Column, Column]:
    endpoint = F.lit("unknown")
    target = F.lit(None).cast("string")
    for name, verb, pattern in reversed(ROUTES):
        hit = (method == verb) & route.rlike(pattern)
        endpoint = F.when(hit, F.lit(name)).otherwise(endpoint)
        if "(" in pattern.replace("(?:", ""):
            target = F.when(hit, F.regexp_extract(route, pattern, 1)).otherwise(target)
    return endpoint, target


def route_calls(calls: DataFrame) -> DataFrame:
    """Adds endpoint, target_id, query, the parsed body ``v`` and ``body_ok``.

    ``body_ok`` holds for GET and DELETE calls, and otherwise when the body is one JSON
    object with no repeated key.
    """
    route = F.regexp_extract(F.col("path"), r"^([^?]*)", 1)
    endpoint, target = _endpoint(F.col("method"), route)
    query = F.when(F.col("path").contains("?"), F.regexp_extract(F.col("path"), r"\?(.*)$", 1))
    routed = calls.select(
        "*",
        endpoint.alias("endpoint"),
        target.try_cast("bigint").alias("target_id"),
        query.alias("query"),
        jsonx.parse(F.col("body")).alias("v"),
    )
    no_body = F.col("method").isin("GET", "DELETE")
    return routed.withColumn("body_ok", no_body | jsonx.is_object(F.col("v")))


def request_log(api_requests: DataFrame) -> DataFrame:
    """One typed row per distinct call: seq, received_at, endpoint, target_id, body_ok."""
    routed = route_calls(distinct_calls(api_requests))
    return routed.select("seq", "received_at", "endpoint", "target_id", "body_ok")


def routed_calls(api_requests: DataFrame) -> DataFrame:
    """Every distinct call with its endpoint, without its body."""
    return route_calls(distinct_calls(api_requests)).drop("v", "body")


def quarantine(api_requests: DataFrame) -> DataFrame:
    """Distinct calls whose body is not one JSON object without repeated keys.

    Only bodies of endpoints that take no password are kept, since a broken body may hold one in plain text; a call
    to an unknown path may be a mistyped registration.
    """
    routed = route_calls(distinct_calls(api_requests)).where(~F.col("body_ok")).drop("v")
    return routed.withColumn("body", F.when(~F.col("endpoint").isin("register", "unknown"), F.col("body")))
