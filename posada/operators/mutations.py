"""Bulk versions of the write endpoints for users and listings.

Each operator takes the stored table and the validated calls of one endpoint and returns
``(outcomes, new_table)``; inputs are left unchanged.  Outcomes follow the endpoint's
precedence: ``invalid``, then ``not_found``, then ``constraint``, else ``accepted``.  New ids
are ``id_base + seq`` with ``id_base`` the highest stored id by default.  Where a table already holds rows that
the same log made, its base makes each call see only the rows of earlier calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada import schemas
from posada.operators.admission import existed

USER_LIMITS = {"name": 100, "email": 255, "role": 20}
LISTING_LIMITS = {"name": 200, "kind": 50, "city": 100}
EDITABLE = ["owner_id", "name", "description", "kind", "city", "address", "location", "price", "amenities", "tags"]


def default_id_base(table: DataFrame) -> int:
    """Highest stored id (0 for an empty table)."""
    return int(table.agg(F.max("id")).first()[0] or 0)


def _too_long(limits: dict[str, int]):
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(c) > n, F.lit(False))
    return cond


def users_register(users: DataFrame, validated: DataFrame, id_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Registers accounts; the first otherwise valid request for an email not yet stored wins.

    The stored password hash is the unsalted SHA-256 of the UTF-8 password, kept for
    compatibility with the existing table; it is unfit for protecting real credentials.
    """
    if id_base is None:
        id_base = default_id_base(users)
    reqs = validated.where(F.col("endpoint") == "register")
    stored = users.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    flagged = reqs.join(stored, "email", "left").withColumn("_fits", ~_too_long(USER_LIMITS))
    hopeful = flagged.where(F.col("valid") & F.col("_fits") & F.col("_taken").isNull())
    winners = hopeful.groupBy("email").agg(F.min("seq").alias("seq")).withColumn("_wins", F.lit(True))
    j = flagged.join(winners, ["email", "seq"], "left")
    outcome = F.when(~F.col("valid"), "invalid").when(F.col("_wins").isNull(), "constraint").otherwise("accepted")
    outcomes = j.select("seq", outcome.alias("outcome"),
                        F.when(F.col("_wins").isNotNull(), F.col("seq") + F.lit(id_base)).alias("user_id"))
    added = j.where(F.col("_wins").isNotNull()).select(
        (F.col("seq") + F.lit(id_base)).alias("id"), "name", "email", "password_hash",
        "role", F.col("received_at").alias("created_at"))
    return outcomes, users.select(*schemas.USERS.names).unionByName(added)


def _listing_outcomes(reqs: DataFrame, users: DataFrame, listings: DataFrame | None, listing_base: int | None = None,
                      user_base: int | None = None) -> DataFrame:
    owners = users.select(F.col("id").alias("owner_id"), F.lit(True).alias("_owner"))
    j = reqs.join(owners, "owner_id", "left")
    outcome = F.when(~F.col("valid"), "invalid")
    if listings is not None:
        known = listings.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
        j = j.join(known, "target_id", "left")
        outcome = outcome.when(F.col("_known").isNull() | ~existed("target_id", listing_base), "not_found")
    bad = F.col("_owner").isNull() | ~existed("owner_id", user_base) | _too_long(LISTING_LIMITS) | F.col("price").isNull()
    outcome = outcome.when(bad, "constraint").otherwise("accepted")
    return j.withColumn("outcome", outcome)


def listings_create(listings: DataFrame, users: DataFrame, validated: DataFrame, id_base: int | None = None,
                    user_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Inserts listings; the owner must exist and values must fit.  New rows are 'disponible'."""
    if id_base is None:
        id_base = default_id_base(listings)
    reqs = _listing_outcomes(validated.where(F.col("endpoint") == "create_listing"), users, None, None, user_base)
    accepted = F.col("outcome") == "accepted"
    outcomes = reqs.select("seq", "outcome", F.when(accepted, F.col("seq") + F.lit(id_base)).alias("listing_id"))
    added = reqs.where(accepted).select(
        (F.col("seq") + F.lit(id_base)).alias("id"), *EDITABLE, F.lit("disponible").alias("status"),
        F.lit(None).cast("decimal(3,2)").alias("rating"), F.col("received_at").alias("created_at"))
    return outcomes, listings.select(*schemas.LISTING_COLUMNS).unionByName(added.select(*schemas.LISTING_COLUMNS))


def listings_replace(listings: DataFrame, users: DataFrame, validated: DataFrame, listing_base: int | None = None,
                     user_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Overwrites the ten editable fields from the accepted call with the highest seq per id.

    Omitted optional fields become null; id, status, rating and creation time are kept.
    Never inserts.
    """
    reqs = _listing_outcomes(validated.where(F.col("endpoint") == "replace_listing"), users, listings, listing_base,
                             user_base)
    outcomes = reqs.select("seq", F.col("target_id").alias("id"), "outcome")
    last = reqs.where(F.col("outcome") == "accepted").groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.struct(*EDITABLE), "seq").alias("_new"))
    j = listings.join(last, "id", "left")
    matched = F.col("_new").isNotNull()
    cols = [F.when(matched, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in EDITABLE else F.col(c)
            for c in schemas.LISTING_COLUMNS]
    return outcomes, j.select(*cols)


def listings_soft_delete(listings: DataFrame, api_calls: DataFrame, listing_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sets status 'eliminada' for listed ids of DELETE calls; idempotent, nothing cascades.

    ``api_calls`` is routed calls (endpoint, seq, target_id).
    """
    calls = api_calls.where(F.col("endpoint") == "delete_listing").select("seq", "target_id")
    known = listings.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    j = calls.join(known, "target_id", "left").withColumn("_known", F.when(existed("target_id", listing_base), F.col("_known")))
    outcomes = j.select("seq", F.col("target_id").alias("id"),
                        F.when(F.col("_known").isNotNull(), "accepted").otherwise("not_found").alias("outcome"))
    gone = j.where(F.col("_known").isNotNull()).select(F.col("target_id").alias("id")).distinct().withColumn(
        "_del", F.lit(True))
    new = listings.join(gone, "id", "left").withColumn(
        "status", F.when(F.col("_del").isNotNull(), F.lit("eliminada")).otherwise(F.col("status")))
    return outcomes, new.select(*schemas.LISTING_COLUMNS)
