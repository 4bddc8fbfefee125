"""Recovery of the service's tables from a backup and the log of write calls since.

Every call sees the tables as earlier calls left them.  A row made by a call has the id ``base + seq``,
``base`` being the highest id of its table's backup, so the id itself tells from which call on the row exists:
accounts can be registered first, then listings created, replaced and deleted, then stays booked, each over the
whole log at once, and none of them sees a row before its time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.operators import admission, mutations


def recover(users: DataFrame, listings: DataFrame, bookings: DataFrame, validated: DataFrame, deletions: DataFrame,
            keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Serves all write calls in ``seq`` order; returns one row (seq, endpoint, outcome, id) per call.

    ``validated`` holds the validated calls, ``deletions`` the routed ``delete_listing`` calls (endpoint, seq,
    target_id).  ``keep(table, name)`` writes the tables ``users``, ``listings`` and ``bookings``, and what several
    steps read, and returns them read back.  ``id`` is the new id of an accepted call that makes a row, and the id
    in the path of one that changes a row, whatever its outcome.
    """
    user_base, listing_base, booking_base = (mutations.default_id_base(table) for table in (users, listings, bookings))
    registered, all_users = mutations.users_register(users, validated, user_base)
    all_users = keep(all_users, "users")

    created, all_listings = mutations.listings_create(listings, all_users, validated, listing_base, user_base)
    all_listings = keep(all_listings, "created_listings")
    replaced, changed = mutations.listings_replace(all_listings, all_users, validated, listing_base, user_base)
    deleted, changed = mutations.listings_soft_delete(changed, deletions, listing_base)
    keep(changed, "listings")

    booked, all_bookings = admission.replay(
        bookings, all_listings, all_users, validated, booking_base, materialize=lambda fold: keep(fold, "decisions"),
        listing_base=listing_base, user_base=user_base)
    keep(all_bookings, "bookings")

    outcomes = booked.select("seq", "endpoint", "outcome", F.col("booking_id").alias("id"))
    for endpoint, found in (("register", registered.withColumnRenamed("user_id", "id")),
                            ("create_listing", created.withColumnRenamed("listing_id", "id")),
                            ("replace_listing", replaced), ("delete_listing", deleted)):
        outcomes = outcomes.unionByName(found.select("seq", F.lit(endpoint).alias("endpoint"), "outcome", "id"))
    return keep(outcomes, "outcomes")
