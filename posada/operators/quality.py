"""Data-quality checks over the stored tables, each returning one row per finding.

Checks run on their own as a nightly job (:func:`data_quality_summary`) and their rules are
the same ones the write operators enforce.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions import jsonx
from posada import schemas
from posada.operators.availability import double_booking_audit

#: Required (NOT NULL) columns per table.
REQUIRED = {
    "users": [f.name for f in schemas.USERS.fields],
    "listings": ["id", "owner_id", "name", "kind", "city", "address", "price", "status", "created_at"],
    "bookings": [f.name for f in schemas.BOOKINGS.fields],
}

#: Maximum lengths in characters.
MAX_LENGTH = {
    "users": {"name": 100, "email": 255, "role": 20},
    "listings": {"name": 200, "kind": 50, "city": 100, "status": 20},
    "bookings": {"status": 20},
}

#: Decimal columns and the precision they must fit.
DECIMALS = {
    "listings": {"price": (10, 2), "rating": (3, 2)},
    "bookings": {"total_price": (10, 2)},
}


def _violations_of(df: DataFrame, table: str) -> DataFrame:
    checks = []
    for c in REQUIRED.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.lit("null").alias("rule"))))
    for c, n in MAX_LENGTH.get(table, {}).items():
        checks.append(F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column"), F.lit("too_long").alias("rule"))))
    for c, (p, s) in DECIMALS.get(table, {}).items():
        bad = F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull()
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), F.lit("overflow").alias("rule"))))
    found = df.select(F.col("id"), F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return found.select(F.lit(table).alias("table"), "id", "v.column", "v.rule").distinct()


def column_violations(users: DataFrame, listings: DataFrame, bookings: DataFrame) -> DataFrame:
    """(table, id, column, rule) for nulls in required columns, over-long text and decimal overflow."""
    parts = [_violations_of(users, "users"), _violations_of(listings, "listings"), _violations_of(bookings, "bookings")]
    return reduce(DataFrame.unionByName, parts)


def _duplicates_of(df: DataFrame, table: str, column: str) -> DataFrame:
    """Key values in more than one row: rows with the value, and distinct whole rows among them."""
    keyed = df.where(F.col(column).isNotNull())
    repeated = keyed.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    rows = keyed.join(repeated.select(column), column, "left_semi")
    distinct_rows = rows.select(column, jsonx.row_text(df.columns).alias("_row")).groupBy(column).agg(
        F.countDistinct("_row").alias("distinct_rows"))
    return repeated.join(distinct_rows, column, "inner").select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), F.col(column).cast("string").alias("value"),
        "rows", "distinct_rows")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of each table's first column, and of users.email (exact)."""
    parts = [_duplicates_of(df, name, df.columns[0]) for name, df in tables.items()]
    if "users" in tables:
        parts.append(_duplicates_of(tables["users"], "users", "email"))
    return reduce(DataFrame.unionByName, parts)


#: References checked by :func:`orphan_rows`: (child table, column, parent table).
REFERENCES = [
    ("listings", "owner_id", "users"),
    ("bookings", "guest_id", "users"),
    ("reviews", "guest_id", "users"),
    ("activity_log", "user_id", "users"),
    ("bookings", "property_id", "listings"),
    ("reviews", "property_id", "listings"),
    ("reviews", "booking_id", "bookings"),
    ("payments", "booking_id", "bookings"),
]


def _orphans_of(child: DataFrame, child_table: str, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null reference has no parent.

    The referenced values are first reduced to distinct values and anti-joined with the
    parent keys, so a hot key (one account behind much of the log) is collapsed before
    any shuffle; only the dangling values are joined back to the child rows.
    """
    child_id = child.columns[0]
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    dangling = values.join(parent.select(F.col("id").alias("value")), "value", "left_anti")
    rows = child.select(F.col(child_id).alias("child_id"), F.col(column).alias("value")).join(dangling, "value", "inner")
    return rows.select(F.lit(child_table).alias("child_table"), "child_id", F.lit(column).alias("column"),
                       "value").distinct()


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, child_id, column, value) for references to missing rows; deleted listings exist."""
    parts = [_orphans_of(tables[c], c, col, tables[p]) for c, col, p in REFERENCES if c in tables and p in tables]
    return reduce(DataFrame.unionByName, parts)


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Lower-cased emails shared by two or more accounts, with their ids ascending."""
    keyed = users.select("id", F.lower("email").alias("email_lower")).where(F.col("email_lower").isNotNull())
    shared = keyed.groupBy("email_lower").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    ids = keyed.join(shared.select("email_lower"), "email_lower", "left_semi").groupBy("email_lower").agg(
        F.sort_array(F.collect_list("id")).alias("user_ids"))
    return ids.join(shared, "email_lower", "inner").select("email_lower", "user_ids", "n")


def review_booking_mismatch(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reviews with the first problem that applies: unknown booking, wrong listing or guest, second review."""
    b = bookings.select(F.col("id").alias("booking_id"), F.col("property_id").alias("b_property_id"),
                        F.col("guest_id").alias("b_guest_id"), F.lit(True).alias("_known"))
    first = reviews.groupBy("booking_id").agg(F.min("id").alias("_first"))
    j = reviews.select("id", "booking_id", "property_id", "guest_id").join(b, "booking_id", "left").join(
        first, "booking_id", "left")
    problem = (
        F.when(F.col("_known").isNull(), "unknown_booking")
        .when(~F.col("property_id").eqNullSafe(F.col("b_property_id")), "wrong_listing")
        .when(~F.col("guest_id").eqNullSafe(F.col("b_guest_id")), "wrong_guest")
        .when(F.col("id") > F.col("_first"), "second_review")
    )
    return j.select(F.col("id").alias("review_id"), "booking_id", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Findings per (table, check) for every check, keeping only checks with findings."""
    cv = column_violations(tables["users"], tables["listings"], tables["bookings"]).groupBy(
        "table", F.col("rule").alias("check")).agg(F.count(F.lit(1)).alias("findings"))
    dk = duplicate_keys(tables).groupBy("table").agg(F.count(F.lit(1)).alias("findings")).select(
        "table", F.lit("duplicate_key").alias("check"), "findings")
    orphans = orphan_rows(tables).groupBy(
        F.col("child_table").alias("table"), F.concat(F.lit("orphan:"), F.col("column")).alias("check")).agg(
        F.count(F.lit(1)).alias("findings"))
    email = email_case_collisions(tables["users"]).agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("users").alias("table"), F.lit("email_case").alias("check"), "findings")
    reviews = review_booking_mismatch(tables["reviews"], tables["bookings"]).groupBy(
        F.lit("reviews").alias("table"), F.col("problem").alias("check")).agg(F.count(F.lit(1)).alias("findings"))
    doubles = double_booking_audit(tables["bookings"]).agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("bookings").alias("table"), F.lit("double_booking").alias("check"), "findings")
    out = reduce(DataFrame.unionByName, [cv, dk, orphans, email, reviews, doubles])
    return out.where(F.col("findings") > 0).select("table", "check", F.col("findings").cast("bigint"))
