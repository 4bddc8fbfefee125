"""Table history for listings: applying the change feed, restoring as of a time, compacting,
and the incremental difference between two versions.

Changes for one id apply in order of ``(changed_at, change_id)``; insert and update both
set the whole row, delete removes it.  Only the last change per id up to a time matters, so
each id is reduced with ``max_by`` (a partial aggregation, safe for hot ids) instead of a
per-id sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada import schemas

_VALUES = schemas.LISTING_COLUMNS[1:]


def latest_changes(changes: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """The last change per id (up to ``at``), with its op and full row."""
    c = changes if at is None else changes.where(F.col("changed_at") <= F.lit(at))
    order = F.struct("changed_at", "change_id")
    return c.groupBy("id").agg(
        F.max_by(F.struct("op", "changed_at", "change_id", *_VALUES), order).alias("_last")).select(
        "id", "_last.*")


def apply_changes(snapshot: DataFrame, last: DataFrame) -> DataFrame:
    """The snapshot with each id's last change applied (upsert or delete)."""
    j = snapshot.select(*schemas.LISTING_COLUMNS).alias("s").join(
        last.alias("c"), F.col("s.id") == F.col("c.id"), "full_outer")
    changed = F.col("c.id").isNotNull()
    keep = (changed & (F.col("c.op") != "delete")) | (~changed)
    cols = [F.coalesce(F.col("c.id"), F.col("s.id")).alias("id")] + [
        F.when(changed, F.col(f"c.{v}")).otherwise(F.col(f"s.{v}")).alias(v) for v in _VALUES]
    return j.where(keep).select(*cols)


def listing_cdc_upsert(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Current listings after every change in the feed."""
    return apply_changes(listings, latest_changes(changes))


def restore_as_of(listings: DataFrame, changes: DataFrame, at: _dt.datetime) -> DataFrame:
    """Listings as they stood at ``at``: the base snapshot plus changes with changed_at <= at."""
    return apply_changes(listings, latest_changes(changes, at))


def history_compact(listings: DataFrame, changes: DataFrame, now: _dt.datetime,
                    keep_days: int = 30) -> tuple[DataFrame, DataFrame, _dt.datetime]:
    """Folds changes up to ``now - keep_days`` into a new base; returns (base, retained, cutoff).

    For every time at or after the cutoff, restoring from the new base and the retained
    changes equals restoring from the old base and all changes.
    """
    cutoff = now - _dt.timedelta(days=keep_days)
    base = restore_as_of(listings, changes, cutoff)
    retained = changes.where(F.col("changed_at") > F.lit(cutoff)).dropDuplicates(["change_id"])
    return base, retained, cutoff


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two versions keyed by id: op, then the new row (id only for deletes)."""
    o = old.select(*schemas.LISTING_COLUMNS).alias("o")
    n = new.select(*schemas.LISTING_COLUMNS).alias("n")
    j = o.join(n, F.col("o.id") == F.col("n.id"), "full_outer")
    in_old, in_new = F.col("o.id").isNotNull(), F.col("n.id").isNotNull()
    differs = F.lit(False)
    for v in _VALUES:
        differs = differs | ~_same(F.col(f"o.{v}"), F.col(f"n.{v}"))
    op = F.when(in_new & ~in_old, "insert").when(in_old & ~in_new, "delete").when(differs, "update")
    cols = [op.alias("op"), F.coalesce(F.col("n.id"), F.col("o.id")).alias("id")] + [
        F.col(f"n.{v}").alias(v) for v in _VALUES]
    return j.select(*cols).where(F.col("op").isNotNull())


def apply_diff(old: DataFrame, diff: DataFrame) -> DataFrame:
    """The inverse law of :func:`snapshot_diff`: applying the diff to old gives new."""
    last = diff.select(F.col("op"), *schemas.LISTING_COLUMNS)
    return apply_changes(old, last)
