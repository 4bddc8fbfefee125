"""Compacted admission state: dropping the stays changes no decision, and one day less does."""

from __future__ import annotations

import datetime as dt

from posada import ACTIVE_STATUSES
from posada.plans.common import load, validated_calls
from posada.streaming import retention


def decide(calls, bookings, listings, users, base, keep):
    """Outcomes and stays of one listing's or all calls when past stays are dropped for good after ``keep`` days."""
    state, dropped, out = {b["id"]: dict(b) for b in bookings}, set(), {}
    by_listing = {}
    for b in state.values():
        by_listing.setdefault(b["property_id"], []).append(b)
    for c in calls:
        if c["endpoint"] == "book" and c["valid"] and c["property_id"] in listings:
            near, oldest = by_listing.setdefault(c["property_id"], []), c["today"] - dt.timedelta(keep.get(c["property_id"], 0))
            dropped.update(b["id"] for b in near if b["check_out"] < oldest)
            if any(b["id"] not in dropped and b["status"] in ACTIVE_STATUSES and b["check_in"] < c["check_out"]
                   and b["check_out"] > c["check_in"] for b in near):
                out[c["seq"]] = "conflict"
            elif c["guest_id"] in users and len(c["status"]) <= 20 and c["total_price"] is not None:
                out[c["seq"]], new = "accepted", base + c["seq"]
                state[new] = {k: c[k] for k in ("property_id", "check_in", "check_out", "status")} | {"id": new}
                near.append(state[new])
        elif c["endpoint"] == "set_status" and c["valid"] and c["target_id"] in state and len(c["new_status"]) <= 20:
            state[c["target_id"]]["status"] = c["new_status"]
    return out, state


def test_the_day_never_goes_back(spark):
    day = lambda d: dt.date(2026, 5, d)
    days = [(day(2), 1), (day(1), 3), (day(5), 4), (day(4), 9)]
    seqs = spark.createDataFrame([(i,) for i in range(11)], "seq long")
    found = [r[1] for r in seqs.select("seq", retention.day_of(seqs["seq"], days)).orderBy("seq").collect()]
    assert found == [None] + [day(2)] * 3 + [day(5)] * 7
