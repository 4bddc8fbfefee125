"""Cases that once went wrong: whole-text JSON, row hashes, stored passwords, large ids, restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from posada import schemas
from posada.functions import jsonx
from posada.operators import quality
from posada.plans import common
from posada.sources import layout, snapshots
from posada.streaming import activity

T0 = dt.datetime(2026, 5, 1, 12, 0, 0, 123456)


def test_only_one_whole_json_value_parses(spark):
    texts = {'{"a":1}': True, ' {"a":[1,{"b":null}]} ': True, '{}': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, '{"a":1}} {': False, '{"a":1}] [': False, '{"a":{"b":1,"b":2}}': False, '': False,
             '{"a":1': False, '[1]': False, 'null': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", jsonx.is_object(jsonx.parse(F.col("t"))).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_a_microsecond_changes_the_row_hash(spark):
    make = lambda at: spark.createDataFrame([(1, at)], "id long, at timestamp")
    one, other = make(T0), make(T0 + dt.timedelta(microseconds=1))
    assert snapshots.table_stats(one).first() != snapshots.table_stats(other).first()
    found = quality._duplicates_of(one.union(other).union(one), "t", "id").first()
    assert (found["rows"], found["distinct_rows"]) == (3, 2)


def _call(seq, method, path, body):
    return (seq, T0, None, method, path, json.dumps(body) if body is not None else None, "192.0.2.1")


def test_no_password_is_written(spark):
    secret = "made-up-password-for-this-test"
    calls = spark.createDataFrame([_call(1, "POST", "/usuarios/", {"nombre": "n", "email": "e@example.com", "rol": "huesped",
                                                                   "password": secret})], schemas.API_REQUESTS)
    folder = f"{tempfile.mkdtemp(prefix='posada-test-')}/requests"
    stored = common.validated_calls(calls, folder)
    assert stored.first()["valid"] and not {"password", "body"} & set(stored.columns)
    for file in glob.glob(f"{folder}/*.parquet"):
        with open(file, "rb") as data:
            assert secret.encode() not in data.read()


def test_ingest_goes_on_after_an_empty_or_broken_first_batch(spark):
    row = (1, 7, "login", T0, "192.0.2.1", "agent", None)
    batch = spark.createDataFrame([row], schemas.ACTIVITY_LOG)
    root = tempfile.mkdtemp(prefix="posada-test-")
    activity.ingest_batch(batch.limit(0), f"{root}/empty")
    os.makedirs(f"{root}/broken/_temporary/0")
    for name in ("empty", "broken"):
        for _ in range(2):
            activity.ingest_batch(batch, f"{root}/{name}")
            assert spark.read.schema(activity.STORED).parquet(f"{root}/{name}").count() == 1


@pytest.mark.parametrize("files", [None, 3])
def test_clustered_layout_keeps_every_status(spark, files):
    rows = [(i, s) for i, s in enumerate(["", None, "1", "confirmada ", "=", "null", "a/b"])]
    folder = f"{tempfile.mkdtemp(prefix='posada-test-')}/t"
    layout.clustered_write(spark.createDataFrame(rows, "id long, status string"), folder, ["status"], ["id"], files)
    assert sorted(map(tuple, layout.read_clustered(spark, folder, ["id", "status"]).collect())) == rows
