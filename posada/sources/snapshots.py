"""Snapshots of all tables: export, restore and verification.

A snapshot is a folder ``backup_YYYYMMDD_HHMMSS`` under a snapshot root, with one Parquet
table per stored table and a ``_manifest`` table written last.  The manifest holds, per
table, the row count and an order-independent checksum: the sum over rows of a 64-bit hash
of the row's JSON, as ``decimal(38,0)``.  A snapshot without a committed manifest does not
exist, so a failed export is never chosen by a restore.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions import jsonx
from posada.sources.tables import is_committed, list_dirs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("table", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checksum", T.DecimalType(38, 0)),
])


class SnapshotNotFound(LookupError):
    """No snapshot with a manifest exists, or the named one is unknown."""


def snapshot_name(at: _dt.datetime) -> str:
    return "backup_" + at.astimezone(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def row_hash(df: DataFrame):
    """64-bit hash of each whole row (its JSON with nulls kept)."""
    return F.xxhash64(jsonx.row_text(df.columns))


def table_stats(df: DataFrame) -> DataFrame:
    """One row: row_count and the order-independent checksum of all rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(row_hash(df).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("checksum"))


def snapshot_export(tables: dict[str, DataFrame], root: str, at: _dt.datetime) -> DataFrame:
    """Writes every table under the snapshot, then its manifest; returns the manifest."""
    spark = next(iter(tables.values())).sparkSession
    name = snapshot_name(at)
    folder = f"{root.rstrip('/')}/{name}"
    stats = []
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{table}")
        copy = spark.read.schema(df.schema).parquet(f"{folder}/{table}")
        stats.append(table_stats(copy).select(F.lit(table).alias("table"), "*"))
    manifest = stats[0]
    for s in stats[1:]:
        manifest = manifest.unionByName(s)
    manifest = manifest.select(F.lit(name).alias("name"), F.lit(at).cast("timestamp").alias("taken_at"), "table",
                               "row_count", "checksum")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest")


def manifests(spark: SparkSession, root: str) -> DataFrame:
    """Manifests of every complete snapshot under ``root``."""
    folders = [f"{root.rstrip('/')}/{n}/_manifest" for n in list_dirs(spark, root) if n.startswith("backup_")]
    done = [f for f in folders if is_committed(spark, f)]
    if not done:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*done)


def choose_snapshot(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The manifest of the named snapshot, or of the newest complete one; raises when none."""
    all_m = manifests(spark, root)
    if name is not None:
        chosen = all_m.where(F.col("name") == name)
    else:
        newest = all_m.agg(F.max_by("name", "taken_at").alias("name"))
        chosen = all_m.join(newest, "name", "left_semi")
    rows = chosen.collect()
    if not rows:
        raise SnapshotNotFound(f"no snapshot {name!r} under {root}" if name else f"no snapshot under {root}")
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def snapshot_restore(spark: SparkSession, root: str, live_root: str, name: str | None = None) -> DataFrame:
    """Replaces every table of the chosen snapshot under ``live_root``; returns (name, table, row_count).

    Nothing is written when no snapshot matches.  Each table is written as a new version
    folder, so readers of the live table never see a half-replaced table.
    """
    from posada.sources.tables import new_version_name

    manifest = choose_snapshot(spark, root, name)
    entries = manifest.select("name", "table").collect()
    results = []
    for entry in entries:
        src = spark.read.parquet(f"{root.rstrip('/')}/{entry['name']}/{entry['table']}")
        dest = f"{live_root.rstrip('/')}/{entry['table']}/{new_version_name()}"
        src.write.mode("errorifexists").parquet(dest)
        back = spark.read.schema(src.schema).parquet(dest)
        results.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(entry["name"]).alias("name"), F.lit(entry["table"]).alias("table"), "row_count"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def snapshot_verify(tables: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Per manifest table: expected and actual row counts and checksums, and whether both match."""
    spark = manifest.sparkSession
    actual = []
    for table, df in tables.items():
        actual.append(table_stats(df).select(F.lit(table).alias("table"), F.col("row_count").alias("actual_rows"),
                                             F.col("checksum").alias("actual_checksum")))
    act = actual[0]
    for a in actual[1:]:
        act = act.unionByName(a)
    if not actual:
        act = spark.createDataFrame([], "table string, actual_rows bigint, actual_checksum decimal(38,0)")
    j = manifest.select("table", F.col("row_count").alias("expected_rows"), F.col("checksum").alias("expected")).join(
        act, "table", "left")
    ok = F.coalesce((F.col("expected_rows") == F.col("actual_rows")) & (F.col("expected") == F.col("actual_checksum")),
                    F.lit(False))
    return j.select("table", "expected_rows", "actual_rows", ok.alias("ok"))
