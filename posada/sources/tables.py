"""Reading stored tables under their declared schema, and writing new table versions.

A table folder written by :func:`write_version` holds one sub-folder per version; a version
counts only once Spark's commit marker ``_SUCCESS`` is present, so readers never see a
half-written replacement and older versions stay intact.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from posada import schemas


class SchemaMismatch(ValueError):
    """A stored file's column types differ from the declared schema."""


def table_path(root: str, table: str) -> str:
    """Location of a stored table inside a folder of tables."""
    return f"{root.rstrip('/')}/{table}.parquet"


def _strip(dt: T.DataType) -> T.DataType:
    """The type with every nullability flag cleared, for comparing types only."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip(dt.keyType), _strip(dt.valueType), True)
    return dt


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has exactly the declared columns and types."""
    got = {f.name: _strip(f.dataType) for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in got:
            problems.append(f"missing column {field.name}")
        elif got[field.name] != _strip(field.dataType):
            problems.append(
                f"column {field.name} is {got[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    extra = sorted(set(got) - {f.name for f in declared.fields})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def table_scan(spark: SparkSession, path: str, table: str, verify_all_files: bool = True) -> DataFrame:
    """Every stored row of ``table`` under its declared schema, repeats kept.

    The file footers are checked first: with ``verify_all_files`` every file's footer is
    merged (a parallel job over the footers only), so one file with other column types is an
    error rather than a silent cast.  Without it only one footer is read.
    """
    declared = schemas.TABLES[table]
    reader = spark.read.option("mergeSchema", "true" if verify_all_files else "false")
    try:
        found = reader.parquet(path).schema
    except Exception as exc:  # conflicting file schemas fail the merge
        if "AnalysisException" in type(exc).__name__ or "merge" in str(exc).lower():
            raise SchemaMismatch(f"{path}: {exc}") from exc
        raise
    check_schema(found, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table from a folder of tables, under its declared schema (one footer checked)."""
    return table_scan(spark, table_path(root, table), table, verify_all_files=False)


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Several stored tables from a folder, by name."""
    return {name: read_table(spark, root, name) for name in (names or schemas.TABLES)}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str, partition_by=None, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; returns its folder."""
    folder = f"{table_root.rstrip('/')}/{version or new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    for name in reversed(list_dirs(spark, table_root)):
        folder = f"{table_root.rstrip('/')}/{name}"
        if name.startswith("v") and is_committed(spark, folder):
            return folder
    return None


def read_current(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    folder = current_version(spark, table_root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def write_batch_version(df: DataFrame, table_root: str, batch_id: int, partition_by=None) -> str:
    """Writes the version of a table produced by micro-batch ``batch_id``.

    The folder name starts with the zero-padded batch id and ends with a unique suffix, so
    a replayed batch writes a fresh folder instead of touching an earlier attempt.
    """
    return write_version(df, table_root, partition_by, version=f"b{batch_id + 1:012d}-{uuid.uuid4().hex[:8]}")


def batch_versions(spark: SparkSession, table_root: str) -> list[tuple[int, str]]:
    """Committed batch versions as (batch number, folder), oldest first; the initial version is -1."""
    found = []
    for name in list_dirs(spark, table_root):
        folder = f"{table_root.rstrip('/')}/{name}"
        if name.startswith("b") and name[1:13].isdigit() and is_committed(spark, folder):
            found.append((int(name[1:13]) - 1, folder))
    return sorted(found)


def version_before(spark: SparkSession, table_root: str, batch_id: int) -> str | None:
    """Folder of the newest committed version written by a batch before ``batch_id``."""
    older = [folder for b, folder in batch_versions(spark, table_root) if b < batch_id]
    return older[-1] if older else None


def latest_batch_version(spark: SparkSession, table_root: str) -> str | None:
    versions = batch_versions(spark, table_root)
    return versions[-1][1] if versions else None


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: folders as they are, a single file as a one-file glob.

    Spark's file stream source needs a folder or a glob; a table stored as one Parquet file
    is read through a glob matching exactly that file name.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path
