"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.session import run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
_ASCII_LOWER = str.maketrans(UPPER, LOWER)


def ship(module: str) -> None:
    """Send a module's functions to Python workers by value, so that they need no package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` into a new folder of the shared checkpoint folder and reads it back.

    The written copy cuts the lineage: it survives the loss of any executor, and what reads it
    is planned from its real size.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text: str) -> str:
    """``text`` with A-Z lower-cased and every other character kept."""
    return text.lower() if text.isascii() else text.translate(_ASCII_LOWER)


def ascii_lower_column(text: Column) -> Column:
    """The same as :func:`ascii_lower` for a column; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the given values, for repeatable sampling."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows, the same ones each time, marked as small enough to send to every task."""
    return F.broadcast(rows.orderBy(F.xxhash64(key), key).limit(most))


ship(__name__)
