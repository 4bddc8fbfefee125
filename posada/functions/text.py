"""Word extraction for full-text matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a maximal run of Unicode letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text, in order (null for null text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def trimmed(text: Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")
