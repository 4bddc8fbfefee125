"""Exact decimal rounding for means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total_units: Column, n: Column, scale_out: int, precision: int) -> Column:
    """``total_units / n`` rounded half away from zero to ``scale_out`` decimals, exactly.

    ``total_units`` is an integer count of the smallest unit at the *output* scale times
    ``1`` (for example a sum of cents for a two-decimal mean of cents).  Integer division
    avoids the double rounding of ``round(avg(x), 2)``.
    """
    s = total_units.cast("decimal(38,0)")
    k = n.cast("decimal(38,0)")
    mag = F.floor((F.abs(s) * 2 + k) / (k * 2))
    units = F.when(s < 0, -mag).otherwise(mag)
    return (units / F.lit(10 ** scale_out)).cast(f"decimal({precision},{scale_out})")
