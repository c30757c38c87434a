"""Numeric column helpers with results that do not depend on evaluation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valences are summed as integer millionths, so that the order in which a
# distributed sum adds its terms cannot change the result or its sign.
MICRO = 1_000_000


def round_half_up(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties toward +infinity: floor(x * 10^p + 0.5) / 10^p."""
    scale = float(10**places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def to_micro(c: Column) -> Column:
    """Double to the nearest integer millionth, as a long."""
    return F.floor(c * F.lit(float(MICRO)) + F.lit(0.5)).cast("long")


def scaled_long(c: Column, places: int) -> Column:
    """A value already rounded to ``places`` decimals, as an exact long count of 10^-p units."""
    return F.floor(c * F.lit(float(10**places)) + F.lit(0.5)).cast("long")
