"""Numeric expressions with explicit, engine-independent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """floor(x * 10^places + 0.5) / 10^places.

    Engines disagree on round() for values that sit next to a tie; this form gives the same
    double in Spark and in other SQL engines, so reports and verdicts are reproducible.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def ceil_div(num: Column, den: Column) -> Column:
    """Exact integer ceil(num / den) for non-negative longs."""
    return F.floor((num + den - F.lit(1)) / den).cast("long")
