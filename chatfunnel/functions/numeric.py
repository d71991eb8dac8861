"""Exact ratio helpers for report percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 100,
                  digits: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, as a double.

    Both are whole numbers from 0 on, and so is the division: no quotient is
    rounded before the last step. A zero or null denominator gives null.
    """
    whole = "decimal(38,0)"
    twice = F.nullif(denominator.cast(whole), F.lit(0).cast(whole)) * 2
    tenths = F.call_function("div", numerator.cast(whole) * (2 * scale * 10 ** digits) + denominator.cast(whole), twice)
    return tenths.cast("double") / 10 ** digits


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that is null on a zero or null divisor."""
    return F.try_divide(numerator, denominator)
