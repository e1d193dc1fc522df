"""Rounding and ratio expressions used by the reports and the forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round on the binary value, halves to even: ``rint(x * 10^d) / 10^d``.

    This is NumPy's ``round``; Spark's ``bround`` works on the decimal text and
    differs for values such as 1.015.
    """
    scale = float(10**digits)
    return F.rint(x * scale) / scale


def round_half_up(x: Column, digits: int) -> Column:
    """SQL ``round``: halves away from zero."""
    return F.round(x, digits)


def percent_change(current: Column, prior: Column, digits: int = 1) -> Column:
    """``(current / prior - 1) * 100`` rounded half to even; null when prior is 0 or null."""
    ratio = F.try_divide(current.cast("double"), prior.cast("double"))
    return round_half_even((ratio - 1.0) * 100.0, digits)


def percent_of(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded half to even; null when whole is 0 or null."""
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, digits)


def floor_at(x: Column, floor: float | None) -> Column:
    """``max(x, floor)`` that keeps nulls null (``greatest`` would turn them into the floor)."""
    if floor is None:
        return x
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x, F.lit(float(floor))))
