"""Counting and percentage expressions used by every rate report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_true(flag: Column | str) -> Column:
    """Number of rows where ``flag`` is true (0 on empty input, never null)."""
    return F.count_if(F.col(flag) if isinstance(flag, str) else flag)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, as double.

    The rounding is done on integers, so it is exact for any counts:
    hundredths = floor((20000 * part + whole) / (2 * whole)). Double arithmetic
    would turn 23 of 160 into 14.37 instead of 14.38. Null when ``whole`` is 0.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    hundredths = F.call_function("div", F.lit(20000) * part + whole, F.lit(2) * whole)
    return F.when(whole > 0, hundredths.cast("double") / F.lit(100.0))
