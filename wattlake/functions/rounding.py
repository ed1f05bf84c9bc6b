"""Rounding as the reported KPIs define it.

The figures are rounded half-to-even on ``x * 10**n`` (``rint(x * 10**n) / 10**n``),
which differs from both ``round`` (half-up) and ``bround`` (decimal half-even) at
binary edge cases such as 1.015.  Energy intensity is rounded twice, first to four
decimals and then to two, so 0.13496 reports as 0.14.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round a double column half-to-even on ``col * 10**decimals``."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_intensity(total_consumption: Column, total_surface: Column) -> tuple[Column, Column]:
    """Return the 4-decimal and the 2-decimal energy intensity of two sums.

    Intensity is a ratio of sums; a non-positive surface gives 0 rather than a
    division by zero.
    """
    ratio = F.when(total_surface > 0, total_consumption / total_surface).otherwise(F.lit(0.0))
    four = round_half_even(ratio, 4)
    return four, round_half_even(four, 2)
