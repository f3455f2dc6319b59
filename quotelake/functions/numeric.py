"""Numeric helpers: NaN handling, safe ratios and rounding that matches round-half-even on the
exact binary value (Spark's own ``round`` rounds the shortest decimal text half-up instead)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_exact(c: str | Column, places: int) -> Column:
    """Rounds a double half-even on its exact binary value; NaN and infinities pass through."""
    c = col(c)
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.when(is_finite(c), _format_pattern(c, pattern).cast("double")).otherwise(c)


def _format_pattern(c: Column, pattern: str) -> Column:
    # format_number with a DecimalFormat pattern: HALF_EVEN on the exact binary value, no grouping.
    return F.call_function("format_number", c, F.lit(pattern))


def fixed_text(c: str | Column, places: int) -> Column:
    """Text of a double with a fixed number of decimals and no grouping, as Python's '{:.Nf}'."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return _format_pattern(col(c), pattern)


def pct_change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100, NULL when base is 0 or NULL."""
    return F.try_divide(new - base, base) * F.lit(100.0)
