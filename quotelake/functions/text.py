"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind, Unicode included (Spark's trim only strips spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_ticker(c: Column) -> Column:
    """User input as a ticker: surrounding white space removed, upper-cased."""
    return F.upper(strip(c))
