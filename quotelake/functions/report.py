"""Report text: dollar prices, signed percentages, grouped volumes, '---' for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.numeric import fixed_text

MISSING = "---"


def dollars(c: Column) -> Column:
    return F.coalesce(F.concat(F.lit("$"), fixed_text(c, 2)), F.lit(MISSING))


def signed_pct(c: Column) -> Column:
    sign = F.when(c >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.coalesce(F.concat(sign, fixed_text(F.abs(c), 2), F.lit("%")), F.lit(MISSING))


def grouped_int(c: Column) -> Column:
    return F.coalesce(F.format_number(c, 0), F.lit(MISSING))
