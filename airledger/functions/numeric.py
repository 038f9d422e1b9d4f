"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column | str) -> Column:
    """Round to two places, halves away from zero, on the decimal value of the double.

    The double is first cast to ``decimal(28,10)``, which absorbs binary noise at ties (the
    mean of 1.00 and 1.01 is 1.00499999... as a double but rounds to 1.01 here). A value the
    decimal cannot hold (NaN, infinities, beyond 1e18) is returned unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    rounded = F.round(col.try_cast("decimal(28,10)"), 2).cast("double")
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(rounded, col))


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
