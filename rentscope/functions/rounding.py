"""Rounding rules.

Two rules coexist in rent reporting: pandas-style rounding of a double (ties to
even on ``x * 10**d``, so 1.015 -> 1.01 and 0.545 -> 0.55) and SQL rounding of
an exact decimal (half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double the way pandas does: ``rint(x * 10**d) / 10**d``."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL so that means and counts skip it, as pandas does."""
    return F.when(~F.isnan(col), col)


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``, rounding half away from zero."""
    return col.cast(DecimalType(precision, scale))


def decimal_mean(col: Column, precision: int, scale: int) -> Column:
    """Exact mean of decimal values, rounded half up to the column's scale.

    ``sum / count`` keeps the exact decimal quotient (``avg`` on a decimal would
    round to scale 6 first and can be a cent out after rounding again).
    """
    total = F.sum(col)
    n = F.count(col)
    exact = F.try_divide(total, n.cast(DecimalType(20, 0)))
    return F.round(exact, scale).cast(DecimalType(precision, scale))
