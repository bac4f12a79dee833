"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WHOLE = "decimal(38,0)"


def money(col: Column) -> Column:
    """Round half-up (away from zero) to cents and type as ``decimal(18,2)``."""
    return F.round(col, 2).cast(MONEY)


def _whole_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative whole decimals: ``(a - a % b) / b`` divides without remainder."""
    return ((a - a % b) / b).cast(_WHOLE)


def mean_to_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded half-up to cents, computed exactly in integer cents.

    Decimal division in Spark first rounds its quotient to a fixed scale; rounding that again to cents can move a
    value lying just below a half cent once the count is large. Working in whole cents avoids the double rounding:
    ``round(c / n) = sign(c) * ((2|c| + n) div 2n)``. Null when ``count`` is null or zero, or ``total`` is null.
    """
    cents = (total * 100).cast(_WHOLE)
    n = count.cast(_WHOLE)
    magnitude = _whole_div((F.abs(cents) * 2 + n).cast(_WHOLE), (n * 2).cast(_WHOLE))
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed.cast(_WHOLE) / F.lit(100)).cast(MONEY))
