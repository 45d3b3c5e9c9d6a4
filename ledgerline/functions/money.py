"""Exact money rounding and ratios.

Money is summed as decimals and rounded half away from zero only at the end.
Ratios (averages, margins, shares, growth) are computed from the exact
numerator and denominator with integer arithmetic, so a value such as
x.xx4999999 is never rounded twice on its way to two places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, places: int = 2, precision: int = 38) -> Column:
    """Round an exact amount half away from zero to ``places`` decimals."""
    return F.round(_col(c), places).cast(DecimalType(precision, places))


def whole_units(c) -> Column:
    """Round an exact amount half away from zero to a whole number."""
    return F.round(_col(c), 0).cast("bigint")


def ratio(num, den, places: int, factor: int = 1, precision: int = 38) -> Column:
    """``round(factor * num / den, places)``, half away from zero, exactly.

    ``num`` and ``den`` are exact numbers (integers or decimals).  The result
    is NULL when the denominator is zero or NULL, and a ``decimal(precision,
    places)`` otherwise.  The quotient is taken with integral division of the
    scaled operands: ``(2|n| + |d|) div 2|d|`` rounds ``|n|/|d|`` half up.
    """
    n = _col(num) * F.lit(Decimal(factor) * (Decimal(10) ** places))
    d = F.nullif(_col(den), F.lit(0))
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    scaled = signed.cast(DecimalType(38, 0)) / F.lit(Decimal(10) ** places)
    return F.when(d.isNotNull(), scaled.cast(DecimalType(precision, places)))
