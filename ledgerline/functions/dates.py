"""Date parsing and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date.  NULL stays NULL; any other text
    that is not a valid date fails the job (whatever the ANSI setting)."""
    text = _col(c)
    parsed = F.try_to_date(text, ISO_DATE)
    bad = F.raise_error(F.concat(F.lit("not an ISO date: "), text))
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, bad))


def order_month(c) -> Column:
    """The ``yyyy-MM`` month of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def processing_days(ordered, shipped) -> Column:
    """Whole days from order to shipment; NULL when either is NULL."""
    return F.datediff(_col(shipped), _col(ordered))


def month_label(month, with_year: bool = True) -> Column:
    """Short chart label of a ``yyyy-MM`` month: '2024-03' gives '03 24', or
    '03' when one year is shown."""
    m = _col(month)
    if not with_year:
        return F.substring(m, 6, 2)
    return F.concat(F.substring(m, 6, 2), F.lit(" "), F.substring(m, 3, 2))
