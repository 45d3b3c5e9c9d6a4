"""Display labels used by the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.money import ratio

# Indian compact units: crore (10^7), lakh (10^5) and thousand.
CRORE, LAKH, THOUSAND = 10_000_000, 100_000, 1_000


def compact_inr(amount) -> Column:
    """Compact rupee text of a 2-place amount: 'Rs. 1.23 Cr', 'Rs. 4.5 L',
    'Rs. 12 K' or 'Rs. 999'; rounded half away from zero, no separators."""
    a = F.col(amount) if isinstance(amount, str) else amount
    body = (
        F.when(a >= CRORE, F.concat(ratio(a, F.lit(CRORE), 2).cast("string"), F.lit(" Cr")))
        .when(a >= LAKH, F.concat(ratio(a, F.lit(LAKH), 1).cast("string"), F.lit(" L")))
        .when(a >= THOUSAND, F.concat(ratio(a, F.lit(THOUSAND), 0).cast("string"), F.lit(" K")))
        .otherwise(ratio(a, F.lit(1), 0).cast("string"))
    )
    return F.concat(F.lit("Rs. "), body)


def format_label(template: str, *cols) -> Column:
    """Prefixed or zero-padded ids and composed names, e.g.
    ``format_label('C%04d', 'n')``.  Unlike ``lpad`` it never truncates."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


# Display styles of amounts: thousands separators, percentages, Indian grouping.
AMOUNT_STYLES = ("thousands", "percent", "indian")


def format_amount(value, style: str = "thousands", places: int = 2) -> Column:
    """Display text of an amount.

    * ``thousands``: '1,234,567.89'
    * ``percent``: a fraction as a percentage, '29.2%'
    * ``indian``: whole units in Indian grouping, '1,01,21,718' (last three
      digits, then pairs)
    """
    v = F.col(value) if isinstance(value, str) else value
    if style == "thousands":
        return F.format_number(v, places)
    if style == "percent":
        return F.concat(F.format_number(v * 100, places), F.lit("%"))
    if style == "indian":
        whole = F.abs(F.round(v, 0)).cast("decimal(38,0)").cast("string")
        n = F.length(whole)
        head = F.substr(whole, F.lit(1), n - 3)
        tail = F.substr(whole, n - 2, F.lit(3))
        grouped = F.concat(F.regexp_replace(head, r"(\d)(?=(\d{2})+$)", "$1,"), F.lit(","), tail)
        text = F.when(n <= 3, whole).otherwise(grouped)
        return F.when(v < 0, F.concat(F.lit("-"), text)).otherwise(text)
    raise ValueError(f"unknown style {style!r}; use one of {AMOUNT_STYLES}")
