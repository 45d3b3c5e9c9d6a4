"""Scalar Column helpers shared by the jobs.  All are native Spark
expressions, so they stay inside whole-stage code generation."""

from ledgerline.functions.dates import (month_label, order_month, parse_iso_date,
                                        processing_days)
from ledgerline.functions.labels import compact_inr, format_amount, format_label
from ledgerline.functions.money import money, ratio, whole_units
from ledgerline.functions.pricing import (line_profit, line_profit_rounded,
                                          line_total, tier_price)
from ledgerline.functions.text import normalize_city, strip_unicode_space

__all__ = [
    "compact_inr", "format_amount", "format_label", "line_profit", "line_profit_rounded", "line_total", "money",
    "month_label", "normalize_city", "order_month", "parse_iso_date",
    "processing_days", "ratio", "strip_unicode_space", "tier_price", "whole_units",
]
