"""Line arithmetic on exact decimals.

Profit applies the discount to the margin: (price - cost) x quantity x
(1 - discount), which is not revenue minus cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity="quantity", price="unit_price", discount="discount_pct") -> Column:
    """quantity x price x (1 - discount), rounded half away from zero to 2 places."""
    exact = _col(quantity) * _col(price) * (F.lit(1) - _col(discount))
    return F.round(exact, 2).cast(MONEY)


def line_profit(price="unit_price", cost="unit_cost", quantity="quantity",
                discount="discount_pct") -> Column:
    """Unrounded line profit; sums of it are rounded once, after summing."""
    return (_col(price) - _col(cost)) * _col(quantity) * (F.lit(1) - _col(discount))


def line_profit_rounded(price="unit_price", cost="unit_cost", quantity="quantity",
                        discount="discount_pct") -> Column:
    """Line profit rounded per line to 2 places, as stored in the facts."""
    return F.round(line_profit(price, cost, quantity, discount), 2).cast(MONEY)


def tier_price(customer_type="customer_type", wholesale="wholesale_price",
               retail="retail_price") -> Column:
    """The wholesale price for wholesale buyers, otherwise the retail price."""
    return F.when(_col(customer_type) == "Wholesale", _col(wholesale)).otherwise(_col(retail))
