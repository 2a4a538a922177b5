"""Sales measures and ratios.

Money stays ``decimal(19,4)`` so sums are exact whatever the partitioning;
ratios are doubles computed from the double values of their operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.sources.schemas import MONEY, TOTAL_MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_filled(c, data_type) -> Column:
    """Null becomes zero of the column's own type."""
    return F.coalesce(_col(c), F.lit(0).cast(data_type))


def profit(sales, cost) -> Column:
    """Sales minus total product cost, as money."""
    return (_col(sales) - _col(cost)).cast(MONEY)


def net_revenue(sales, tax, freight) -> Column:
    """Sales minus tax and freight; the discount is already out of the sales amount."""
    return (_col(sales) - _col(tax) - _col(freight)).cast(MONEY)


def margin_pct(profit_col, sales) -> Column:
    """Profit as a percentage of sales when sales are positive, else 0."""
    s = _col(sales)
    return F.when(s > 0, _col(profit_col).cast("double") / s.cast("double") * 100).otherwise(
        F.lit(0.0))


def unit_ticket(sales, quantity) -> Column:
    """Sales per unit when the quantity is positive, else 0."""
    q = _col(quantity)
    return F.when(q > 0, _col(sales).cast("double") / q.cast("double")).otherwise(F.lit(0.0))


def list_margin_pct(list_price, standard_cost) -> Column:
    """(list - cost) / list x 100 for a positive list price; 0 when the price is missing,
    zero or negative; null when the price is positive but the cost is unknown."""
    p = _col(list_price)
    return F.when(
        p > 0, (p - _col(standard_cost)).cast("double") / p.cast("double") * 100
    ).otherwise(F.lit(0.0))


def round_half_even(c, digits: int = 2) -> Column:
    """Scale, round half to even, scale back: 0.125 -> 0.12, 1.015 -> 1.01."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def pct_of(part, whole) -> Column:
    """part / whole x 100 as a double; null when the whole is zero or null."""
    w = _col(whole)
    return F.when(w != 0, _col(part).cast("double") / w.cast("double") * 100)


def as_total_money(c) -> Column:
    """Cast a money sum to the warehouse's total type, decimal(38,4)."""
    return _col(c).cast(TOTAL_MONEY)
