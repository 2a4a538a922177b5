"""Text cleaning and classification labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from names: Unicode separators (Z) plus tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# (U+001C to U+001F) and next line.
_BLANK = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]"

# Income band edges (lower bound, inclusive) and their labels.
INCOME_BANDS = [(0, "Baixa"), (30000, "Média"), (60000, "Alta"), (100000, "Premium")]

# ABC classes: cumulative revenue share up to 80% is A, up to 95% is B, the rest C.
ABC_LIMITS = [(80, "A"), (95, "B")]
ABC_REST = "C"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), f"^{_BLANK}+|{_BLANK}+$", "")


def full_name(first, last) -> Column:
    """Stripped first and last name joined by one space; null if either is null."""
    return F.concat(strip_blank(first), F.lit(" "), strip_blank(last))


def income_band(income, bands=INCOME_BANDS) -> Column:
    """Band of a yearly income, closed on the left; null or negative income has none."""
    x = _col(income)
    expr = None
    for i, (low, label) in enumerate(bands):
        cond = x >= low
        if i + 1 < len(bands):
            cond = cond & (x < bands[i + 1][0])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def abc_class(cum_revenue, total_revenue, limits=ABC_LIMITS, rest=ABC_REST) -> Column:
    """Class of a running revenue total, compared exactly in decimal:
    ``cum / total`` is at most ``limit`` percent. A zero total puts everything in the
    last class."""
    cum = _col(cum_revenue)
    total = _col(total_revenue)
    expr = None
    for limit, label in limits:
        # multiplying by a negative total turns the comparison round
        cond = F.when(total < 0, cum * 100 >= total * limit).otherwise(
            (total != 0) & (cum * 100 <= total * limit))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rest)
