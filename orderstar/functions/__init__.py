"""Column expressions (JVM-side, codegen'd) used by the table operators."""

from orderstar.functions.dates import (
    date_from_key, calendar_day, year_month_label, year_quarter_label, q4_flag, month_index,
)
from orderstar.functions.measures import (
    profit, margin_pct, unit_ticket, net_revenue, list_margin_pct, round_half_even,
    pct_of, zero_filled, as_total_money,
)
from orderstar.functions.labels import strip_blank, full_name, income_band, abc_class

__all__ = [
    "date_from_key", "calendar_day", "year_month_label", "year_quarter_label", "q4_flag",
    "month_index", "profit", "margin_pct", "unit_ticket", "net_revenue", "list_margin_pct",
    "round_half_even", "pct_of", "zero_filled", "as_total_money", "strip_blank",
    "full_name", "income_band", "abc_class",
]
