"""Date keys and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(key) -> Column:
    """The date named by a ``yyyyMMdd`` integer key; impossible or malformed keys give null.

    ``20130230`` (no such day), negative keys and keys without eight digits are
    null rather than an error, so one bad key never fails a whole load. The
    date is built arithmetically (no string formatting or parsing per row):
    day ``d`` of month ``m`` is the first of the month plus ``d - 1`` days,
    and is valid only if that stays inside month ``m``.
    """
    k = _col(key)
    year = (k / 10000).cast("int")
    month = (k / 100).cast("int") % 100
    day = k % 100
    plausible = k.between(10000101, 99991231) & month.between(1, 12) & day.between(1, 31)
    candidate = F.when(plausible, F.date_add(F.make_date(year, month, F.lit(1)), day - 1))
    return F.when(F.month(candidate) == month, candidate)


def calendar_day(ts) -> Column:
    """Calendar day of a timestamp or date (null stays null)."""
    return _col(ts).cast("date")


def year_month_label(year, month) -> Column:
    """``2013-03``: year, dash, month padded to two digits."""
    return F.concat(_col(year).cast("string"), F.lit("-"),
                    F.lpad(_col(month).cast("string"), 2, "0"))


def year_quarter_label(year, quarter) -> Column:
    """``2013 Q1``."""
    return F.concat(_col(year).cast("string"), F.lit(" Q"), _col(quarter).cast("string"))


def q4_flag(quarter) -> Column:
    """1 in the fourth quarter, else 0 (a null quarter gives 0)."""
    return F.when(_col(quarter) == 4, F.lit(1)).otherwise(F.lit(0))


def month_index(year, month) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1
