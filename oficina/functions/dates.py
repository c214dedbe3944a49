"""Calendar expressions: completed years, yyyymmdd keys and month buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` as an integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def age_years(birth: Column | str, as_of: dt.date | Column) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    Works on the ``yyyymmdd`` integers, so a 29 February birthday is reached on
    1 March in other years and the eve of a birthday still counts the lower age.
    """
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return F.floor((date_key(ref) - date_key(birth)) / F.lit(10000)).cast("int")


def month_of(d: Column | str) -> Column:
    """``yyyy-MM`` month bucket of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_range(month: str) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[first day, first day of next month)`` of a ``yyyy-MM`` month.

    Filtering on a range instead of a formatted string lets the filter reach the scan.
    """
    y, m = (int(p) for p in month.split("-"))
    start = dt.date(y, m, 1)
    end = dt.date(y + (m == 12), m % 12 + 1, 1)
    return start, end


def in_month(d: Column | str, month: str) -> Column:
    start, end = month_range(month)
    d = _col(d)
    return (d >= F.lit(start)) & (d < F.lit(end))
