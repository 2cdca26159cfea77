"""Date rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c) -> Column:
    """Integer ``YYYYMMDD`` to a date; anything else to NULL.

    Only values whose decimal text has exactly eight characters and names a
    real calendar day parse; NULL, 0, negatives, short values and
    impossible days or months give NULL. The check is integer arithmetic
    (year, month and day digits, then the month's length), which stays in
    generated code and never fails under ANSI mode.
    """
    col = _col(c)
    eight_digits = col.between(10000000, 99999999)
    year = (col / 10000).cast("int")
    month = ((col / 100).cast("int") % 100)
    day = col % 100
    first = F.make_date(
        F.when(eight_digits, year).otherwise(F.lit(2000)),
        F.when(month.between(1, 12), month).otherwise(F.lit(1)),
        F.lit(1),
    )
    valid = (eight_digits & month.between(1, 12) & (day >= 1)
             & (day <= F.dayofmonth(F.last_day(first))))
    return F.when(valid, F.date_add(first, (day - 1).cast("int")))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A literal date column; None means the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def null_after(c, as_of: dt.date | str | None = None) -> Column:
    """The date when on or before ``as_of``; NULL when after it or NULL."""
    col = _col(c)
    return F.when(col <= as_of_date(as_of), col)


def month_start(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")
