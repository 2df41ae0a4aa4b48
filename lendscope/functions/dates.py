"""Date expressions for loan exports that carry dates as ``dd-mm-yy`` text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date: the day the features of the original study were computed.
DEFAULT_AS_OF = _dt.date(2019, 4, 22)

# Two-digit years up to this value belong to the 2000s, later ones to the 1900s.
CENTURY_PIVOT = 68


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d) -> Column:
    """A date literal from a ``date``, an ISO text or a Column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def parse_dmy(text) -> Column:
    """``dd-mm-yy`` text to a date; anything else (spaces, bad days, NULL) to NULL.

    Years 00-68 are read as 20xx and 69-99 as 19xx. Spark's own ``yy``
    pattern would put 84 in 2084, so the century is added explicitly and
    the calendar check is left to the cast.
    """
    t = _col(text)
    yy = F.substring(t, 7, 2).cast("int")
    year = F.when(yy <= CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    iso = F.concat(year.cast("string"), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return F.when(t.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def fix_century(d, as_of=DEFAULT_AS_OF) -> Column:
    """Move a date later than ``as_of`` back by 100 years."""
    d = _col(d)
    return F.when(d > date_lit(as_of), F.add_months(d, -1200)).otherwise(d)


def whole_months(start, end) -> Column:
    """Completed months from ``start`` to ``end``.

    The calendar month difference ``n``, less one when ``start`` plus ``n``
    months (clamped to the month end) lies after ``end``. ``months_between``
    cannot be used: it gives 0 for 30 Jan to 28 Feb.
    """
    a, b = _col(start), _col(end)
    n =(F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
    return F.when(F.add_months(a, n) > b, n - 1).otherwise(n).cast("int")


def age_years(birth, at) -> Column:
    """Whole years as days over 365.25, rounded down."""
    return F.floor(F.datediff(_col(at), _col(birth)) / F.lit(365.25)).cast("bigint")


def date_parts(d):
    """Year and month of a date, as two integer columns."""
    d = _col(d)
    return F.year(d).cast("int"), F.month(d).cast("int")
