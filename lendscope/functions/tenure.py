"""Tenure text such as ``1yrs 11mon`` as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit_runs(text) -> Column:
    # Group 0 is required: the default group 1 does not exist in this pattern.
    return F.regexp_extract_all(_col(text), F.lit("[0-9]+"), 0)


def tenure_parts(text) -> tuple[Column, Column]:
    """The first and second run of digits: years and months. Months are NULL if there are fewer than two runs.

    Neither stands in a condition, so Spark searches a text once for both.
    """
    runs = _digit_runs(text)
    return F.try_element_at(runs, F.lit(1)).try_cast("int"), F.try_element_at(runs, F.lit(2)).try_cast("int")


def tenure_months(text) -> Column:
    """``1yrs 11mon`` to 23."""
    y, m = tenure_parts(text)
    return (y * 12 + m).cast("int")


def tenure_years(text) -> Column:
    """``1yrs 11mon`` to 1.92: years plus months over 12, half-even to 2 decimals."""
    y, m = tenure_parts(text)
    return F.bround(y.cast("double") + m / F.lit(12.0), 2)


def months_to_years(months) -> Column:
    """Months to whole years, halves to even: 6 to 0, 18 to 2, 30 to 2."""
    return F.bround(_col(months) / F.lit(12.0), 0).cast("int")
