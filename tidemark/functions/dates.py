"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(c), "MM")


def calendar_month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, ignoring the day.

    31 January to 1 February is one month.
    """
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")
