"""Calendar expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receipts dated before this day come from tills with a reset clock.
FIRST_VALID_DAY = "2000-01-01"


def calendar_date(ts: str | Column = "datetime") -> Column:
    """Calendar date of a timestamp_ntz value, independent of the session time zone."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(ts: str | Column = "datetime") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(calendar_date(ts), "month")
