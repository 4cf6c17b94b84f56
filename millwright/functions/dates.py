"""Date arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of ``timestamp``."""
    return F.to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start)).cast("long")


def log2_day_bucket(days: Column) -> Column:
    """Map a day count to a signed log2 bucket. The buckets cover 0, 1, 2 to 3, 4 to 7, and so on."""
    return (F.signum(days) * F.ceil(F.log2(F.abs(days) + 1))).cast("int")
