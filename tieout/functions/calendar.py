"""Business-day arithmetic on date columns, without Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday; weekdays are counted from it in whole weeks plus a remainder.
_MONDAY = dt.date(1970, 1, 5)


def _weekdays_before(d: Column) -> Column:
    """Weekdays (Monday to Friday) from the reference Monday up to, not
    including, ``d``; negative before it."""
    n = F.datediff(d, F.lit(_MONDAY))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days_between(start: Column, end: Column) -> Column:
    """Weekdays ``d`` with ``start < d <= end`` (negative when ``end`` is
    earlier), so a Friday trade settling on Tuesday is two business days."""
    return (_weekdays_before(F.date_add(end, 1)) - _weekdays_before(F.date_add(start, 1))).cast("int")
