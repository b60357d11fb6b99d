"""Calendar keys of hourly records.

Record times are hour-ending ``HHMM`` in local standard time with no daylight
saving, so ``100`` is the hour starting 00:00 and ``2400`` the hour starting
23:00 of the same day. Timestamps are ``TIMESTAMP_NTZ`` and never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_from_time(time: Column) -> Column:
    """Hour-ending ``HHMM`` (an integer) to the starting hour: 100 -> 0, 2400 -> 23."""
    return (F.floor(time / F.lit(100)) - F.lit(1)).cast("int")


def date_from_day_of_year(year: Column, day: Column) -> Column:
    """The ``day``-th day of ``year``; null when the day lies outside that year or the year outside 1 to 9999."""
    year = F.when(year.between(1, 9999), year)
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    days_in_year = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    ok = year.isNotNull() & day.isNotNull() & (day >= 1) & (day <= days_in_year)
    return F.when(ok, F.date_add(jan1, day - F.lit(1)))


def timestamp_from_date_hour(date: Column, hour: Column) -> Column:
    """``date`` plus ``hour`` hours as TIMESTAMP_NTZ; null if the date is null or the hour is outside 0..23."""
    ok = date.isNotNull() & hour.between(0, 23)
    return F.when(
        ok,
        F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, F.lit(0), F.lit(0)),
    )
