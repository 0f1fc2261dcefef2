"""Integer ``yyyyMMdd`` date keys and the calendar attributes of the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default calendar of the delivery star: three full years.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """Date to its ``yyyyMMdd`` integer key."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(k) -> Column:
    """``yyyyMMdd`` integer key to a date; null when the key spells no real date."""
    k = _col(k).cast("long")
    y = F.floor(k / 10000).cast("int")
    m = (F.floor(k / 100) % 100).cast("int")
    d = (k % 100).cast("int")
    plausible = (k > 0) & y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(y, m, F.lit(1))
    return F.when(plausible, F.when(d <= F.dayofmonth(F.last_day(first)), F.make_date(y, m, d)))


def in_range(d, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when the date lies in ``start..end``; false also for null."""
    d = _col(d)
    return F.coalesce(d.between(F.lit(start), F.lit(end)), F.lit(False))


def calendar_columns(d) -> list[Column]:
    """The 13 attributes of a calendar day, in declared order and types."""
    d = _col(d)
    iso_dow = F.weekday(d) + 1  # Monday 1 .. Sunday 7
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        iso_dow.cast("tinyint").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        F.weekofyear(d).cast("tinyint").alias("week_of_year"),
        F.month(d).cast("tinyint").alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]
