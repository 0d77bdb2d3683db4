"""Accounting period keys and the dates derived from them.

A period key is an int `yyyymmdd` naming a month-end date. The jobs take the
key as a Python int, so every derived value is a literal Catalyst can fold and
push into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_to_date(period_key: int) -> dt.date:
    """The calendar date a `yyyymmdd` period key names."""
    return dt.date(period_key // 10000, period_key // 100 % 100, period_key % 100)


def period_date(period_key: int) -> Column:
    """The period key's date as a date literal."""
    return F.lit(period_to_date(period_key))


def period_start_ts(period_key: int) -> Column:
    """Midnight at the start of the period's date, as a timestamp without zone."""
    return F.lit(dt.datetime.combine(period_to_date(period_key), dt.time()))


def first_day_after_month_of(period_key: int) -> dt.date:
    """First day of the month after the period's month."""
    d = period_to_date(period_key)
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def first_day_after_month(period_key_col) -> Column:
    """Column form: first day of the month after a `yyyymmdd` key column."""
    key = F.col(period_key_col) if isinstance(period_key_col, str) else period_key_col
    as_date = F.make_date(
        (key / 10000).cast("int"), (key / 100 % 100).cast("int"), F.lit(1)
    )
    return F.add_months(as_date, 1)


def financial_month(period_key: int) -> str:
    """The staging feeds' `yyyy/MM` month label for a period key."""
    return f"{period_key // 10000:04d}/{period_key // 100 % 100:02d}"


def month_label_period_key(label: Column) -> Column:
    """The month-end period key of a staging `yyyy/MM` month label; null for any other text."""
    ok = label.rlike("^[0-9]{4}/(0[1-9]|1[0-2])\\z")
    month_end = F.last_day(F.make_date(F.substring(label, 1, 4).cast("int"),
                                       F.substring(label, 6, 2).cast("int"), F.lit(1)))
    return F.when(ok, F.date_format(month_end, "yyyyMMdd").cast("int"))


def day_key_text(col) -> Column:
    """A date or timestamp as `yyyyMMdd` text."""
    return F.date_format(col, "yyyyMMdd")


def month_text(col) -> Column:
    """A date or timestamp as `yyyy-MM` text."""
    return F.date_format(col, "yyyy-MM")


def key_year(col) -> Column:
    """Year of a `yyyymmdd` integer key (key div 10000); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / 10000).cast("int")
