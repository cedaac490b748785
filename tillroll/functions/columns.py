"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL: a customer with an unknown
    last name has an unknown full name.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "MM")


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd; NULL for a NULL date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def money_total(c: str | Column, precision: int = 22) -> Column:
    """Re-sum of already summed money, kept at the type a single sum has."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(f"decimal({precision},2)")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A wall-clock time (no zone) as a literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """The current UTC wall-clock time as a literal ``timestamp_ntz``."""
    return ntz_literal(dt.datetime.now(dt.timezone.utc))
