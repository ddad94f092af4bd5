"""Dates, report ranges and elapsed-time parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def to_date(value) -> dt.date | None:
    """A report parameter as a date (accepts dates, datetimes and ISO text)."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def check_range(start, end) -> tuple[dt.date | None, dt.date | None]:
    """Parse a report range and reject a start after the end."""
    start, end = to_date(start), to_date(end)
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end


def lookback_start(as_of, days: int | None = 90, months: int | None = None) -> dt.date:
    """Default start of a report range: ``days`` back, or ``months`` calendar months back."""
    as_of = to_date(as_of)
    if months is not None:
        month_index = as_of.year * 12 + as_of.month - 1 - months
        year, month = divmod(month_index, 12)
        month += 1
        last_day = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
        return dt.date(year, month, min(as_of.day, last_day))
    return as_of - dt.timedelta(days=days)


def format_timestamp(c: str) -> str:
    """SQL for a zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text, whatever the session's time zone."""
    return f"substring(CAST({c} AS STRING), 1, 19)"


def month_start(c: Column | str) -> Column:
    """First day of the month, as ``yyyy-MM-dd`` text."""
    if isinstance(c, str):
        return F.expr(f"date_format(trunc(to_date({c}), 'month'), 'yyyy-MM-dd')")
    return F.date_format(F.trunc(F.to_date(c), "month"), "yyyy-MM-dd")


def prior_month_end(c: Column | str) -> Column:
    """Midnight of the last day of the month before ``c``'s month, as ``timestamp_ntz``."""
    if isinstance(c, str):
        return F.expr(f"CAST(last_day(add_months(to_date({c}), -1)) AS TIMESTAMP_NTZ)")
    return F.last_day(F.add_months(F.to_date(c), -1)).cast("timestamp_ntz")


def duration_parts_sql(start: str, end: str) -> tuple[str, str, str]:
    # Subtracting zone-less timestamps gives an interval that no clock change in the session's zone can touch.
    i = f"({end} - {start})"
    whole = f"(extract(DAY FROM {i}) * 86400L + extract(HOUR FROM {i}) * 3600 + extract(MINUTE FROM {i}) * 60)"
    u = f"({whole} * 1000000 + CAST(extract(SECOND FROM {i}) * 1000000 AS BIGINT))"
    day_rem = f"pmod({u}, {MICROS_PER_DAY})"
    days = f"CAST(({u} - {day_rem}) div {MICROS_PER_DAY} AS INT)"
    hours = f"CAST({day_rem} div {MICROS_PER_HOUR} AS INT)"
    minutes = f"CAST(pmod({u}, {MICROS_PER_HOUR}) div {MICROS_PER_MINUTE} AS INT)"
    return days, hours, minutes


def duration_parts(start: str, end: str) -> tuple[Column, Column, Column]:
    """Whole days, hours (0-23) and minutes (0-59) from ``start`` to ``end``.

    Days are floored, so 30 minutes backwards is (-1, 23, 30); the remainders are never
    negative. All three are NULL when either end is NULL. Integer division throughout.
    """
    return tuple(F.expr(part) for part in duration_parts_sql(start, end))
