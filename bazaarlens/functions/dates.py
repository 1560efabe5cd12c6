"""Period keys, period filters and whole-day counts on wall-clock timestamps.

All times are TIMESTAMP_NTZ, so none of these depend on the session time
zone.  Filters are written as half-open ranges on the raw column, which
Parquet can push down, rather than as a test on a truncated value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def quarter_start(ts: Column | str) -> Column:
    """First day of the calendar quarter of ``ts``, as a DATE."""
    return F.trunc(F.to_date(ts), "quarter")


def calendar_year(ts: Column | str) -> Column:
    """Calendar year of ``ts`` as an INT."""
    return F.year(ts)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ntz_literal(day: dt.date) -> Column:
    """A TIMESTAMP_NTZ literal at midnight of ``day``."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def in_range(ts: Column | str, start: dt.date | None, stop: dt.date | None) -> Column:
    """``start <= ts < stop`` on wall-clock time; a missing bound is open."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ntz_literal(start))
    if stop is not None:
        cond = cond & (col < ntz_literal(stop))
    return cond


def add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def first_month_start_on_or_after(day: dt.date) -> dt.date:
    return day if day.day == 1 else add_months(day.replace(day=1), 1)


def first_quarter_start_on_or_after(day: dt.date) -> dt.date:
    start = dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)
    return start if start == day else add_months(start, 3)


def quarter_after(day: dt.date) -> dt.date:
    """First day of the quarter after the one holding ``day``."""
    return add_months(dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1), 3)


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def elapsed_days(later: str, earlier: str) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, truncated toward zero.

    This is the day field of the interval ``later - earlier``: 23:00 to 01:00
    the next day is 0 and minus 36 hours is -1.  It differs from ``datediff``,
    which counts calendar-date changes.  NULL if either time is NULL.  Takes
    column names (or SQL expressions) and returns a BIGINT.
    """
    return F.expr(f"CAST(extract(DAY FROM ({later}) - ({earlier})) AS BIGINT)")


def on_or_before_date(actual: str, promised: str) -> Column:
    """Whether the calendar date of ``actual`` is on or before that of ``promised``.

    Never NULL: a missing time counts as not on time.
    """
    return F.expr(f"coalesce(to_date({actual}) <= to_date({promised}), false)")
