"""Date expressions: the trailing-month cutoff, calendar buckets and UTC days.

Timestamps are instants; their UTC calendar date is computed arithmetically
from epoch microseconds so that results do not depend on the session time
zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
REFRESH_HOUR_UTC = 2  # the daily snapshot refresh runs at 02:00 UTC


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def as_of_date(as_of=None) -> Column:
    """The anchor date of a trailing window: the given date, or today's UTC date."""
    if as_of is None:
        return utc_date(F.current_timestamp())
    return _as_column(as_of).cast("date")


def month_cutoff(date) -> Column:
    """One calendar month before ``date``, the day clamped to that month's end."""
    return F.add_months(_as_column(date), -1)


def days_ago(n: int | Column, as_of=None) -> Column:
    """``n`` days before the anchor date."""
    return F.date_sub(as_of_date(as_of), n)


def in_trailing_month(date_col: str = "sale_date", as_of=None) -> Column:
    """Dated on or after one calendar month before the anchor; no upper bound."""
    return F.col(date_col) >= month_cutoff(as_of_date(as_of))


def month_start(date_col) -> Column:
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days)


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def last_refresh_before(ts) -> Column:
    """The latest daily refresh instant (02:00:00 UTC) at or before ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    offset = F.lit(REFRESH_HOUR_UTC * MICROS_PER_HOUR)
    shifted = micros - offset
    return F.timestamp_micros(shifted - F.pmod(shifted, F.lit(MICROS_PER_DAY)) + offset)


def last_refresh_before_value(at: _dt.datetime) -> _dt.datetime:
    """Driver-side form of ``last_refresh_before`` for a single parameter value."""
    at = at.astimezone(_dt.timezone.utc) if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)
    refresh = at.replace(hour=REFRESH_HOUR_UTC, minute=0, second=0, microsecond=0)
    if refresh > at:
        refresh -= _dt.timedelta(days=1)
    return refresh


def last_day_counted(date_col) -> Column:
    """The last as-of day whose trailing month still includes a deal dated ``date_col``.

    ``add_months(d, -1) <= t`` holds up to ``add_months(t, 1)``, and up to the
    end of the next month when ``t`` is itself a month end (clamping makes
    every later day of the next month map back onto it).
    """
    col = F.col(date_col) if isinstance(date_col, str) else col_or(date_col)
    nxt = F.add_months(col, 1)
    return F.when(col == F.last_day(col), F.last_day(nxt)).otherwise(nxt)


def col_or(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)
