"""UTC calendar keys that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_week_start(ts) -> Column:
    """The Monday (UTC) that starts the ISO week of a timestamp."""
    d = utc_date(ts)
    # dayofweek: Sunday 1 ... Saturday 7, so Monday is 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later, earlier) -> Column:
    """later - earlier in hours, as double, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def whole_days_between(later, earlier) -> Column:
    """Whole days from earlier to later, rounded down."""
    return F.floor(
        (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(_MICROS_PER_DAY)
    ).cast("int")
