"""Epoch-second decoding and calendar helpers.

The platform stores every instant as whole epoch seconds (UTC). Reports show
them as zone-less wall-clock timestamps (``timestamp_ntz``). All expressions here
are independent of the session time zone: they never go through
``from_unixtime`` / ``timestamp_seconds``, which follow it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone-less timestamp of epoch second 0.
EPOCH0 = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch0() -> Column:
    return F.lit(EPOCH0).cast("timestamp_ntz")


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds -> UTC wall-clock ``timestamp_ntz`` (0 gives 1970-01-01)."""
    return F.timestamp_add("SECOND", _col(c), epoch0())


def timestamp_to_epoch(c: Column | str) -> Column:
    """The epoch seconds of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("SECOND", epoch0(), _col(c))


def epoch_to_timestamp_or_null(c: Column | str) -> Column:
    """Like :func:`epoch_to_timestamp`, but epoch 0 ("never") becomes NULL."""
    return epoch_to_timestamp(F.nullif(_col(c), F.lit(0)))


def epoch_to_local_time(c: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds -> wall-clock ``timestamp_ntz`` in the time zone ``tz``."""
    utc = epoch_to_timestamp(c)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of an epoch-second column."""
    return F.to_date(epoch_to_timestamp(c))


def week_start(day: Column | str) -> Column:
    """The Monday that starts the (Monday to Sunday) week of a date."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def lookback_cutoff(as_of: str | dt.date, days: int) -> int:
    """Epoch seconds of 00:00 UTC on ``as_of`` minus ``days`` days."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return (start - dt.date(1970, 1, 1)).days * 86400


def epoch_of(value: str | dt.date | dt.datetime) -> int:
    """Epoch seconds of a UTC date or zone-less date-time."""
    if isinstance(value, str) and len(value) > 10:
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        delta = value.replace(tzinfo=None) - dt.datetime(1970, 1, 1)
        return int(delta.total_seconds())
    return (as_date(value) - dt.date(1970, 1, 1)).days * 86400
