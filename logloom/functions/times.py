"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` interpret their arguments in the session
time zone, which shifts values that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``dt`` is assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return F.expr(f"{_MICROSECOND} * {_to_micros(duration)}")


def epoch_micros(ts: Column) -> Column:
    return _micros_between(F.expr(_EPOCH), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return _floor_div(_micros_between(start, end), 1_000_000)


def time_bucket_index(ts: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``duration`` that contains ``ts``."""
    return _floor_div(epoch_micros(ts), _to_micros(duration))


def time_bucket_start(bucket_index: Column, duration: timedelta) -> Column:
    return F.expr(_EPOCH) + interval(duration) * bucket_index


def to_utc(local_ts: Column, offset_minutes: Column) -> Column:
    return local_ts - interval(timedelta(minutes=1)) * offset_minutes


def utc_day(created_on: Column | str = "created_on") -> Column:
    return F.to_date(created_on)


def day_label(day: Column) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def day_from_label(label: Column) -> Column:
    """Parse a ``YYYYMMDD`` label as a date, returning null if it is invalid."""
    iso_date = F.concat_ws(
        "-", label.substr(1, 4), label.substr(5, 2), label.substr(7, 2)
    )
    return F.when(label.rlike(r"\A\d{8}\z"), iso_date.try_cast("date"))


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
