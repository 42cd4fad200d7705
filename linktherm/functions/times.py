"""Time bucketing as exact integer arithmetic on epoch microseconds.

All results are independent of the session time zone: UTC calendar fields are
derived from epoch arithmetic, and local dates from an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def window_end(ts: Column | str, seconds: int) -> Column:
    """End of the epoch-aligned, left-closed window holding ``ts``.

    10:00:00 and 10:09:59 map to 10:10, 10:10:00 maps to 10:20.
    """
    w = seconds * MICROS
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)) + F.lit(w))


def ceil_to(ts: Column | str, seconds: int) -> Column:
    """``ts`` rounded up to a multiple of ``seconds``; a value on the boundary stays."""
    w = seconds * MICROS
    us = _micros(ts)
    return F.timestamp_micros(us + F.pmod(-us, F.lit(w)))


def round_end(time: Column | str, seconds: int = 3600) -> Column:
    """The hourly round a window end belongs to: the time rounded up to the hour."""
    return ceil_to(time, seconds)


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / 3600), F.lit(24)).cast("smallint")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_day_of_year(ts: Column | str) -> Column:
    return F.dayofyear(utc_date(ts)).cast("smallint")


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of ``ts`` in zone ``tz``, whatever the session zone is."""
    shifted = F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / (86400 * MICROS)).cast("int"))


def hour_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd_HHmm`` of ``ts`` in UTC, independent of the session zone."""
    secs = epoch_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    return F.format_string("%s_%02d%02d", F.date_format(day, "yyyy-MM-dd"),
                           F.floor(sod / 3600).cast("int"), F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"))
