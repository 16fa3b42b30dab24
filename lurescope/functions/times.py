"""Receive-time functions over the ``internalDate`` epoch-millisecond text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import RECORD_TIME_FORMAT, RECORD_TIME_ZONE

# Epoch milliseconds accepted as a time: years 0001 to 9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def is_valid_epoch_text(value: Column) -> Column:
    """An optionally signed run of ASCII digits."""
    return F.coalesce(value.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def epoch_millis(value: Column) -> Column:
    """The epoch milliseconds of valid text, NULL otherwise (or out of range)."""
    ms = F.when(is_valid_epoch_text(value), value.try_cast("bigint"))
    return F.when((ms >= _MIN_MS) & (ms <= _MAX_MS), ms)


def utc_wall_clock(ms: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of epoch milliseconds.

    Built on TIMESTAMP_NTZ arithmetic so the session time zone never enters.
    """
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_time_text(ms: Column, tz: str = RECORD_TIME_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``tz``, milliseconds truncated."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ms))
    # The string form of a TIMESTAMP_NTZ starts with yyyy-MM-dd HH:mm:ss and
    # never passes through the session time zone (date_format would, and
    # would shift wall-clock times that fall in a daylight-saving gap there).
    return F.substring(local.cast("string"), 1, len(RECORD_TIME_FORMAT))


def utc_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant)."""
    return F.timestamp_millis(ms)
