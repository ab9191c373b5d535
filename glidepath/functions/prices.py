"""Parsing and cleaning of raw bar and quote columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_PREFIX = "A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(c: Column | str) -> Column:
    """NULL for null, NaN and non-positive prices; the value otherwise.

    NaN compares greater than any number in Spark and wins ``greatest``, while
    NULL is skipped by aggregates and windows, so unusable prices become NULL
    as soon as they are read.
    """
    c = _col(c)
    return F.when(~F.isnan(c) & (c > F.lit(0.0)), c)


def parse_trade_date(c: Column | str) -> Column:
    """Exactly eight characters as ``yyyyMMdd``; NULL when not a valid date."""
    return F.try_to_date(F.when(F.length(_col(c)) == 8, _col(c)), "yyyyMMdd")


def parse_quote_ts(c: Column | str) -> Column:
    """First fourteen characters as ``yyyyMMddHHmmss`` wall-clock time.

    Milliseconds and any later digits are ignored; invalid text gives NULL.
    """
    text = F.substring(_col(c), 1, 14)
    return F.when(F.length(text) == 14, F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")))


def wall_clock(time: dt.datetime) -> Column:
    """A clock time as a timestamp of the session's zone, like the quote times it is compared with.

    Passed as text: a datetime literal would be shifted by the zone of the machine.
    """
    return F.lit(time.isoformat(sep=" ")).cast("timestamp")


def feed_clock(arrival: Column | str) -> Column:
    """An arrival time as clock time of the session's zone, like parsed quote times.

    The feeds stamp arrivals with their own wall clock, stored as if it were UTC.
    """
    return F.to_utc_timestamp(_col(arrival), F.current_timezone())


def format_dt(c: Column | str) -> Column:
    """The publication date key: a date rendered as ``yyyyMMdd``."""
    return F.date_format(_col(c), "yyyyMMdd")


def prefix_code(c: Column | str, prefix: str = CODE_PREFIX) -> Column:
    """Raw six-digit instrument code as configured: ``A`` + the text as stored."""
    return F.concat(F.lit(prefix), _col(c))
