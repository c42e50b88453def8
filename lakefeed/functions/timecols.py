"""Time-derived partition values.

All functions are zone-independent: the month comes from the text as
written, and ingest labels are computed from epoch seconds, so the session
time zone never shifts a partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Debezium row images carry times as yyyy-MM-dd'T'HH:mm:ss'Z' (UTC, literal Z).
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_UTC_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
# Canal row images carry MySQL datetime text: yyyy-MM-dd HH:mm:ss.
SQL_PATTERN = "yyyy-MM-dd HH:mm:ss"
SQL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

TEN_MINUTES = 600
DAY_SECONDS = 86400


def _month_of(text: Column, shape: str, pattern: str) -> Column:
    # The regex pins the exact layout (no fraction, no spaces, 4-digit year);
    # the parse rejects impossible dates such as 30 February or a zero date.
    valid = text.rlike(shape) & F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(valid, F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2)))


def month_from_iso_utc(text: Column) -> Column:
    """``yyyyMM`` of an ISO UTC time text, null when the text is not one."""
    return _month_of(text, ISO_UTC_SHAPE, ISO_UTC_PATTERN)


def month_from_sql_time(text: Column) -> Column:
    """``yyyyMM`` of a SQL datetime text, null when the text is not one."""
    return _month_of(text, SQL_SHAPE, SQL_PATTERN)


def utc_time_from_sql(text: Column) -> Column:
    """The time a SQL datetime text names, read as UTC whatever the session's zone; null when the text is not one."""
    numbers = [F.substring(text, at, n).try_cast("int") for at, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    time = F.try_make_timestamp(*numbers, F.substring(text, 18, 2).try_cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(month_from_sql_time(text).isNotNull(), time)


def ten_minute_floor(ts: Column) -> Column:
    """The timestamp floored to its ten-minute slot (UTC slot boundaries)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / TEN_MINUTES) * TEN_MINUTES)


def logday(clock: Column) -> Column:
    """``yyyyMMdd`` of the clock in UTC."""
    days = F.floor(F.unix_seconds(clock) / DAY_SECONDS).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return F.date_format(day, "yyyyMMdd")


def ten_minute_label(clock: Column) -> Column:
    """``HHmm`` of the clock in UTC, minutes floored to ten: 01:59 -> ``0150``.

    Always four characters of text, never a number.
    """
    secs = F.pmod(F.unix_seconds(clock), F.lit(DAY_SECONDS))
    hour = F.floor(secs / 3600).cast("int")
    minute = (F.floor(F.pmod(secs, F.lit(3600)) / TEN_MINUTES) * 10).cast("int")
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lpad(minute.cast("string"), 2, "0"))
