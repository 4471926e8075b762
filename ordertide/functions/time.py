"""Local dates, timestamp formatting and tumbling windows, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_substr,
    struct,
    timestamp_micros,
    to_csv,
    to_date,
    to_utc_timestamp,
    unix_micros,
    when,
)

LOCAL_ZONE = "Asia/Shanghai"
COUNT_WINDOW = timedelta(minutes=2)

# Timestamp formats used in row keys, qualifiers and reports.
DAY_FORMAT = "yyyyMMdd"
HOUR_FORMAT = "yyyyMMddHH"
MINUTE_FORMAT = "yyyyMMddHHmm"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_SECONDS_PER_DAY = 86_400


def local_instant(text: str, zone: str = LOCAL_ZONE) -> datetime:
    """Parse an ISO date or datetime, assuming ``zone`` if it has no UTC offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers, watermarks and ``window``."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def local_bucket(
    ts: Column | str, duration: timedelta, zone: str = LOCAL_ZONE
) -> Column:
    """Return the index of a timestamp's local time bucket (such as a day or hour), counted from 1970."""
    return floor(_local_epoch_seconds(ts, zone) / duration.total_seconds())


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return a timestamp's calendar date in ``zone``."""
    return date_from_unix_date(local_bucket(ts, timedelta(days=1), zone).cast("int"))


def local_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return a timestamp's calendar date in ``zone`` as a ``yyyy-MM-dd`` string."""
    return local_date(ts, zone).cast("string")


def local_minute_of_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local minute of the day, from 0 to 1439."""
    return (pmod(_local_epoch_seconds(ts, zone), _SECONDS_PER_DAY) / 60).cast("int")


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local hour of the day, from 0 to 23."""
    return (pmod(_local_epoch_seconds(ts, zone), _SECONDS_PER_DAY) / 3600).cast("int")


def format_timestamp(ts: Column | str, pattern: str, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp in ``zone``.

    ``date_format`` always uses the session time zone, and shifting the timestamp first is incorrect
    around that zone's DST transitions. The CSV formatter accepts an explicit time zone.
    """
    formatted = to_csv(
        struct(ts), {"timestampFormat": pattern, "timeZone": zone, "sep": "\t"}
    )
    return when(isnotnull(ts), formatted)


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by elapsed time; adding an interval would depend on the session time zone."""
    return timestamp_micros(unix_micros(ts) + to_micros(delta))


def window_end(ts: Column | str, duration: timedelta = COUNT_WINDOW) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing a timestamp."""
    window_micros = to_micros(duration)
    if window_micros <= 0:
        raise ValueError(f"a window must have a positive length, not {duration}")
    ts_micros = unix_micros(ts)
    return timestamp_micros(ts_micros - pmod(ts_micros, window_micros) + window_micros)


def window_end_label(end: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Label a window by its end time. A day's last window is labeled 0000 of the next day."""
    return format_timestamp(end, MINUTE_FORMAT, zone)


def subtract_month(day: Column | str) -> Column:
    """Subtract one calendar month from a ``yyyy-MM-dd`` date, clamping to the resulting month's last day."""
    return add_months(to_date(day), -1).cast("string")


def parse_local_time(text: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Strictly parse a local ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    matched = regexp_substr(text, lit(_DATETIME_PATTERN))
    return to_utc_timestamp(concat(matched, lit("Z")).try_cast("timestamp"), zone)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if missing or invalid."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def _local_epoch_seconds(ts: Column | str, zone: str) -> Column:
    return floor(unix_micros(from_utc_timestamp(ts, zone)) / 1_000_000)
