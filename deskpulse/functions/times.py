"""Parsing, durations and calendar fields for UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_seconds`` convert through the session time zone,
which shifts timestamps in a daylight-saving gap. This module never applies them to ``TIMESTAMP_NTZ``.
"""

from deskpulse.functions.sql import first_match, literal

# Exports use two timestamp formats: "2021-10-04 09:00:00.900 Z" and "2021-10-04T12:00:00+02:00".
_EXPORT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} Z\z"
_OFFSET_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d(:?\d\d)?\z"

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# No parseable timestamp is earlier, so truncating an interval from this origin always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_export_time(text: str) -> str:
    """Parse an export timestamp; null for other formats and invalid dates."""
    return f"CASE WHEN {text} RLIKE {literal(_EXPORT_TIME_PATTERN)} THEN try_cast(left({text}, 23) AS TIMESTAMP_NTZ) END"


def parse_offset_time(text: str) -> str:
    """Parse a timestamp with an offset such as ``+02``, ``+0200`` or ``+02:00`` into UTC; null if invalid."""
    epoch_seconds = f"unix_seconds(try_cast({first_match(text, _OFFSET_TIME_PATTERN)} AS TIMESTAMP_LTZ))"
    return f"({_UNIX_EPOCH} + {epoch_seconds} * INTERVAL '1' SECOND)"


def whole_seconds(timestamp: str) -> str:
    """Return whole seconds since ``_ORIGIN``, meaningful only for differences and comparisons."""
    return f"CAST({timestamp} - {_ORIGIN} AS BIGINT)"


def seconds_between(start: str, end: str) -> str:
    """Return the signed difference after truncating both timestamps to seconds: 00:00.900 to 05:00.100 is 300."""
    return f"({whole_seconds(end)} - {whole_seconds(start)})"


def minutes_between(start: str, end: str) -> str:
    """Return the signed difference after truncating both timestamps to minutes: 09:00:59 to 09:01:01 is 1."""
    return f"({whole_seconds(end)} div 60 - {whole_seconds(start)} div 60)"


def exact_seconds_between(start: str, end: str) -> str:
    """Return the signed difference in seconds as a decimal with microsecond precision."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def day_of(timestamp: str) -> str:
    """Return the UTC date."""
    return f"CAST({timestamp} AS DATE)"


def hour_start(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"(CAST({day_of(timestamp)} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def week_start(timestamp: str) -> str:
    """Return the start date (Monday) of the timestamp's week."""
    return f"trunc({day_of(timestamp)}, 'week')"


def month_start(timestamp: str) -> str:
    """Return the start date of the timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def hour_of(timestamp: str) -> str:
    """Return the hour of the day, from 0 to 23."""
    return f"CAST(hour({timestamp}) AS BIGINT)"


def iso_weekday(timestamp: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"CAST(weekday({timestamp}) + 1 AS BIGINT)"


def iso_year(timestamp: str) -> str:
    """Return the ISO week-numbering year, e.g. 2021 for 2022-01-02."""
    return f"CAST(extract(YEAROFWEEK FROM {day_of(timestamp)}) AS BIGINT)"


def iso_week(timestamp: str) -> str:
    """Return the ISO week number, from 1 to 53."""
    return f"CAST(weekofyear({timestamp}) AS BIGINT)"


def day_name(timestamp: str) -> str:
    """Return the full English name of the weekday."""
    return f"date_format({day_of(timestamp)}, 'EEEE')"
