"""SQL expression builders for parsing log timestamps and truncating them to UTC time buckets."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from moatlog.functions.sql import (
    case,
    first_non_null,
    let,
    full_match,
    case_when,
    quote,
    regex_replace,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROSECONDS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def time_bucket_index(timestamp: str, seconds: int) -> str:
    """Return the number of whole buckets of length ``seconds`` between the Unix epoch and ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def period_start(timestamp: str, seconds: int) -> str:
    return f"timestamp_seconds({time_bucket_index(timestamp, seconds)} * {seconds})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({time_bucket_index(timestamp, DAY)} AS INT))"


def utc_hour(timestamp: str) -> str:
    """Format a timestamp as 'yyyy-MM-dd HH' in UTC."""
    return f"concat({utc_date(timestamp)}, ' ', lpad(pmod({time_bucket_index(timestamp, HOUR)}, 24), 2, '0'))"


def utc_midnight(day: str) -> str:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return f"timestamp_seconds(unix_date({day}) * {DAY}L)"


def seconds_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROSECONDS_PER_SECOND})"


def parse_rfc3339_timestamp(text: str) -> str:
    pattern = rf"{_DATE}[Tt]{_TIME}(?:\.\d+)?(?:[Zz]|[+-]\d\d:\d\d)"
    timestamp = "try_cast(replace(replace(stamp, 't', 'T'), 'z', 'Z') AS TIMESTAMP)"
    return let("stamp", text, case_when(full_match("stamp", pattern), timestamp))


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with a time zone. Unlike in RFC 3339, seconds and offset minutes are optional."""
    pattern = rf"{_DATE}T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
    with_seconds = regex_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return case_when(
        full_match(text, pattern), f"try_cast({with_seconds} AS TIMESTAMP)"
    )


def parse_utc_timestamp(text: str, datetime_pattern: str) -> str:
    """Parse a timestamp that has no time zone as UTC, using a Spark datetime pattern."""
    return f"try_to_timestamp(concat({text}, ' Z'), {quote(datetime_pattern + ' X')})"


def parse_timestamp(text: str, datetime_patterns: Iterable[str]) -> str:
    """Parse ISO 8601 with a time zone, falling back to the first matching datetime pattern, interpreted as UTC."""
    return first_non_null(
        parse_iso_timestamp(text),
        *(parse_utc_timestamp(text, pattern) for pattern in datetime_patterns),
    )


def parse_local_timestamp(day: str, time: str, offset: str) -> str:
    """Parse a device's local date ('yyyy-MM-dd'), time ('HH:mm:ss[.SSS]') and UTC offset ('+HHMM') as a timestamp."""
    text = f"concat({day}, ' ', {time}, ' ', {offset})"
    pattern = rf"{_DATE} {_TIME}(?:\.\d\d\d)? {OFFSET_PATTERN}"
    return let(
        "clock",
        text,
        case_when(full_match("clock", pattern), "try_cast(clock AS TIMESTAMP)"),
    )


def epoch_seconds(text: str) -> str:
    return case_when(
        full_match(text, r"\d{1,10}"), f"timestamp_seconds(try_cast({text} AS BIGINT))"
    )


def parse_epoch_timestamp(text: str) -> str:
    """Parse epoch seconds, or a higher-precision epoch value (13 or more digits) truncated to milliseconds."""
    from_millis = f"timestamp_millis(try_cast(left({text}, 13) AS BIGINT))"
    return case(
        [(full_match(text, r"\d{13,}"), from_millis)], otherwise=epoch_seconds(text)
    )


def local_epoch_seconds(timestamp: str, offset: str) -> str:
    """Return the local time at a '+HHMM' UTC offset as epoch seconds, or null if the offset is invalid."""
    hhmm = f"try_cast({offset} AS INT)"
    shifted = f"unix_seconds({timestamp}) + ({hhmm} DIV 100) * {HOUR} + ({hhmm} % 100) * {MINUTE}"
    return case_when(full_match(offset, OFFSET_PATTERN), shifted)


def calendar_fields(local_seconds: str) -> dict[str, str]:
    """Derive hour, weekday and week from ``local_epoch_seconds`` output. Week 01 starts on the year's first Monday."""
    day = f"date_from_unix_date(CAST(floor({local_seconds} / {DAY}) AS INT))"
    return {
        "hour_of_day": f"lpad(CAST(pmod({local_seconds}, {DAY}) DIV {HOUR} AS STRING), 2, '0')",
        "day_of_week": f"elt(weekday({day}) + 1, {', '.join(map(quote, WEEKDAYS))})",
        "week_of_year": f"lpad(CAST((dayofyear({day}) + 6 - weekday({day})) DIV 7 AS STRING), 2, '0')",
    }
