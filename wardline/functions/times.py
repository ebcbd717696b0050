"""UTC timestamp and date helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_LOG_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
# Captures the date, hour and minute, seconds, and UTC offset of the ISO 8601 variants sensors emit.
_ISO_TIME_PATTERN = (
    r"^ *((?!0000)\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(?:(:\d\d)(?:[.,]\d+)?)?"
    r" ?(?:Z|UTC|([+-](?:0\d|1[0-4]):?[0-5]\d))? *\z"
)


def parse_time(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss string as a UTC timestamp, returning null if invalid."""
    return F.concat(F.regexp_extract(text, _LOG_TIME_PATTERN, 0), F.lit("Z")).try_cast(
        "timestamp"
    )


def parse_repaired_time(text: Column | str) -> Column:
    """Apply `parse_time` after removing characters such as padding, brackets or a trailing Z."""
    return parse_time(F.regexp_replace(text, "[^0-9T:-]", ""))


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, truncated to whole seconds, returning null if invalid.

    Seconds, fractions and the time zone (UTC by default) are optional, and a space may replace T.
    """
    date, minute, second, offset = (
        F.regexp_extract(text, _ISO_TIME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    zone = F.when(offset == "", "Z").otherwise(offset)
    return F.concat(date, F.lit("T"), minute, F.rpad(second, 3, ":00"), zone).try_cast(
        "timestamp"
    )


def time_bucket_index(time: Column | str, seconds: int) -> Column:
    """Return the index, from the Unix epoch, of the `seconds`-long bucket containing `time`."""
    return F.floor(F.unix_seconds(time) / seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round `time` down to the start of its epoch-aligned, `seconds`-long bucket."""
    return F.timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `time`; unlike an interval, this is unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (timestamp - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    return _EPOCH + micros * _MICROSECOND
