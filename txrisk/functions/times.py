"""Event-time parsing and UTC calendar buckets.

Buckets are computed on microseconds since the epoch, so no result depends on the session time
zone. Durations throughout the library are also in microseconds.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's cast also accepts dates, blanks and times without a zone, which do not identify an instant.
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def event_time(column: str = "timestamp") -> Column:
    """Parse an ISO-8601 timestamp with a zone offset; null for other formats and invalid dates."""
    return F.when(
        F.col(column).rlike(_ISO_TIMESTAMP_PATTERN), F.col(column).try_cast("timestamp")
    )


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware Python datetime to microseconds since the epoch."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def instant_at(micros: int | None) -> Column:
    """Return a timestamp literal, which scans can compare with file statistics for data skipping."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def floor_to(micros: Column, interval_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros``."""
    return micros - F.pmod(micros, F.lit(interval_micros))


def period_start(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate a timestamp to the start of its UTC bucket of length ``interval_micros``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), interval_micros))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date as days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(epoch_day(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))
