"""UTC timestamp helpers for audit records. Trip timestamps, in contrast, are local times with no time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(UTC)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Raise ``ValueError`` if the input is naive."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp.isoformat()} has no time zone")
    return timestamp.astimezone(UTC).replace(tzinfo=None)


def utc_literal(timestamp: datetime) -> Column:
    """Return ``to_naive_utc(timestamp)`` as a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would use the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat()}'")


def timestamp_id(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch, for use as a time-ordered ID."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)
