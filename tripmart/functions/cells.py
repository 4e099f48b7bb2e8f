"""Strict parsers for column values. Invalid input becomes null, and results don't depend on the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_WHITE_SPACE = r"\P{IsWhite_Space}"

# Spark's casts also accept values such as "2024-1", "10:15" and "1.5d", so validate with a regex before casting.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_MINUTE = rf"{_DATE}[ T](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_NTZ_PATTERN = rf"\A *{_DATE_AND_MINUTE}(?::[0-5]\d(?:\.\d{{1,6}})?)? *\z"
_UTC_OFFSET = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_TIMESTAMP_OFFSET_PATTERN = (
    rf"\A{_DATE_AND_MINUTE}(?::[0-5]\d(?:\.\d+)?)?({_UTC_OFFSET})\z"
)
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def has_text(text: Column) -> Column:
    """Check whether a string contains any character other than Unicode whitespace."""
    return text.rlike(NOT_WHITE_SPACE)


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent, ignoring surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_wall_clock(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``, with a space or ``T`` separator, as ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. A plain cast would use the session time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.unix_micros(
        timestamp
    ) * F.expr("INTERVAL 1 MICROSECOND")


def parse_formatted_time(text: Column, time_format: str) -> Column:
    """Parse a ``timestamp_ntz`` with a Spark datetime pattern. Parsing as UTC avoids DST gaps and overlaps."""
    return to_utc_ntz(
        F.try_to_timestamp(
            F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{time_format} X")
        )
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp ending in ``Z`` or a UTC offset, and return it as ``timestamp_ntz`` in UTC."""
    zone = F.regexp_extract(text, _TIMESTAMP_OFFSET_PATTERN, 1)
    local_timestamp = F.left(text, F.length(text) - F.length(zone)).try_cast(
        "timestamp_ntz"
    )
    offset_minutes = F.when(F.length(zone) > 3, F.right(zone, F.lit(2))).otherwise("00")
    offset = F.when(zone == "Z", "00:00").otherwise(
        F.concat(F.left(zone, F.lit(3)), F.lit(":"), offset_minutes)
    )
    return local_timestamp - offset.try_cast("interval hour to minute")


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, case-insensitively and without trimming."""
    lowercase_text = F.lower(text)
    return F.when(lowercase_text == "true", True).when(lowercase_text == "false", False)


def _to_timestamp_ntz(value: Column, source_type: str) -> Column:
    """Convert to ``timestamp_ntz``, using UTC for a ``timestamp`` and treating a ``bigint`` as epoch nanoseconds."""
    match source_type:
        case "string":
            return parse_wall_clock(value)
        case "timestamp":
            return to_utc_ntz(value)
        case "bigint":
            return to_utc_ntz(
                F.timestamp_micros(F.call_function("div", value, F.lit(1000)))
            )
    return value.try_cast("timestamp_ntz")


def convert_type(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a value from ``source_type`` to a timestamp or numeric ``target_type``, parsing strings strictly."""
    if source_type == target_type:
        return value
    if target_type == "timestamp_ntz":
        return _to_timestamp_ntz(value, source_type)
    return (parse_number(value) if source_type == "string" else value).try_cast(
        target_type
    )


def is_lossless_conversion(value: Column, source_type: str, target_type: str) -> Column:
    """Check whether ``convert_type`` is lossless. For an integer target, ``1.0`` passes; ``1.5`` and ``CSH`` fail."""
    converted = convert_type(value, source_type, target_type)
    if target_type == "timestamp_ntz":
        is_exact = (
            value % 1000 == 0 if source_type == "bigint" else converted.isNotNull()
        )
    elif source_type == "string":
        decimal_values = (
            text.try_cast("decimal(38,18)")
            for text in (value, converted.cast("string"))
        )
        is_exact = F.isnotnull(converted) & F.equal_null(*decimal_values)
    else:
        is_exact = converted.try_cast(source_type).eqNullSafe(value)
    return value.isNull() | is_exact
