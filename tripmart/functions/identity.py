"""Deterministic, content-based identifiers for records, trips and files."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import quoted

# Persisted IDs depend on these serialization settings. Changing one changes every stored record, trip or archive ID.
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timeZone": "UTC",
}
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = _RECORD_JSON_OPTIONS | {
    "timestampNTZFormat": _MICROSECOND_FORMAT,
    "timestampFormat": f"{_MICROSECOND_FORMAT}X",
}
_KEY_SEPARATOR = "|"
_KEY_NULL = "<null>"
_MONTH_IN_PATH = r"\d{4}-\d{2}"
ARCHIVE_PREFIX = "batch_"
ARCHIVE_DIGITS = 16


def record_hash(columns: Iterable[str]) -> Column:
    """Return the SHA-256 of a row serialized as compact JSON, with fields sorted by name and nulls omitted."""
    return F.sha2(
        F.to_json(F.struct(*map(quoted, sorted(columns))), _RECORD_JSON_OPTIONS), 256
    )


def key_hash(columns: Iterable[str]) -> Column:
    """Hash a natural key into a surrogate key. Nulls are replaced with a sentinel to preserve their position."""
    parts = (F.ifnull(F.col(name).cast("string"), F.lit(_KEY_NULL)) for name in columns)
    return F.sha2(F.concat_ws(_KEY_SEPARATOR, *parts), 256)


def digest_to_bytes(digest: Column | str) -> Column:
    """Convert a hex digest to binary, preserving sort order. Digests don't compress, so this halves their size."""
    return F.unhex(digest)


def digest_to_hex(digest: Column | str) -> Column:
    """Convert a binary digest to lowercase hex, the format stored in tables."""
    return F.lower(F.hex(digest))


def to_lossless_json(struct_col: Column) -> Column:
    """Serialize a struct to JSON losslessly, with microsecond-precision timestamps. Only null fields are omitted."""
    return F.to_json(struct_col, _LOSSLESS_JSON_OPTIONS)


def lossless_record_hash(columns: Iterable[str]) -> Column:
    """Hash a row like ``record_hash``, but with microsecond timestamp precision."""
    return F.sha2(to_lossless_json(F.struct(*map(quoted, sorted(columns)))), 256)


def source_month(path: Column) -> Column:
    """Extract the ``YYYY-MM`` month from a file path, or return an empty string if there is no match."""
    return F.regexp_extract(path, _MONTH_IN_PATH, 0)


def archive_name(digest: Column) -> Column:
    """Build the archive name for a raw batch from its digest."""
    return F.concat(F.lit(ARCHIVE_PREFIX), F.substring(digest, 1, ARCHIVE_DIGITS))
