"""Parse CSV content stored in a string column, where each value has its own header.

Spark's CSV reader applies one schema to all its input, so it can't do this. The dialect uses comma delimiters, LF or
CRLF line endings, and double quotes escaped by doubling. Mid-field quotes and backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "None")

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_PART = r'(?:"[^"]*+")*+'
_FIELD = rf'{_QUOTED_PART}(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def closes_every_quote(record: Column) -> Column:
    """Check that a record has no unterminated quoted field."""
    return ~record.contains('"') | record.rlike(rf"\A{_RECORD}\z")


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, including the header and skipping empty lines.

    Quoted line breaks are preserved. A record with an unclosed quote extends to the end of the text.
    """
    quote_aware = F.regexp_extract_all(
        text, F.lit(rf"\G({_RECORD}|(?s:.++))(?:\r?\n|\z)")
    )
    return F.array_remove(
        F.when(text.contains('"'), quote_aware).otherwise(F.split(text, r"\r?\n")), ""
    )


def _unquote(field: Column) -> Column:
    quoted_length = F.length(F.regexp_extract(field, rf"\A{_QUOTED_PART}", 0))
    unescaped = F.replace(
        F.substr(field, F.lit(2), quoted_length - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.substr(field, quoted_length + 1))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, unquoted but otherwise unchanged."""
    quote_aware = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")),
        _unquote,
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def get_field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if the index is out of bounds or the field is a null token."""
    return null_if_missing(F.get(fields, index))


def null_if_missing(field: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)
