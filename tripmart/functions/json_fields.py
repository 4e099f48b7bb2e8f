"""Strict JSON parsing for validation: truncated lines are rejected as objects, and 3.0 is rejected as a count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.cells import finite_or_null
from tripmart.schemas import Schema, to_ddl


def is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is well-formed JSON containing exactly one object.

    ``from_json`` is lenient in two ways. It recovers from syntax errors inside fields it converts, so no real field is
    requested. It also ignores content after the first value, so the text is wrapped in brackets, which turns trailing
    content into a parse error or a second element.
    """
    bracketed = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(
        bracketed, "array<struct<no_such_field int>>", {"allowSingleQuotes": "false"}
    )
    return text.rlike(r"(?s)\A\s*\{.*\}\s*\z") & (F.array_size(parsed) == 1)


def parse_json_object(text: Column, schema: Schema) -> Column:
    """Parse a single JSON object, returning null for any other input. Fields of the wrong type become null."""
    return F.when(is_single_json_object(text), F.from_json(text, to_ddl(schema)))


def parse_count(raw_value: Column) -> Column:
    """Parse a ``string`` field as an integer, quoted or not. Signs, decimal points and leading zeros yield null."""
    return F.when(raw_value.rlike(r"\A(?:0|[1-9]\d*)\z"), raw_value.try_cast("bigint"))


def is_missing_or_null(value: Column) -> Column:
    """Check whether a ``variant`` field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def parse_json_number(value: Column) -> Column:
    """Parse a ``variant`` field as a finite number, or null. Serializing to JSON first ensures only numbers cast."""
    return finite_or_null(F.to_json(value).try_cast("double"))
