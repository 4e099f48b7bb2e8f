"""Validate an input's columns against a job's requirements. Only the schema is inspected, so no Spark job runs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripmart.errors import MissingColumnsError
from tripmart.schemas import Schema, quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns`` (case-sensitive); raise ``MissingColumnsError`` otherwise."""
    missing = set(columns).difference(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def resolve_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase all column names, then require the lowercase ``columns``."""
    return require_columns(df.toDF(*(name.lower() for name in df.columns)), columns)


def conform_extra_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Lowercase all column names and cast each column to its type in ``schema``, defaulting to string.

    All files of a table must share a schema, but an extra column's case and type can vary between batches.
    """
    targets = {
        name: (schema.get(name.lower(), "string"), quoted(name.lower()))
        for name in df.columns
    }
    return df.selectExpr(
        *(
            f"try_cast({quoted(name)} AS {dtype}) AS {alias}"
            for name, (dtype, alias) in targets.items()
        )
    )
