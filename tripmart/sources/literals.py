"""Build empty and small literal DataFrames without starting Python workers."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import Schema, to_ddl, quoted

Record = Mapping[str, Any]


def to_json_line(value: Any) -> str:
    """Serialize a value to a single line of JSON, with dates and times in ISO format."""
    return json.dumps(value, default=lambda dt: dt.isoformat())


def create_literal_df(
    spark: SparkSession, records: Iterable[Record], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as a fitted model's coefficients."""
    structs = F.from_json(
        F.lit(to_json_line(list(records))),
        f"array<struct<{to_ddl(schema)}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    select_list = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {select_list} WHERE false")
