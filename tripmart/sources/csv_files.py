"""Parallel CSV reader that preserves row order, resolves columns by each file's header and supports multiline fields.

Spark's reader maps the columns of part files by position, and reads each multiline file in a single task. This module
reads the files as text lines, which are splittable. The first pass aggregates each split into one row, used to derive
its starting line number and whether it starts inside a quoted field. The second pass parses and validates.
"""

import csv
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.errors import EmptyBatchError, MalformedCsvError
from tripmart.functions.csv_text import get_field_at, closes_every_quote, split_fields
from tripmart.operators.skew import lookup_join
from tripmart.scratch import write_and_reread
from tripmart.session import temporary_setting
from tripmart.sources.literals import create_literal_df

_SPLIT_KEY = ("file_path", "file_block_start")

# Lines before ``first_own_id`` complete a record started in an earlier split, and belong to that split's section.
_SPLIT_PLAN_SCHEMA = {
    "file_path": "string",
    "file_block_start": "bigint",
    "file_no": "int",
    "id_to_line_no": "bigint",
    "first_own_id": "bigint",
    "section": "int",
    "earlier_section": "int",
    "header_line_no": "bigint",
    "header_fields": "int",
    "slots": "array<int>",
}


def read_csv_files(
    spark: SparkSession, path: str, order_column: str, scratch_path: str
) -> DataFrame:
    """Parse a CSV file or a directory of part files into raw string columns, materialized at a new ``scratch_path``.

    Adds ``order_column``, a struct of each record's ``file`` index in path order and its first line number as ``row``.
    For duplicate header names, the first occurrence is used. Column order may vary between part files. Raises
    ``MalformedCsvError`` if their columns differ, a quote is unterminated, or a record has more fields than its header.
    """
    # Both passes must see the same splits, even if executors are added or removed in between.
    with temporary_setting(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    ):
        lines_df = spark.read.text(path, lineSep="\n").select(
            *(f"_metadata.{name}" for name in _SPLIT_KEY), "value"
        )
        lines_df = lines_df.withColumn("id", F.monotonically_increasing_id())
        splits = sorted(
            _summarize_splits(lines_df).collect(),
            key=lambda split: split[: len(_SPLIT_KEY)],
        )
        columns, plans = _plan_splits(splits, path)
        numbered_df = lookup_join(
            lines_df, create_literal_df(spark, plans, _SPLIT_PLAN_SCHEMA), _SPLIT_KEY
        )
        numbered_df = numbered_df.selectExpr(
            "*", "id + id_to_line_no AS line_no"
        ).filter("line_no > header_line_no")
        records_df = (
            _merge_multiline_records(numbered_df)
            if any(split.opens_a_quote for split in splits)
            else numbered_df
        )

        record = F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        )
        parsed_df = records_df.filter(_has_content()).select(
            "*", F.explode(F.array(split_fields(record))).alias("fields")
        )
        observation = Observation()
        parsed_df = parsed_df.observe(
            observation, F.expr("count_if(size(fields) > header_fields) AS overlong")
        )
        field_exprs = (
            get_field_at(F.col("fields"), F.col("slots")[i]).alias(f"cell_{i}")
            for i in range(len(columns))
        )
        position = F.expr("struct(file_no AS file, line_no AS row) AS place")
        materialized_df = write_and_reread(
            parsed_df.select(*field_exprs, position), scratch_path
        )
    if observation.get["overlong"]:
        raise MalformedCsvError(f"{path} has a record with more fields than its header")
    return materialized_df.toDF(*columns, order_column)


def _has_content() -> Column:
    return ~F.col("value").isin("", "\r")


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add columns describing each line's quote state transition, where 1 is inside a quoted field and 0 is outside.

    Most lines preserve the state. The rest either flip it or end in a ``forced`` state regardless of the initial state.
    """
    line = F.col("value")
    from_inside = ~line.contains('"') | ~closes_every_quote(F.concat(F.lit('"'), line))
    end_states_df = lines_df.withColumns(
        {"from_outside": ~closes_every_quote(line), "from_inside": from_inside}
    )
    return end_states_df.selectExpr(
        "*",
        "int(from_outside AND NOT from_inside) AS flips",
        "if(from_outside = from_inside, int(from_inside), NULL) AS forced",
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Aggregate each split into one row. One task reads a whole split, so its size bounds the collected flip list."""
    by_split = _with_quote_transitions(lines_df).groupBy(*_SPLIT_KEY)
    return by_split.agg(
        F.count("*").alias("line_count"),
        F.min("id").alias("first_id"),
        F.min(F.when(_has_content(), F.struct("id", "value"))).alias("first_content"),
        F.bool_or("from_outside").alias("opens_a_quote"),
        F.expr("min(if(from_inside, NULL, id)) AS first_closing_id"),
        F.expr("max(if(forced IS NULL, NULL, struct(id, forced))) AS last_forcing"),
        F.expr("collect_list(if(flips = 1, id, NULL)) AS flipping"),
    ).withColumn(
        "flipping",
        F.expr("size(filter(flipping, id -> id > coalesce(last_forcing.id, -1)))"),
    )


def _plan_splits(splits: Iterable[Row], path: str) -> tuple[list[str], list[dict]]:
    """Return the column names and a plan for each split, holding the parser state carried over from earlier splits."""
    columns, plans = None, []
    for file_no, (file_path, file_splits) in enumerate(
        groupby(splits, lambda split: split.file_path)
    ):
        header_info = {}
        line_offset = 0
        in_quotes = 0
        section = None
        for split in file_splits:
            id_to_line_no = line_offset - split.first_id
            if split.first_content and not header_info:
                fields = _parse_header(split.first_content.value, file_path)
                columns = (
                    [name for name in dict.fromkeys(fields) if name]
                    if columns is None
                    else columns
                )
                header_info = _align_header(fields, columns, file_path) | {
                    "header_line_no": split.first_content.id + id_to_line_no
                }
            plan = dict(
                zip(_SPLIT_KEY, split),
                file_no=file_no,
                id_to_line_no=id_to_line_no,
                earlier_section=section,
            )
            if not in_quotes or split.first_closing_id is not None:
                section = plan["section"] = len(plans)
                plan["first_own_id"] = (
                    split.first_closing_id + 1 if in_quotes else split.first_id
                )
            plans.append(plan | header_info)
            in_quotes = (
                (split.last_forcing.forced if split.last_forcing else in_quotes)
                + split.flipping
            ) % 2
            line_offset += split.line_count
        if in_quotes:
            raise MalformedCsvError(f"{file_path} ends inside a quoted field")
    if columns is None:
        raise EmptyBatchError(f"{path} is empty")
    return columns, plans


def _parse_header(line: str, file_path: str) -> list[str]:
    try:
        header, _ = csv.reader([line, ""])
    except (csv.Error, ValueError) as error:
        raise MalformedCsvError(
            f"the header of {file_path} is not a single line of names"
        ) from error
    return header


def _align_header(
    header: Sequence[str], columns: Sequence[str], file_path: str
) -> dict:
    if mismatched := set(filter(None, header)).symmetric_difference(columns):
        raise MalformedCsvError(
            f"{file_path} and the first part differ in these columns: {sorted(mismatched)}"
        )
    return {
        "header_fields": len(header),
        "slots": [header.index(name) for name in columns],
    }


def _merge_multiline_records(df: DataFrame) -> DataFrame:
    """Merge the lines of each record into one row. Each section starts outside quotes and is roughly split-sized."""
    df = df.withColumn(
        "section", F.expr("if(id >= first_own_id, section, earlier_section)")
    )
    running_window = (
        Window.partitionBy("section")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_window = (
        Window.partitionBy("section")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = _with_quote_transitions(df).withColumn(
        "flips_before", F.sum("flips").over(running_window) - F.col("flips")
    )
    last_forced = F.last(
        F.col("forced") - F.col("flips_before"), ignorenulls=True
    ).over(preceding_window)
    df = df.withColumn(
        "starts_record", (F.zeroifnull(last_forced) + F.col("flips_before")) % 2 == 0
    )
    df = df.withColumn(
        "record",
        F.max(F.when(F.col("starts_record"), F.col("line_no"))).over(running_window),
    )
    by_record = df.groupBy(
        "section",
        F.col("record").alias("first_line_no"),
        "file_no",
        "header_fields",
        "slots",
    )
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, value))).value, '\n') AS value"
    )
    return by_record.agg(record_text).withColumnRenamed("first_line_no", "line_no")
