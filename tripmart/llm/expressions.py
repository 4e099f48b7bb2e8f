"""Column expressions for scanning text inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark doesn't eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks to avoid quadratic time on very long arrays.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(
                F.transform(blocks, lambda block: total(block).cast("long")),
                F.lit(0).cast("long"),
            ),
            lambda offsets: F.transform(
                blocks, lambda block, i: F.slice(scan(block, offsets[i]), 2, _BLOCK)
            ),
        )

    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    return F.flatten(
        let(
            F.transform(block_starts, lambda start: F.slice(values, start, _BLOCK)),
            scan_blocks,
        )
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches: ``value``, plus ``start`` and exclusive ``end`` in code points.

    The pattern must not match the empty string. Text with no matches is scanned only once.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            let(segment_lengths, running_totals),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
