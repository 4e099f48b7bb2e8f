"""Aggregates computed exactly, then rounded half away from zero.

Floating-point sums depend on row order, so a published figure near a rounding boundary could change between runs.
These aggregates treat each value as a decimal with scale 6, sum exactly and use integer division.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this limit, integer parts and millionths are summed as integers, which is several times faster than decimals.
_FAST_LIMIT = 1e9

# At or above this limit, adjacent doubles are thousands apart, so there is no fractional part to round.
_DECIMAL_LIMIT = 1e20


def _decimal_sum(name: str) -> Column:
    value = f"if(abs({name}) < {_FAST_LIMIT}D, {name}, 0D)"
    int_part = f"bigint({value})"
    millionths = f"bigint(({value} - {int_part}) * 1e6 + signum({value}) / 2)"
    is_large = f"abs({name}) >= {_FAST_LIMIT}D AND abs({name}) < {_DECIMAL_LIMIT}D"
    large_value = f"CAST(if({is_large}, {name}, NULL) AS decimal(28,6))"
    return F.expr(
        f"zeroifnull(sum({int_part}) + sum({millionths}) * 0.000001BD) + zeroifnull(sum({large_value}))"
    )


def _large_value_sum(name: str) -> Column:
    return F.expr(f"zeroifnull(sum(if(abs({name}) >= {_DECIMAL_LIMIT}D, {name}, 0D)))")


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide a decimal or integer by a positive integer, rounding only once."""
    scale_factor = 10**places
    half_up = F.floor(F.abs(dividend) * (2 * scale_factor), 0) + divisor
    scaled_quotient = (half_up - half_up % (divisor * 2)) / (divisor * 2)
    return (
        F.when(dividend < 0, -scaled_quotient).otherwise(scaled_quotient) / scale_factor
    ).cast("double")


def rounded_sum(*columns: str, places: int) -> Column:
    """Return the rounded aggregate sum of all ``columns``, ignoring nulls."""
    exact_sum, large_sum = (
        reduce(add, map(sum_fn, columns)) for sum_fn in (_decimal_sum, _large_value_sum)
    )
    return F.round(exact_sum, places).cast("double") + large_sum


def rounded_mean(column: str, places: int) -> Column:
    """Return the rounded mean of the non-null values in ``column``."""
    count = F.count(column)
    return F.when(
        count > 0,
        rounded_quotient(_decimal_sum(column), count, places)
        + _large_value_sum(column) / count,
    )
