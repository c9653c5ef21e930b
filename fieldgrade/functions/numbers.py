"""Rounding, division and parsing with the numeric semantics that the reports require."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    rint,
    substring_index,
    try_divide,
    when,
)

_DECIMAL_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_WHOLE_NUMBER = r"\A-?[0-9]+(?:\.0+)?\z"


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right; null if any of them is null."""
    return reduce(operator.add, columns)


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def zero_as_null(value: Column) -> Column:
    """Replace 0 with null."""
    return when(value != 0, value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_fixed_point(value: Column, digits: int) -> Column:
    """Scale the value by ``10**digits`` and round to the nearest integer.

    Aggregating fixed-point values makes statistics independent of row order.
    """
    return rint(value * 10.0**digits)


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Scale, round half to even and scale back, matching NumPy. Never returns negative zero.

    Spark's ``round`` and ``bround`` use the decimal string representation of a double, so
    their results can differ near ties.
    """
    return to_fixed_point(value, digits) / 10.0**digits + 0.0


def ratio(part: Column, whole: Column, scale: float = 1.0) -> Column:
    """Return ``part / whole * scale`` to one decimal; null for a null operand or zero divisor."""
    return round_half_even(try_divide(part, whole) * scale, 1)


def to_exact_decimal(value: Column) -> Column:
    """Cast an integer value to ``decimal(38,0)`` for exact sums and products."""
    return value.cast("decimal(38,0)")


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two :func:`to_exact_decimal` values, rounding half to even without float error.

    Returns null unless the divisor is positive.
    """
    divisor = when(divisor > 0, divisor)
    remainder = pmod(dividend, divisor * 2)
    even_floor = ((dividend - remainder) / divisor).cast("double")
    increment = (
        when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    return even_floor + increment


def mean_of_tenths(total: Column, count: Column) -> Column:
    """Return the unrounded mean from a sum of :func:`to_fixed_point` tenths; null if count is 0."""
    return try_divide(total.cast("double"), count * 10)


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as ``string``, ``int``, ``bigint`` or ``double``; null if invalid.

    Numbers consist of an optional minus sign, digits and an optional fractional part. Integer
    types require an integral, in-range value: "1.0" parses to 1, while "2.5" and "1,200" are null.
    """
    if sql_type == "string":
        return text
    if sql_type == "double":
        return when(
            text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double"))
        )
    integer_part = substring_index(text, ".", 1).try_cast(sql_type)
    # Fast path: most values are 0/1 checkbox answers and can skip the regex.
    return (
        when(text == "0", 0)
        .when(text == "1", 1)
        .when(text.rlike(_WHOLE_NUMBER), integer_part)
    )
