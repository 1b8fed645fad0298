"""Row-level arithmetic that propagates nulls and guards against division by zero."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    get,
    lit,
    transform,
    try_divide,
    when,
)

from riskloom.functions.sqltext import typed_array, double_array_literal

DAYS_PER_YEAR = 365.25


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null for a null operand, a zero denominator or a non-finite result."""
    quotient = try_divide(numerator.cast("double"), denominator.cast("double"))
    return when(F.abs(quotient) < math.inf, quotient)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a null operand or a zero denominator."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Clip ``value`` to at most ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def years_ago(days: Column) -> Column:
    """Convert a day offset (negative for the past) to years before the application."""
    return -days.cast("long") / DAYS_PER_YEAR


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def count_at_or_below(edges: Sequence[float], value: Column) -> Column:
    """Count the ``edges`` (sorted ascending) that are at most ``value``, using binary search."""
    edge_array = double_array_literal(edges)
    strides = typed_array(
        (str(1 << bit) for bit in reversed(range(len(edges).bit_length()))), "int"
    )

    def bisect(target: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            can_advance = get(edge_array, position + stride - 1) <= target
            return when(can_advance, position + stride).otherwise(position)

        return aggregate(strides, lit(0), advance)

    # Pass the value in explicitly: Spark can miss a column referenced only inside a lambda. A join
    # on the count then fails, because a filter is inferred for the side that lacks the column.
    return transform(array(value), bisect)[0]
