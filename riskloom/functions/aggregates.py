"""Aggregate expressions that handle empty and constant groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    isnan,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from riskloom.functions.scalars import clip_lower, clip_upper


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(when(condition, col(value) if isinstance(value, str) else value))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of all rows matching ``condition``, or null if there are no rows."""
    return try_divide(count_if(condition), count("*"))


def pearson_correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either side is constant.

    Constant columns are detected with min and max, since their computed variance can be a tiny
    positive number. The built-in ``corr`` fails on a constant column in ANSI mode.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    correlation = try_divide(
        covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y)
    )
    return when(
        both_vary & ~isnan(correlation), clip_upper(clip_lower(correlation, -1.0), 1.0)
    )
