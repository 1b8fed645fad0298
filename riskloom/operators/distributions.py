"""Numeric distributions: summary statistics, histograms, kernel densities and box plot statistics.

Each function takes a DataFrame with a ``value`` column, ignores nulls, and groups by ``group_cols``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    reverse,
    rint,
    sequence,
    stddev_samp,
    when,
)

from riskloom.functions.aggregates import sum_or_zero
from riskloom.functions.sqltext import typed_array
from riskloom.operators.quantiles import exact_quantiles
from riskloom.runtime import broadcast_if_small

HISTOGRAM_BINS = 50
SUMMARY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Values more than this many interquartile ranges beyond the quartiles are outliers.
IQR_MULTIPLIER = 1.5

DENSITY_POINTS = 200
# In bandwidths: the grid padding beyond min and max, and the cutoff where a kernel is below 1e-21.
DENSITY_MARGIN, KERNEL_REACH = 3, 10
# At this cell width, a series with this many terms approximates each kernel to within 1e-15.
CELLS_PER_BANDWIDTH, SERIES_TERMS = 4, 12


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and the exact :data:`SUMMARY_QUANTILES`."""
    moments = df.groupBy(*group_cols).agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    summary = exact_quantiles(df, group_cols, SUMMARY_QUANTILES).join(
        moments, list(group_cols)
    )
    return summary.select(
        *group_cols, "n_values", "mean", "std", "min", *SUMMARY_QUANTILES, "max"
    )


def histogram(
    df: DataFrame, group_cols: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute row counts and densities for equal-width bins over each group's range.

    Empty bins are included, and the last bin includes its upper bound. A constant group gets a
    range of width 1 centered on its value.
    """
    value = col("value")
    low = col("low")
    span = col("high") - col("low")
    df = df.where(value.isNotNull())
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = broadcast_if_small(
        df.groupBy(*group_cols).agg(
            (F.min(value) - margin).alias("low"),
            (F.max(value) + margin).alias("high"),
            count("*").alias("n_values"),
        )
    )
    bin_index = least(floor(n_bins * (value - low) / span) + 1, lit(n_bins)).cast("int")
    binned_df = (
        df.select(*group_cols, value)
        .join(ranges, list(group_cols))
        .withColumn("bin", bin_index)
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(n_bins))))
    return (
        binned_df.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*group_cols, "bin")
        .agg(
            F.first(low + (col("bin") - 1) * span / n_bins).alias("bin_start"),
            count(value).alias("n_rows"),
            (count(value) / F.first(col("n_values") * span / n_bins)).alias("density"),
        )
    )


def box_statistics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers (extremes within the IQR fences) and outlier counts."""
    quartiles = exact_quantiles(df, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_below = value < q1 - IQR_MULTIPLIER * (q3 - q1)
    is_above = value > q3 + IQR_MULTIPLIER * (q3 - q1)
    return (
        df.join(broadcast_if_small(quartiles), list(group_cols))
        .groupBy(*quartiles.columns)
        .agg(
            least(F.min(when(~is_below, value)), q1).alias("whisker_low"),
            greatest(F.max(when(~is_above, value)), q3).alias("whisker_high"),
            count_if(is_below).alias("n_below"),
            count_if(is_above).alias("n_above"),
        )
    )


def density_curves(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute a Gaussian kernel density estimate per non-constant group, using Scott's bandwidth.

    To avoid a cross join of values and grid points, values are aggregated into narrow cells as
    power series coefficients (Greengard and Strain, 1991). Each cell is then evaluated only at
    nearby grid points.
    """
    value = col("value")
    bandwidth = col("bandwidth")
    df = df.where(value.isNotNull())
    scott_bandwidth = stddev_samp(value) * F.pow(count("*"), -0.2)
    grid_span = F.max(value) - F.min(value) + 2 * DENSITY_MARGIN * scott_bandwidth
    grids = broadcast_if_small(
        df.groupBy(*group_cols)
        .agg(
            when(F.min(value) < F.max(value), scott_bandwidth).alias("bandwidth"),
            (F.min(value) - DENSITY_MARGIN * scott_bandwidth).alias("start"),
            (grid_span / (DENSITY_POINTS - 1)).alias("step"),
            count("*").alias("n_values"),
        )
        .where(bandwidth > 0)
    )
    series = _kernel_series(df.join(grids, list(group_cols)), group_cols)
    heights = _kernel_heights(series.join(grids, list(group_cols)))
    points = grids.withColumn(
        "point", explode(sequence(lit(0), lit(DENSITY_POINTS - 1)))
    )
    normalizer = col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    return (
        heights.unionByName(points, allowMissingColumns=True)
        .groupBy(*group_cols, "point")
        .agg(
            expr("first(start + point * step)").alias("x"),
            F.first(bandwidth).alias("bandwidth"),
            (sum_or_zero("height") / F.first(normalizer)).alias("density"),
        )
    )


def _kernel_series(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the power series coefficients, ``terms``, for each cell.

    At distance ``t``, a cell's kernels sum to ``exp(-t**2 / 2) * sum(terms[k] * t**k)``. Distances
    are in bandwidths, as is each cell's ``center``, which is measured from the start of the grid.
    """
    position = expr("(value - start) / bandwidth")
    center = rint(position * CELLS_PER_BANDWIDTH) / CELLS_PER_BANDWIDTH
    terms = (
        f"sum(bell{' * shift' * k}) / {math.factorial(k)}" for k in range(SERIES_TERMS)
    )
    return (
        df.withColumns({"center": center, "shift": position - center})
        .withColumn("bell", expr("exp(-shift * shift / 2)"))
        .groupBy(*group_cols, "center")
        .agg(typed_array(terms, "double").alias("terms"))
    )


def _kernel_heights(series: DataFrame) -> DataFrame:
    """Evaluate each cell's kernel sum, ``height``, at every grid ``point`` within the cutoff."""
    first = f"greatest(floor((center - {KERNEL_REACH}) * bandwidth / step), 0)"
    last = f"least(ceil((center + {KERNEL_REACH}) * bandwidth / step), {DENSITY_POINTS - 1})"
    t = col("distance")
    polynomial = aggregate(reverse("terms"), lit(0.0), lambda acc, term: acc * t + term)
    return (
        series.withColumn(
            "point", expr(f"explode(sequence(int({first}), int({last})))")
        )
        .withColumn("distance", expr("point * step / bandwidth - center"))
        .withColumn("height", exp(-t * t / 2) * greatest(polynomial, lit(0.0)))
    )
