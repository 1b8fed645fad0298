"""Running totals within groups of any size.

A window over a whole group runs in one task. To avoid that, rows are split into range partitions
("slabs") on the sort key. Each slab is summed independently, then offset by the totals of the
preceding slabs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from riskloom.functions.scalars import count_at_or_below
from riskloom.functions.sqltext import typed_array, number
from riskloom.runtime import broadcast_if_small, checkpoint

SLAB_ROWS = 250_000
MAX_SLABS = 16_384


def running_totals(
    counts: DataFrame, by: Sequence[str], order: Column, sums: Sequence[str]
) -> DataFrame:
    """Add ``running_<sum>``, up to and including each row, and the group's ``total_<sum>``.

    ``counts`` must have one row per group and value of the numeric ``order``, with no nulls in
    either. Ties are therefore already aggregated, so quantiles of ``order`` give equally sized
    range partitions.
    """
    counts = checkpoint(counts)
    n_partitions = min(MAX_SLABS, counts.count() // SLAB_ROWS + 1)
    if n_partitions == 1:
        return window_totals(counts, by, order, sums)
    quantiles = typed_array(
        (number(i / n_partitions) for i in range(1, n_partitions)), "double"
    )
    boundaries = counts.agg(
        percentile_approx(order, quantiles, 10 * n_partitions)
    ).first()[0]
    partitioned_df = counts.withColumn(
        "_slab", count_at_or_below(sorted(set(boundaries)), order)
    )
    subtotals_df = partitioned_df.groupBy(*by, "_slab").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    offsets_df = (
        window_totals(subtotals_df, by, col("_slab"), sums)
        .withColumns(
            {f"running_{name}": col(f"running_{name}") - col(name) for name in sums}
        )
        .drop(*sums)
    )
    running_window = _cumulative_window([*by, "_slab"], order)
    running_sums = {
        f"running_{c}": col(f"running_{c}") + F.sum(c).over(running_window)
        for c in sums
    }
    return (
        partitioned_df.join(broadcast_if_small(offsets_df), [*by, "_slab"])
        .withColumns(running_sums)
        .drop("_slab")
    )


def window_totals(
    counts: DataFrame, by: Sequence[str], order: Column, sums: Sequence[str]
) -> DataFrame:
    """Compute :func:`running_totals` for groups known to have at most :data:`SLAB_ROWS` rows."""
    running_window = _cumulative_window(by, order)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"running_{name}": F.sum(name).over(running_window) for name in sums
    }
    return counts.withColumns(
        running_sums
        | {f"total_{name}": F.sum(name).over(group_window) for name in sums}
    )


def exceeds_window_limit(n_rows: Column | int) -> Column | bool:
    """Check whether a group of ``n_rows`` rows is too large for :func:`window_totals`."""
    return n_rows > SLAB_ROWS


def _cumulative_window(by: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
