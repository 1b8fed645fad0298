"""Exact and approximate quantiles of many columns or groups at once.

Spark's exact ``percentile`` collects all distinct values of a group in one task. The exact method
here uses two scans and a small shuffle instead: it counts the values in narrow buckets, finds the
buckets that contain the requested positions, and ranks only the values in those buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log,
    signum,
    when,
)

from riskloom.functions.scalars import clip_upper
from riskloom.functions.sqltext import number
from riskloom.operators.batches import Series, count_in_buckets
from riskloom.operators.reshape import unpivot_numeric, summarize_columns
from riskloom.operators.running import (
    exceeds_window_limit,
    running_totals,
    window_totals,
)
from riskloom.runtime import if_small

# Each bucket is 1/64 wide on the natural log scale, or about 1.6%.
BUCKETS_PER_LOG_UNIT = 64
# Ignoring this many low-order bits of a double gives buckets of about the same width.
BUCKET_IGNORED_BITS = 46
# Upper bound on the magnitude of the natural logarithm of any finite non-zero double.
LOG_LIMIT = 750.0
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

LAST_POSITION = "last_position"


def exact_quantiles(
    values_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and the named, interpolated ``value`` quantiles per non-empty group."""
    positions = {
        name: quantile * col(LAST_POSITION) for name, quantile in quantiles.items()
    }
    return values_at_positions(values_df, by, positions)


def series_quantiles(
    df: DataFrame, series: Series, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` per series index ``at``, for data too wide to unpivot.

    Tasks count and filter whole Arrow batches. At most two buckets per series and quantile are
    collected to the driver.
    """
    positions = {
        name: quantile * col(LAST_POSITION) for name, quantile in quantiles.items()
    }
    buckets_df = count_in_buckets(df, series, BUCKET_IGNORED_BITS)
    sizes_df = buckets_df.selectExpr("at", "low AS _band", "high", "n AS _size")
    buckets = sorted(
        _find_candidate_buckets(sizes_df, ["at"], list(positions.values())).collect()
    )
    fields = ["at", "_band", "_before", LAST_POSITION]
    metadata = np.array(
        [(b.at, i, b["_before"], b[LAST_POSITION]) for i, b in enumerate(buckets)]
    )
    bounds_by_series = defaultdict(list)
    for bucket in buckets:
        bounds_by_series[bucket.at].append((bucket["_band"], bucket.high))

    def count_candidate_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts = [
                np.unique(
                    values[(values >= low) & (values <= high)], return_counts=True
                )
                for series_index, values in enumerate(series(batch))
                for low, high in bounds_by_series[series_index]
            ]
            if value_counts:
                metadata_arrays = metadata.T.repeat(
                    [len(distinct) for distinct, _ in value_counts], axis=1
                )
                value_count_arrays = map(
                    np.concatenate, zip(*value_counts, strict=True)
                )
                yield pa.record_batch(
                    [*metadata_arrays, *value_count_arrays],
                    [*fields, "value", "copies"],
                )

    schema = ", ".join(
        [*(f"{name} bigint" for name in fields), "value double", "copies bigint"]
    )
    grouped = df.mapInArrow(count_candidate_values, schema).groupBy(*fields, "value")
    fits_in_window = not any(
        exceeds_window_limit(b["_size"]) for b in buckets if b["_band"] < b.high
    )
    return _select_position_values(
        grouped.agg(F.sum("copies").alias("copies")), ["at"], positions, fits_in_window
    )


def values_at_positions(
    values_df: DataFrame, by: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return ``n_values`` and the ``value`` at each sorted position, per non-empty group.

    Positions are zero-based expressions over the :data:`LAST_POSITION` column. Fractional positions
    are linearly interpolated. Null values are skipped; group keys must not be null.
    """
    value = col("value")
    bucketed_df = values_df.where(value.isNotNull()).select(
        *by, value, _bucket_id(value).alias("_band")
    )
    sizes_df = bucketed_df.groupBy(*by, "_band").agg(count("*").alias("_size"))
    buckets_df = _find_candidate_buckets(sizes_df, by, list(positions.values()))
    small_buckets_df = if_small(buckets_df)
    candidates_df = (
        bucketed_df.join(
            buckets_df if small_buckets_df is None else broadcast(small_buckets_df),
            [*by, "_band"],
        )
        .groupBy(*by, "_band", "_before", LAST_POSITION, "value")
        .agg(count("*").alias("copies"))
    )
    fits_in_window = (
        small_buckets_df is not None
        and small_buckets_df.where(exceeds_window_limit(col("_size"))).isEmpty()
    )
    return _select_position_values(candidates_df, by, positions, fits_in_window)


def cap_at_quantile(df: DataFrame, column: str, quantile: float) -> DataFrame:
    """Cap the values of ``column`` at its exact ``quantile``."""
    cap_row = exact_quantiles(
        unpivot_numeric(df, [column]), ["feature"], {"cap": quantile}
    ).first()
    return (
        df.withColumn(column, clip_upper(col(column), cap_row["cap"]))
        if cap_row
        else df
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Compute approximate ``quantiles`` of each column in a single pass.

    The result also includes exact ``n_values`` and ``n_missing`` counts.
    """
    quantiles_sql = ", ".join(map(number, quantiles))
    aggregates = {
        "n_values": "count({})",
        "n_missing": "count(*) - count({})",
        "quantiles": f"percentile_approx(double({{}}), array({quantiles_sql}), {SKETCH_ACCURACY})",
    }
    return summarize_columns(df, columns, aggregates)


def _bucket_id(value: Column) -> Column:
    """Return a log-scale bucket id that is non-decreasing in ``value``.

    There are fewer than 200,000 distinct ids. The ``coalesce`` only marks the result as
    non-nullable, so that Spark does not add a null filter when it is used as a join key.
    """
    magnitude = least(log(F.abs(value)), lit(LOG_LIMIT)) + LOG_LIMIT
    return coalesce(
        (signum(value) * magnitude * BUCKETS_PER_LOG_UNIT).cast("int"), lit(0)
    )


def _find_candidate_buckets(
    sizes_df: DataFrame, by: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Return the buckets bracketing each position, with the group's count of preceding values."""
    ordered_window = Window.partitionBy(*by).orderBy("_band")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset, size = col("_before"), col("_size")
    buckets_df = sizes_df.withColumns(
        {
            "_before": F.sum(size).over(ordered_window) - size,
            LAST_POSITION: F.sum(size).over(group_window) - 1,
        }
    )
    conditions = (
        (position > offset - 1) & (position < offset + size) for position in positions
    )
    return buckets_df.where(reduce(or_, conditions))


def _select_position_values(
    candidates_df: DataFrame,
    by: Sequence[str],
    positions: Mapping[str, Column],
    fits_in_window: bool,
) -> DataFrame:
    """Return the value at each position, given the value counts of the candidate buckets."""
    value = col("value")
    add_totals = window_totals if fits_in_window else running_totals
    ranked_df = add_totals(candidates_df, [*by, "_band"], value, ["copies"])
    end = col("_before") + col("running_copies")

    def value_at(index: Column) -> Column:
        return F.max(when(index.between(end - col("copies"), end - 1), value))

    def interpolate(position: Column) -> Column:
        low = value_at(floor(position))
        high = value_at(ceil(position))
        interpolated = low + (high - low) * (position - floor(position))
        return when(low == high, low).otherwise(interpolated)

    agg_exprs = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return (
        ranked_df.groupBy(*by, LAST_POSITION)
        .agg(*agg_exprs)
        .select(*by, (col(LAST_POSITION) + 1).alias("n_values"), *positions)
    )
