"""Joins to lookup tables with unique keys, and repartitioning by key to bound task size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc

from riskloom.runtime import MAX_BROADCAST_ROWS, checkpoint, if_small

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot key threshold; sets the sampling fraction.
HOT_KEY_SIGHTINGS = 200
# Target number of values (8 bytes each) per task when sorting or aggregating wide rows.
TASK_CELLS = 2**24

Summary = Callable[[DataFrame], DataFrame]


def choose_num_partitions(spark: SparkSession, n_cells: int) -> int:
    """Return the partition count for ``n_cells`` values: 1, or a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return (
        1
        if n_cells <= TASK_CELLS
        else n_cores * math.ceil(n_cells / TASK_CELLS / n_cores)
    )


def summarize_by_key(
    rows: DataFrame,
    key: str,
    n_cells: int,
    agg_fn: Summary,
    partitioned_agg_fn: Summary | None = None,
) -> DataFrame:
    """Apply ``agg_fn``, which must aggregate each non-null key independently.

    ``n_cells`` is the number of values the aggregation holds. If that is too many for one task, the
    rows are repartitioned by key and aggregated with ``partitioned_agg_fn`` (default ``agg_fn``).
    Hot keys skip the repartition and always use ``agg_fn``.
    """
    n_tasks = choose_num_partitions(rows.sparkSession, n_cells)
    partitioned_agg_fn = partitioned_agg_fn or agg_fn
    if n_tasks == 1:
        return agg_fn(rows)
    hot_keys = _find_hot_keys(rows, key, HOT_KEY_ROWS)
    if not hot_keys:
        return partitioned_agg_fn(rows.repartition(n_tasks, key))
    is_hot = col(key).isin(hot_keys)
    partitioned_df = rows.where(~is_hot).repartition(n_tasks, key)
    return partitioned_agg_fn(partitioned_df).unionByName(agg_fn(rows.where(is_hot)))


def left_join_all(
    rows: DataFrame, lookups: Iterable[DataFrame], key: str, n_tasks: int = 1
) -> DataFrame:
    """Left-join each lookup using one shared partitioning, so ``rows`` is shuffled at most once.

    ``n_tasks`` sets the partition count; a value of 1 defers to the session configuration.
    """
    if n_tasks > 1:
        rows, *lookups = (df.repartition(n_tasks, key) for df in (rows, *lookups))
    for lookup in lookups:
        rows = rows.join(lookup, key, "left")
    return rows


def tasks_to_join(rows: DataFrame, lookups: Sequence[DataFrame]) -> int:
    """Return the partition count needed to bound the per-task sort size of a wide join."""
    if not lookups or rows.isStreaming:
        return 1
    n_columns = sum(len(df.columns) for df in (rows, *lookups))
    return choose_num_partitions(rows.sparkSession, rows.count() * n_columns)


def skew_aware_join(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    n_tasks: int = 1,
) -> DataFrame:
    """Run :func:`left_join_all`, handling skew from hot or null join keys in ``rows``.

    Up to :data:`MAX_HOT_KEYS` hot keys use a broadcast join to avoid shuffling their rows. All
    other rows use the regular join. The choice of hot keys affects only the query plan, not the
    result, so a sample is enough to detect them.
    """
    if not lookups:
        return rows
    hot_keys = _find_hot_keys(rows, key, hot_key_rows)
    if not hot_keys:
        return left_join_all(rows, lookups, key, n_tasks)
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    is_hot_or_null = is_hot | col(key).isNull()
    hot_lookups = (broadcast(lookup.where(is_hot)) for lookup in lookups)
    hot_df = left_join_all(rows.where(is_hot_or_null), hot_lookups, key)
    return left_join_all(
        rows.where(~is_hot_or_null), lookups, key, n_tasks
    ).unionByName(hot_df)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``summary``, broadcasting it if small and otherwise using :func:`skew_aware_join`."""
    small_df = if_small(summary, max_broadcast_rows)
    if small_df is None:
        return skew_aware_join(rows, [checkpoint(summary)], key)
    return rows.join(broadcast(small_df), key, "left")


def prefilter_by_keys(
    tables: Iterable[DataFrame], rows: DataFrame, key: str
) -> list[DataFrame]:
    """Semi-join each table to the keys in ``rows``, if the key set is small enough to broadcast.

    This lets a small batch filter large tables as they are scanned, instead of shuffling them.
    """
    keys = if_small(rows.select(key).distinct())
    if keys is None:
        return list(tables)
    return [table.join(broadcast(keys), key, "left_semi") for table in tables]


def join_lookups(rows: DataFrame, lookups: Iterable[DataFrame], key: str) -> DataFrame:
    """Run :func:`skew_aware_join`, first prefiltering the lookups if ``rows`` has few keys."""
    filtered_lookups = prefilter_by_keys(lookups, rows, key)
    return skew_aware_join(
        rows, filtered_lookups, key, n_tasks=tasks_to_join(rows, filtered_lookups)
    )


def _find_hot_keys(rows: DataFrame, key: str, hot_key_rows: int) -> list:
    fraction = min(1.0, HOT_KEY_SIGHTINGS / hot_key_rows)
    key_counts = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_rows"))
    )
    hot_key_counts = key_counts.where(col("_rows") >= fraction * hot_key_rows).orderBy(
        desc("_rows")
    )
    return [row[key] for row in hot_key_counts.limit(MAX_HOT_KEYS).collect()]
