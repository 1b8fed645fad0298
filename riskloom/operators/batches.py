"""Arrow batch utilities for vectorized, column-wise processing of wide rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.session import ship_package

# Rows per tile when transposing a wide matrix, sized to fit in the CPU cache.
TILE_ROWS = 200
MAX_UNMERGED_BATCHES = 4

# Extracts one array of doubles per series from a batch. The number of series is fixed.
Series = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


class BatchInput(NamedTuple):
    """UDF input ``columns`` and a ``values`` function that maps each batch to a feature matrix."""

    columns: tuple[str, ...]
    values: Callable[..., np.ndarray]

    @classmethod
    def of_inputs(cls, width: int) -> BatchInput:
        """Create a batch input that reads an existing ``inputs`` column."""
        return cls(("inputs",), partial(by_position, width=width))

    def add_inputs(self, rows: DataFrame) -> DataFrame:
        """Add each row's feature values as the ``inputs`` array column."""
        ship_package(rows.sparkSession)

        @arrow_udf("array<double>")
        def model_inputs(*columns: pa.Array) -> pa.Array:
            return matrix_to_list_array(self.values(*columns))

        return rows.withColumn("inputs", model_inputs(*self.columns))


def by_position(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert a batch of double arrays to a ``(width, n_rows)`` matrix; nulls become NaN."""
    matrix = np.empty((width, len(arrays)))
    for start in range(0, len(arrays), TILE_ROWS):
        tile = arrays.slice(start, TILE_ROWS)
        values = tile.flatten().to_numpy(zero_copy_only=False)
        matrix[:, start : start + TILE_ROWS] = values.reshape(len(tile), width).T
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix column to an array of doubles. Inverse of :func:`by_position`."""
    width, n_rows = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, matrix.T.ravel())


def count_in_buckets(rows: DataFrame, series: Series, ignored_bits: int) -> DataFrame:
    """Compute the count ``n``, min ``low`` and max ``high`` per series index ``at`` and bucket.

    Values share a bucket if they differ only in their lowest ``ignored_bits`` bits. The result is
    therefore independent of partitioning, and its size doesn't scale with the row count.
    """
    ship_package(rows.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(list)
        for batch in batches:
            for idx, values in enumerate(series(batch)):
                if len(values):
                    histograms[idx].append(_build_buckets(values, ignored_bits))
                    if len(histograms[idx]) > MAX_UNMERGED_BATCHES:
                        histograms[idx] = [merge_buckets(histograms[idx], ignored_bits)]
        for idx, series_histograms in histograms.items():
            lows, highs, counts = merge_buckets(series_histograms, ignored_bits)
            keys = {
                "at": np.full(len(counts), idx),
                "bucket": lows.view(np.int64) >> ignored_bits,
            }
            yield pa.record_batch(keys | {"low": lows, "high": highs, "n": counts})

    return (
        rows.mapInArrow(
            aggregate_partition,
            "at bigint, bucket bigint, low double, high double, n bigint",
        )
        .groupBy("at", "bucket")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("n").alias("n"),
        )
    )


def _build_buckets(values: np.ndarray, ignored_bits: int) -> tuple[np.ndarray, ...]:
    # Adding zero normalizes -0.0 to 0.0.
    sorted_values = np.sort(values + 0.0)
    starts = _bucket_starts(sorted_values, ignored_bits)
    ends = np.append(starts[1:], len(sorted_values))
    return sorted_values[starts], sorted_values[ends - 1], ends - starts


def merge_buckets(
    histograms: list[tuple[np.ndarray, ...]], ignored_bits: int
) -> tuple[np.ndarray, ...]:
    """Merge partial (lows, highs, counts) histograms into one with sorted, unique buckets."""
    lows, highs, counts = map(np.concatenate, zip(*histograms, strict=True))
    order = lows.argsort(kind="stable")
    lows = lows[order]
    highs = highs[order]
    counts = counts[order]
    starts = _bucket_starts(lows, ignored_bits)
    return (
        lows[starts],
        np.maximum.reduceat(highs, starts),
        np.add.reduceat(counts, starts),
    )


def _bucket_starts(sorted_values: np.ndarray, ignored_bits: int) -> np.ndarray:
    buckets = sorted_values.view(np.int64) >> ignored_bits
    return np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
