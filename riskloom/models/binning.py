"""Bin features and group the binned training rows into blocks on the executors."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql.functions import arrow_udf, col, expr, when

from riskloom.functions.scalars import flag
from riskloom.models.base import BinEdges, TrainingData
from riskloom.models.histograms import MAX_BINS, Block
from riskloom.operators.batches import by_position, count_in_buckets, merge_buckets
from riskloom.operators.preparation import VALUE, Packed, Preparation
from riskloom.operators.sampling import lot
from riskloom.session import ship_package
from riskloom.sources.schemas import TARGET

# Maximum number of binned feature values per block, at one byte each.
BLOCK_CELLS = 2**26
# Blocks shrink to this many rows to use otherwise idle cores. Every block shuffles full
# histograms, so for deep trees a smaller block's histograms would be larger than its data.
SMALL_BLOCK_ROWS = 30_000
MIN_BLOCKS = 2
# Approximate maximum blocks per task. A task processes them sequentially and combines their sums
# before the shuffle.
BLOCKS_PER_TASK = 3
# Values that differ only in this many low-order bits (by under 0.1%) share a sketch bucket.
SKETCH_IGNORED_BITS = 42


def find_bin_edges(data: TrainingData) -> list[np.ndarray]:
    """Compute each feature's bin edges from a quantile sketch of all rows.

    The sketch counts values by their leading bits and is merged by summing counts, so it is
    independent of partitioning and does not grow with the row count.
    """
    batch_input = data.feed

    def extract_features(batch: pa.RecordBatch) -> np.ndarray:
        return batch_input.values(*batch.columns)

    def compute_edges(buckets: pa.Table) -> pa.Table:
        sorted_buckets = buckets.sort_by("low")
        edges = _choose_bin_edges(
            *(sorted_buckets[name].to_numpy() for name in ("low", "high", "n"))
        )
        return pa.table(
            {
                "at": sorted_buckets["at"][:1],
                "cuts": pa.array([edges], pa.list_(pa.float64())),
            }
        )

    sketch_df = count_in_buckets(
        data.rows.select(*batch_input.columns), extract_features, SKETCH_IGNORED_BITS
    )
    edges_df = sketch_df.groupBy("at").applyInArrow(
        compute_edges, "at bigint, cuts array<double>"
    )
    return [np.array(row.cuts) for row in sorted(edges_df.collect())]


def find_fold_bin_edges(
    packed: Packed, preparations: Mapping[int, Preparation]
) -> dict[int, BinEdges]:
    """Compute the bin edges for every cross-validation fold in a single pass.

    For each ``fold``, this equals :func:`find_bin_edges` on the other folds' unscaled features.
    Each fold's raw numeric values are sketched once. Missing values are imputed with the median
    when a column's sketches are merged.
    """
    n_columns = len(packed.numeric)
    n_folds = len(preparations)
    imputations = defaultdict(list)
    for fold, preparation in preparations.items():
        for feature_idx, spec in preparation.numbered(VALUE):
            # Adding zero normalizes -0.0 to 0.0, matching the sketch.
            imputations[packed.numeric.index(spec.feature)].append(
                (fold, feature_idx, spec.median + 0.0)
            )

    def split_by_column_and_fold(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        folds = batch["fold"].to_numpy(zero_copy_only=False)
        fold_indices = [np.flatnonzero(folds == fold) for fold in range(n_folds)]
        for column in by_position(batch["numbers"], n_columns):
            yield from map(column.take, fold_indices)

    def compute_edges(buckets: pa.Table) -> pa.Table:
        sketch_ids, counts, *bounds = (
            buckets[name].to_numpy() for name in ("at", "n", "low", "high")
        )
        edges = []
        for fold, _, median in imputations[sketch_ids[0] // n_folds]:
            train_mask = sketch_ids % n_folds != fold
            lows, highs = (
                np.where(np.isnan(bound), median, bound)[train_mask] for bound in bounds
            )
            merged = merge_buckets(
                [(lows, highs, counts[train_mask])], SKETCH_IGNORED_BITS
            )
            edges.append(_choose_bin_edges(*merged).tolist())
        edges_array = pa.array([edges], pa.list_(pa.list_(pa.float64())))
        return pa.table({"column": buckets["column"][:1], "cuts": edges_array})

    numeric_df = packed.rows.select("numbers", "fold")
    edges_df = (
        count_in_buckets(numeric_df, split_by_column_and_fold, SKETCH_IGNORED_BITS)
        .withColumn("column", expr(f"at div {n_folds}"))
        .groupBy("column")
        .applyInArrow(compute_edges, "column bigint, cuts array<array<double>>")
    )
    edges_by_fold = {
        fold: _indicator_bin_edges(preparation)
        for fold, preparation in preparations.items()
    }
    for row in edges_df.collect():
        for (fold, feature_idx, _), edges in zip(
            imputations[row.column], row.cuts, strict=True
        ):
            edges_by_fold[fold][feature_idx] = np.array(edges)
    return edges_by_fold


def build_binned_blocks(
    data: TrainingData, cuts: BinEdges, gradient_unit: float, seed: int
) -> RDD[Block]:
    """Build blocks of binned rows, with weights expressed in multiples of ``gradient_unit``.

    Binning first makes the shuffle eight times smaller. Rows are partitioned and sorted by their
    sampling key (``lot``), so a lost block is recomputed deterministically.
    """
    ship_package(data.rows.sparkSession)
    n_features = len(data.names)
    batch_input = data.feed
    rows_per_block = max(1, BLOCK_CELLS // n_features)
    n_partitions = _choose_num_partitions(data.n_rows, rows_per_block, data.n_cores)

    @arrow_udf("binary")
    def encode_bins(*columns: pa.Array) -> pa.Array:
        pairs = zip(cuts, batch_input.values(*columns), strict=True)
        bins = np.array([_assign_bins(values, edges) for edges, values in pairs])
        return pa.array(map(bytes, bins.T.copy()), pa.binary())

    def to_blocks(rows: Iterator[tuple]) -> Iterator[Block]:
        while chunk := list(islice(rows, rows_per_block)):
            yield Block.of(chunk)

    defaulted = col(TARGET) == 1
    binned_df = data.rows.select(
        lot(seed, "boosting").alias("lot"),
        flag(defaulted).alias("label"),
        (when(defaulted, data.default_weight).otherwise(1.0) / gradient_unit).alias(
            "weight"
        ),
        encode_bins(*batch_input.columns).alias("bins"),
    )
    partitioned_df = binned_df.repartition(n_partitions, "lot").sortWithinPartitions(
        binned_df.columns
    )
    return partitioned_df.rdd.mapPartitions(to_blocks)


def _choose_num_partitions(n_rows: int, rows_per_block: int, n_cores: int) -> int:
    """Choose one partition per block, or a multiple of ``n_cores`` if blocks outnumber cores."""
    n_small_blocks = min(n_cores, math.ceil(n_rows / SMALL_BLOCK_ROWS))
    n_full_blocks = math.ceil(n_rows / rows_per_block)
    n_balanced_tasks = n_cores * math.ceil(n_full_blocks / BLOCKS_PER_TASK / n_cores)
    return max(MIN_BLOCKS, n_small_blocks, min(n_full_blocks, n_balanced_tasks))


def _assign_bins(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return each value's bin index. With so few edges, a linear scan beats a binary search."""
    bins = (values >= cuts[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
    bins[np.isnan(values)] = len(cuts)
    return bins


def _indicator_bin_edges(preparation: Preparation) -> list[np.ndarray]:
    """Return bin edges that treat every model input as a 0/1 indicator.

    An indicator that is its source feature's only input is constant, so it gets no edges.
    """
    n_inputs = Counter(spec.feature for spec in preparation.inputs)
    return [
        np.array([1.0] if n_inputs[spec.feature] > 1 else [])
        for spec in preparation.inputs
    ]


def _choose_bin_edges(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Choose approximately equal-frequency bin edges from sketch buckets in ascending order.

    A very frequent value's count is capped at one bin's size, leaving more bins for other values.
    The minimum and maximum get their own bins, so even a rare indicator has a split candidate.
    """
    edges, n_quantiles = lows[1:], MAX_BINS - 2
    if len(lows) > n_quantiles:
        cum_counts = np.minimum(counts, counts.sum() / n_quantiles).cumsum()
        edges = edges.take(
            cum_counts.searchsorted(
                cum_counts[-1] * np.arange(1, n_quantiles) / n_quantiles
            ),
            mode="clip",
        )
    edges = np.unique([*lows[1:2], *edges, highs[-1]])
    return edges[edges > lows[0]]
