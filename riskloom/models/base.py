"""Training data container and common interface for all model types."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from riskloom.operators.batches import BatchInput
from riskloom.operators.ranking import class_counts
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.store import Store

# Ascending bin edges per feature. Each edge is the inclusive lower bound of the next bin.
BinEdges = Sequence[np.ndarray]


class MissingClassError(ValueError):
    """Raised when a dataset that must contain both classes is missing one."""

    def __init__(self, rows: str):
        super().__init__(f"{rows} must hold both repaid and defaulted applications")


@dataclass(frozen=True)
class TrainingData:
    """Prepared training rows ``(sk_id_curr, target, inputs)``, and the names of the inputs.

    A learner that works in Arrow batches gets the same inputs more cheaply from the ``feed``.
    ``n_fits`` run side by side and share the cores, the one on these rows included. A learner that
    bins the inputs needn't look for their ``cuts`` if these are known already.
    """

    rows: DataFrame
    names: tuple[str, ...]
    n_default: int
    n_repaid: int
    feed: BatchInput
    n_fits: int = 1
    cuts: BinEdges | None = None

    @classmethod
    def count(
        cls,
        prepared_df: DataFrame,
        names: Sequence[str],
        batch_input: BatchInput | None = None,
    ) -> TrainingData:
        batch_input = batch_input or BatchInput.of_inputs(len(names))
        df = prepared_df.select(
            *dict.fromkeys([APPLICANT, TARGET, "inputs", *batch_input.columns])
        )
        return cls(df, tuple(names), *df.agg(*class_counts()).first(), batch_input)

    @property
    def n_rows(self) -> int:
        return self.n_default + self.n_repaid

    @property
    def has_both_classes(self) -> bool:
        return self.n_default > 0 and self.n_repaid > 0

    @property
    def default_weight(self) -> float:
        """The positive class weight that balances defaults against repaid loans."""
        return self.n_repaid / self.n_default

    @property
    def n_cores(self) -> int:
        """The number of cores available to this fit."""
        return max(
            1, self.rows.sparkSession.sparkContext.defaultParallelism // self.n_fits
        )

    def tasks_of(self, max_cells: int) -> int:
        """Return the number of tasks needed for at most ``max_cells`` feature values per task."""
        return max(1, math.ceil(self.n_rows * len(self.names) / max_cells))

    def balanced(self) -> DataFrame:
        """Return the rows with a ``weight`` column that gives both classes equal total weight."""
        class_size = when(col(TARGET) == 1, self.n_default).otherwise(self.n_repaid)
        weight = (self.n_rows / 2 / class_size).alias("weight")
        return self.rows.select(APPLICANT, TARGET, "inputs", weight)


class Model(Protocol):
    """A trained model that reads its features from the ``inputs`` array column."""

    names: Sequence[str]

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the uncalibrated probability of default as ``output_col``."""

    def attributions(self, rows: DataFrame) -> DataFrame:
        """Add per-feature ``attributions`` and the ``base_value`` they are relative to."""

    def gains(self) -> Sequence[float]:
        """Return the model's built-in feature importances, on an arbitrary scale."""

    def save(self, store: Store) -> None:
        """Save the model to its own directory."""


def class_weights(labelled_df: DataFrame) -> DataFrame:
    """Return the row count, share of rows, balanced weight and boosting weight of each class."""
    target, n_rows = col(TARGET), col("n_rows")

    def class_size(label: int) -> Column:
        return coalesce(F.sum(when(target == label, n_rows)), lit(0))

    class_stats_df = (
        labelled_df.groupBy(TARGET)
        .agg(F.count("*").alias("n_rows"))
        .agg(
            collect_list(struct(target, n_rows)).alias("classes"),
            F.sum(n_rows).alias("n_all"),
            try_divide(class_size(0), class_size(1)).alias("imbalance"),
        )
    )
    return class_stats_df.select("*", inline("classes")).select(
        target,
        n_rows,
        (n_rows / col("n_all")).alias("share"),
        (col("n_all") / (size("classes") * n_rows)).alias("balanced_weight"),
        when(target == 1, col("imbalance")).otherwise(1.0).alias("boosting_weight"),
    )
