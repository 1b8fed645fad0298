"""Scoring and SHAP attribution for tree ensembles stored as a table of leaves.

Each leaf holds a value and the split conditions on its path. A row's margin is the sum of the
values of the leaves whose conditions it satisfies. The model is small, so it is sent to every task
and evaluated on Arrow batches; a single SQL expression would be far too large to compile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, transform
from pyspark.sql.udf import UserDefinedFunction

from riskloom.functions.scalars import logistic
from riskloom.operators.batches import BatchInput, by_position, matrix_to_list_array
from riskloom.runtime import collect_bounded, create_small_df
from riskloom.session import ship_package
from riskloom.sources.store import Store

MAX_LEAVES = 1_000_000
# For paths with up to this many features, a row's per-feature outcomes fit in a one-byte bitmask.
MAX_TABULATED_FEATURES = 8
LEAVES_PER_BATCH = 128
LEAF_SCHEMA = (
    "leaf_id bigint, tree_no int, leaf_value double, "
    "tests array<struct<feature string, cut double, below boolean, if_null boolean, share double>>"
)


class SplitCondition(NamedTuple):
    """A condition on the path to a leaf, satisfied when ``value < cut`` equals ``below``.

    Missing values satisfy it if ``if_null`` is true. ``share`` is the fraction of the node's
    training weight that satisfied it.
    """

    feature: str
    cut: float
    below: bool
    if_null: bool
    share: float

    def passed_by(self, values: np.ndarray) -> np.ndarray:
        # Comparisons with NaN are false, so negate the opposite comparison to include NaN.
        compare = np.less if self.below != self.if_null else np.greater_equal
        mask = compare(values, self.cut)
        return ~mask if self.if_null else mask


class Leaf(NamedTuple):
    tree_no: int
    value: float
    tests: tuple[SplitCondition, ...]

    @property
    def reach(self) -> float:
        """The fraction of the training weight that reached this leaf."""
        return math.prod(split.share for split in self.tests)


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble over the features ``names``, with optional total split gain per feature."""

    names: Sequence[str]
    leaves: Sequence[Leaf]
    split_gains: Sequence[float] = ()

    @classmethod
    def from_table(cls, leaves_df: DataFrame) -> TreeEnsemble:
        """Build an ensemble from a DataFrame with schema :data:`LEAF_SCHEMA`.

        Feature names are taken from the split conditions and sorted. Conditions with a null field
        are skipped.
        """
        rows = sorted(
            collect_bounded(leaves_df, MAX_LEAVES, "leaves"),
            key=lambda row: row.leaf_id,
        )
        paths = [
            [SplitCondition(**split.asDict()) for split in row.tests if split]
            for row in rows
        ]
        feature_names = {split.feature for path in paths for split in path} - {None}
        leaves = [
            Leaf(
                row.tree_no,
                row.leaf_value,
                tuple(split for split in path if None not in split),
            )
            for row, path in zip(rows, paths, strict=True)
        ]
        return cls(sorted(feature_names), leaves)

    @property
    def base_value(self) -> float:
        """The expected margin when no feature values are known."""
        return math.fsum(leaf.value * leaf.reach for leaf in self.leaves)

    def score(
        self, df: DataFrame, output_col: str, batch_input: BatchInput | None = None
    ) -> DataFrame:
        """Add a score column, reading features from ``batch_input`` if given, else ``inputs``."""
        ship_package(df.sparkSession)
        arrays, batch_input = _LeafArrays(self), batch_input or BatchInput.of_inputs(
            len(self.names)
        )

        @arrow_udf("double")
        def tree_margin(*columns: pa.Array) -> pa.Array:
            return pa.array(arrays.margins(batch_input.values(*columns)))

        return df.withColumn(
            output_col, logistic(_call_udf_once(tree_margin, *batch_input.columns))
        )

    def attributions(self, df: DataFrame) -> DataFrame:
        """Add exact path-dependent Shapley values (Lundberg et al., 2020), in margin units.

        A coalition's value is the expected margin given only its features: splits on those
        features are evaluated, and all other splits are weighted by their training share.
        """
        ship_package(df.sparkSession)
        n_features = len(self.names)

        @arrow_udf("array<double>")
        def tree_shapley(inputs: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                self._shapley_values(by_position(inputs, n_features))
            )

        shap_values = _call_udf_once(tree_shapley, "inputs")
        return df.withColumns(
            {"attributions": shap_values, "base_value": lit(self.base_value)}
        )

    def gains(self) -> Sequence[float]:
        return self.split_gains or [0.0] * len(self.names)

    def save(self, store: Store) -> None:
        rows = (
            (
                leaf_id,
                leaf.tree_no,
                leaf.value,
                [split._asdict() for split in leaf.tests],
            )
            for leaf_id, leaf in enumerate(self.leaves, start=1)
        )
        store.table("leaves").replace(create_small_df(store.spark, rows, LEAF_SCHEMA))
        store.document("inputs").write(
            {"names": self.names, "split_gains": self.split_gains}
        )

    @classmethod
    def load(cls, store: Store) -> TreeEnsemble:
        leaves = cls.from_table(store.table("leaves").read()).leaves
        return cls(leaves=leaves, **store.document("inputs").read())

    def _outcomes(self, values: np.ndarray) -> Iterator[tuple[Leaf, list[np.ndarray]]]:
        """Yield each leaf with a row mask per split condition. Masks are cached within a tree."""
        columns = dict(zip(self.names, values, strict=True))
        tree_no, mask_cache = None, {}
        for leaf in self.leaves:
            if leaf.tree_no != tree_no:
                tree_no, mask_cache = leaf.tree_no, {}
            for split in leaf.tests:
                if split not in mask_cache:
                    mask_cache[split] = split.passed_by(columns[split.feature])
            yield leaf, [mask_cache[split] for split in leaf.tests]

    def _shapley_values(self, values: np.ndarray) -> np.ndarray:
        shap_values = np.zeros(values.shape)
        shap_by_feature = dict(zip(self.names, shap_values, strict=True))
        for leaf, split_masks in self._outcomes(values):
            shares, feature_masks = {}, {}
            for split, mask in zip(leaf.tests, split_masks, strict=True):
                shares[split.feature] = shares.get(split.feature, 1.0) * split.share
                feature_masks[split.feature] = (
                    feature_masks.get(split.feature, True) & mask
                )
            if shares:
                contributions = _leaf_shapley(
                    leaf.value, list(shares.values()), list(feature_masks.values())
                )
                for feature, contribution in zip(shares, contributions, strict=True):
                    shap_by_feature[feature] += contribution
        return shap_values


def score_ensembles(
    models: Sequence[TreeEnsemble], df: DataFrame, batch_input: BatchInput
) -> DataFrame:
    """Add a ``scores`` array column with one score per model. Models must share their features.

    Scoring the models separately would require one Python worker per model in every task.
    """
    ship_package(df.sparkSession)
    ensembles = [_LeafArrays(model) for model in models]

    @arrow_udf("array<double>")
    def tree_margins(*columns: pa.Array) -> pa.Array:
        values = batch_input.values(*columns)
        return matrix_to_list_array(
            np.array([arrays.margins(values) for arrays in ensembles])
        )

    margins_df = df.withColumn(
        "scores", _call_udf_once(tree_margins, *batch_input.columns)
    )
    return margins_df.withColumn("scores", transform("scores", logistic))


class _LeafArrays:
    """An ensemble's leaves as NumPy arrays, for fast serialization and vectorized scoring."""

    def __init__(self, model: TreeEnsemble):
        feature_index = {name: i for i, name in enumerate(model.names)}
        max_depth = max((len(leaf.tests) for leaf in model.leaves), default=0)
        # Pad shorter paths with split 0, which is always true.
        split_ids: dict[SplitCondition | None, int] = {None: 0}
        self._paths = np.zeros((len(model.leaves), max_depth), np.int32)
        for path, leaf in zip(self._paths, model.leaves, strict=True):
            path[: len(leaf.tests)] = [
                split_ids.setdefault(s, len(split_ids)) for s in leaf.tests
            ]
        splits = [
            (feature_index[s.feature], s.cut, s.below, s.if_null)
            for s in split_ids
            if s
        ]
        self._tests = list(
            map(np.array, zip((0, -math.inf, False, True), *splits, strict=True))
        )
        self._values = np.array([leaf.value for leaf in model.leaves])

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Compute row margins, summing leaves sequentially so results don't depend on batching."""
        margins = np.zeros(values.shape[1])
        is_missing = np.isnan(values)
        for start in range(0, len(self._paths), LEAVES_PER_BATCH):
            leaf_slice = slice(start, start + LEAVES_PER_BATCH)
            split_ids, paths = np.unique(self._paths[leaf_slice], return_inverse=True)
            feature_indices, thresholds, below, if_null = (
                field[split_ids] for field in self._tests
            )
            masks = np.empty((len(split_ids), len(margins)), bool)
            for i, feature_idx in enumerate(feature_indices):
                # NaN never compares below the threshold, but may need to follow that branch.
                np.less(values[feature_idx], thresholds[i], out=masks[i])
                if if_null[i] == below[i]:
                    masks[i] |= is_missing[feature_idx]
                if not below[i]:
                    np.invert(masks[i], out=masks[i])
            for value, in_leaf in zip(
                self._values[leaf_slice], masks[paths].all(axis=1), strict=True
            ):
                margins += value * in_leaf
        return margins


def _call_udf_once(udf: UserDefinedFunction, *columns: str) -> Column:
    """Call a UDF as nondeterministic so Spark doesn't re-evaluate it in downstream filters."""
    return udf.asNondeterministic()(*columns)


def _leaf_shapley(
    leaf_value: float, shares: list[float], masks: list[np.ndarray]
) -> np.ndarray:
    """Return one leaf's Shapley contributions, with shape (path features, data rows).

    Contributions depend only on which features' conditions a row satisfies, so each such pattern
    only needs to be computed once.
    """
    n_features = len(shares)
    if n_features > MAX_TABULATED_FEATURES or 2**n_features > len(masks[0]):
        return leaf_value * _product_game_shapley(np.array(shares), np.array(masks))
    patterns = sum(mask * np.uint8(1 << bit) for bit, mask in enumerate(masks))
    return (leaf_value * _shapley_lookup_table(tuple(shares))).take(patterns, axis=1)


@lru_cache(maxsize=4096)
def _shapley_lookup_table(shares: tuple[float, ...]) -> np.ndarray:
    all_patterns = np.arange(2 ** len(shares)) >> np.arange(len(shares))[:, None] & 1
    return _product_game_shapley(np.array(shares), all_patterns)


def _product_game_shapley(shares: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a product of ``masks`` (known features) and ``shares`` (unknown).

    A feature's value is the change in its own factor times the mean product of the other factors
    as they move from unknown to known (Owen, 1972). That product is a polynomial, so Gauss-Legendre
    quadrature integrates it exactly.
    """
    delta = masks - shares[:, None]
    integral = np.zeros(delta.shape)
    for point, weight in _quadrature((len(shares) + 1) // 2):
        factors = shares[:, None] + point * delta
        integral += weight * factors.prod(axis=0) / np.where(factors == 0, 1.0, factors)
    return delta * integral


@cache
def _quadrature(n_points: int) -> list[tuple[float, float]]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return list(zip((points + 1) / 2, weights / 2, strict=True))
