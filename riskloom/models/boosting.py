"""Class-weighted, second-order gradient-boosted trees, implemented as Spark aggregations.

Binned rows are cached in blocks on the executors, with their margins in a small separate RDD. In
each step the blocks emit partial sums, Spark reduces them by model and tree and finds the best
splits, and only those are collected to the driver. The same code path handles any dataset size.

One job per tree level would mean thousands of jobs per fit, so each job processes a batch of trees
(a "wave") for every candidate model. Each wave has three steps:

1. Screen features: compute each feature's best split gain over all rows.
2. Grow trees: run one job per level. Each tree searches the top-ranked of its sampled features.
3. Fit tree weights: shrink each tree's step size to account for earlier trees in the wave.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import add, itemgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer

from riskloom.models.base import TrainingData
from riskloom.models.binning import build_binned_blocks, find_bin_edges
from riskloom.models.histograms import (
    MAX_GRADIENT_UNITS,
    NO_SPLIT,
    ROOT,
    Block,
    NodeSplits,
    Frontier,
)
from riskloom.models.trees import SplitCondition, Leaf, TreeEnsemble
from riskloom.runtime import get_shared_dir

WAVES_PER_CHECKPOINT = 5
MAX_DEPTH = 14
MIN_GAIN = 1e-6
# Tree outputs are quantized to integers up to this magnitude to keep their inner products exact.
OVERLAP_STEPS = 256
# Inner products over this many rows are integers that a double can still represent exactly.
OVERLAP_ROWS = 4096
# Task startup costs about as much as merging this many (feature, node) histograms.
HISTOGRAMS_PER_TASK = 20_000


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters.

    Each tree samples ``row_share`` of the rows and ``input_share`` of the features, then searches
    the top ``shortlist`` sampled features. Up to ``wave_size`` trees are grown at once, or fewer if
    their learning rates would sum to more than 1. A wave size of 1 with all features shortlisted
    gives the standard algorithm (Chen and Guestrin, 2016), but needs far more jobs and shuffle I/O.
    """

    n_trees: int = 300
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.9
    input_share: float = 0.7
    leaf_penalty: float = 1.0
    min_leaf_curvature: float = 1.0
    wave_size: int = 20
    shortlist: int = 16

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0 or max(self.row_share, self.input_share) > 1:
            raise ValueError(f"Settings must be positive, and shares at most 1: {self}")
        if self.max_depth > MAX_DEPTH:
            raise ValueError(f"max_depth must be at most {MAX_DEPTH}")

    def next_wave(self, n_fitted: int) -> int:
        """Return the size of the next wave, given that ``n_fitted`` trees already exist."""
        return min(
            self.wave_size, max(1, int(1 / self.learning_rate)), self.n_trees - n_fitted
        )


def fit_boosted(
    examples: TrainingData, candidates: Sequence[BoostSettings], seed: int
) -> list[TreeEnsemble]:
    """Fit one ensemble per candidate in shared jobs, weighting defaults by n_repaid / n_default."""
    get_shared_dir(examples.rows.sparkSession)
    bin_edges = examples.cuts or find_bin_edges(examples)
    gradient_unit = max(examples.default_weight, 1.0) / MAX_GRADIENT_UNITS
    losses = [_Loss(settings, gradient_unit) for settings in candidates]
    rngs = [np.random.default_rng(seed) for _ in candidates]
    ensembles: list[list[_Tree]] = [[] for _ in candidates]
    with _TrainingCache(
        build_binned_blocks(examples, bin_edges, gradient_unit, seed), len(candidates)
    ) as cache:
        while active_models := [
            m for m, trees in enumerate(ensembles) if len(trees) < candidates[m].n_trees
        ]:
            gains = _screen_features(
                cache.whole(), losses, active_models, len(bin_edges)
            )
            waves = {
                model: [
                    _Tree(candidates[model], gains[model], rngs[model])
                    for _ in range(candidates[model].next_wave(len(ensembles[model])))
                ]
                for model in active_models
            }
            selected_features = [
                tree.frontier.inputs for wave in waves.values() for tree in wave
            ]
            projected_rdd = cache.narrowed(np.unique(np.concatenate(selected_features)))
            _grow_trees(projected_rdd, losses, waves)
            _fit_tree_weights(projected_rdd, waves)
            cache.add(waves)
            for model, wave in waves.items():
                ensembles[model] += wave
    return [_as_ensemble(trees, bin_edges, examples.names) for trees in ensembles]


class _BestSplits(NamedTuple):
    """The best split for each frontier node, with its left-child and total gradient sums."""

    input_places: np.ndarray
    last_left_bins: np.ndarray
    gains: np.ndarray
    lefts: np.ndarray
    totals: np.ndarray


class _Loss(NamedTuple):
    """Computes split gains from merged :meth:`Block.sums` histograms, in multiples of ``unit``."""

    settings: BoostSettings
    unit: float

    def input_gains(self, histograms: np.ndarray) -> np.ndarray:
        return self._gains(histograms.cumsum(axis=3) * self.unit).max(axis=(1, 2))

    def best_cuts(self, histograms: np.ndarray) -> _BestSplits:
        left_sums = histograms.cumsum(axis=3) * self.unit
        gains = self._gains(left_sums)
        nodes = np.arange(histograms.shape[2])
        feature_indices = gains.max(axis=2).argmax(axis=0)
        bins = gains[feature_indices, nodes].argmax(axis=1)
        best_idx = (feature_indices, nodes, bins)
        return _BestSplits(
            feature_indices,
            bins,
            gains[best_idx],
            left_sums[:, *best_idx],
            left_sums[:, 0, :, -1],
        )

    def _gains(self, left_sums: np.ndarray) -> np.ndarray:
        def score_node(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return gradient * gradient / (hessian + self.settings.leaf_penalty)

        totals = left_sums[..., -1:]
        right_sums = totals - left_sums
        is_valid = (
            np.minimum(left_sums[1], right_sums[1]) >= self.settings.min_leaf_curvature
        )
        return (
            score_node(*left_sums) + score_node(*right_sums) - score_node(*totals)
        ) * is_valid


class _Tree:
    """A tree under construction, with the split, gain and gradient sums of each node."""

    def __init__(
        self, settings: BoostSettings, gains: np.ndarray, rng: np.random.Generator
    ):
        n_nodes = 2 ** (settings.max_depth + 1)
        self.settings, self.step = settings, 1.0
        self.forks = _empty_splits(n_nodes)
        self.gains = np.zeros(n_nodes)
        self.totals = np.zeros((2, n_nodes))
        n_sampled = max(1, int(settings.input_share * len(gains)))
        sampled = np.flatnonzero(rng.permutation(len(gains)) < n_sampled)
        # Equal gains indicate duplicate features (e.g. most missing-value flags); only one is needed.
        is_duplicate = np.ones(len(sampled), bool)
        is_duplicate[np.unique(gains[sampled], return_index=True)[1]] = False
        features = np.sort(
            sampled[np.lexsort((-gains[sampled], is_duplicate))[: settings.shortlist]]
        )
        salt = int(rng.integers(2**63))
        self.frontier = Frontier(
            self.forks, np.array([ROOT]), features, salt, settings.row_share
        )

    @property
    def values(self) -> np.ndarray:
        """Each leaf's contribution to the margin."""
        newton_steps = -self.totals[0] / (self.totals[1] + self.settings.leaf_penalty)
        return self.step * newton_steps * (self.forks.inputs == NO_SPLIT)

    def fork(self, cuts: _BestSplits) -> None:
        """Apply splits with gain above ``MIN_GAIN`` and advance the frontier to their children."""
        self.totals[:, self.frontier.nodes] = cuts.totals
        has_gain = cuts.gains > MIN_GAIN
        nodes = self.frontier.nodes[has_gain]
        self.forks.inputs[nodes] = self.frontier.inputs[cuts.input_places[has_gain]]
        self.forks.last_left_bins[nodes] = cuts.last_left_bins[has_gain]
        self.gains[nodes] = cuts.gains[has_gain]
        self.totals[:, 2 * nodes] = cuts.lefts[:, has_gain]
        self.totals[:, 2 * nodes + 1] = (cuts.totals - cuts.lefts)[:, has_gain]
        children = np.concatenate([2 * nodes, 2 * nodes + 1])
        meets_min_hessian = (
            self.totals[1, children] >= 2 * self.settings.min_leaf_curvature
        )
        can_split = meets_min_hessian & (children < 2**self.settings.max_depth)
        self.frontier = self.frontier._replace(nodes=children[can_split])


Waves = Mapping[int, Sequence[_Tree]]


class _TrainingCache:
    """Caches the training blocks and, in a separate RDD, each model's margins.

    Margins start at 0, the optimal constant for balanced classes. Lost partitions are recomputed
    from the lineage, which is truncated by periodically checkpointing the margins.
    """

    def __init__(self, blocks: RDD[Block], n_models: int):
        self._blocks = _cache_unbatched(blocks)
        initial_margins = self._blocks.map(
            lambda block: np.zeros((n_models, len(block.lots)))
        )
        self._margins = _cache_unbatched(initial_margins)
        self._narrow: RDD | None = None
        self._outdated: list[RDD] = []
        self._n_waves = 0

    def __enter__(self) -> _TrainingCache:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for rdd in filter(
            None, (self._blocks, self._margins, self._narrow, *self._outdated)
        ):
            rdd.unpersist()

    def whole(self) -> RDD[tuple[Block, np.ndarray]]:
        """Return each block paired with its margins for all models."""
        return self._blocks.zip(self._margins)

    def narrowed(self, inputs: np.ndarray) -> RDD[tuple[Block, np.ndarray]]:
        """Project :meth:`whole` onto the given features and cache it for the rest of the wave."""
        while self._outdated:
            self._outdated.pop().unpersist()
        self._narrow = self.whole().map(
            lambda pair: (pair[0].narrowed(inputs), pair[1])
        )
        return self._narrow.persist(StorageLevel.MEMORY_AND_DISK)

    def add(self, waves: Waves) -> None:
        """Lazily add the fitted trees to the margins; the next job computes and caches them."""
        trees = [
            (model, tree.forks, tree.values) for model in waves for tree in waves[model]
        ]

        def update_margins(pair: tuple[Block, np.ndarray]) -> np.ndarray:
            block, margins = pair[0], pair[1].copy()
            for model, splits, leaf_values in trees:
                margins[model] += leaf_values.take(block.nodes(splits))
            return margins

        self._outdated = [self._margins, self._narrow]
        self._margins = _cache_unbatched(self._narrow.map(update_margins))
        self._n_waves += 1
        if self._n_waves % WAVES_PER_CHECKPOINT == 0:
            self._margins.checkpoint()


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache with a batch size of 1. Without a fixed batch size, ``zip`` reserializes both RDDs."""
    unbatched_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched_rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _aggregate(
    rows: RDD[tuple[Block, np.ndarray]],
    requests: Mapping[tuple[int, int], Any],
    partial_sums: Callable[[Block, Sequence, np.ndarray], Sequence[np.ndarray]],
    finalize: Callable[[int, np.ndarray], Any],
    n_reducers: int = 1,
) -> dict[tuple[int, int], Any]:
    """Reduce the blocks' partial sums by (model, index) key and apply ``finalize``, in one job."""
    keys_by_model = {
        model: list(keys) for model, keys in groupby(sorted(requests), itemgetter(0))
    }

    def emit_partial_sums(
        pair: tuple[Block, np.ndarray],
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        block, margins = pair
        for model, keys in keys_by_model.items():
            model_requests = [requests[key] for key in keys]
            gradients = block.gradients(margins[model])
            yield from zip(
                keys, partial_sums(block, model_requests, gradients), strict=True
            )

    sums_rdd = rows.flatMap(emit_partial_sums).reduceByKey(add, n_reducers)
    return sums_rdd.map(lambda kv: (kv[0], finalize(kv[0][0], kv[1]))).collectAsMap()


def _aggregate_histograms(
    rows: RDD,
    frontiers: Mapping[tuple[int, int], Frontier],
    finalize: Callable[[int, np.ndarray], Any],
) -> dict[tuple[int, int], Any]:
    """Run :func:`_aggregate` on histograms, using as few reduce tasks as their size allows."""
    histograms_per_block = sum(
        len(frontier.nodes) * len(frontier.inputs) for frontier in frontiers.values()
    )
    n_partitions = rows.getNumPartitions()
    n_reducers = min(
        len(frontiers),
        n_partitions,
        math.ceil(n_partitions * histograms_per_block / HISTOGRAMS_PER_TASK),
    )
    return _aggregate(rows, frontiers, Block.wave_sums, finalize, n_reducers)


def _empty_splits(n_nodes: int) -> NodeSplits:
    return NodeSplits(np.full(n_nodes, NO_SPLIT, np.int32), np.zeros(n_nodes, np.uint8))


def _screen_features(
    rows: RDD, losses: Sequence[_Loss], models: Sequence[int], n_features: int
) -> dict[int, np.ndarray]:
    root_frontier = Frontier(
        _empty_splits(ROOT + 1), np.array([ROOT]), np.arange(n_features), 0, 1.0
    )
    requests = {(model, 0): root_frontier for model in models}
    gains = _aggregate_histograms(
        rows, requests, lambda m, hist: losses[m].input_gains(hist)
    )
    return {model: gains[model, 0] for model in models}


def _grow_trees(rows: RDD, losses: Sequence[_Loss], waves: Waves) -> None:
    trees = {
        (model, i): tree for model, wave in waves.items() for i, tree in enumerate(wave)
    }
    while frontiers := {
        key: t.frontier for key, t in trees.items() if len(t.frontier.nodes)
    }:
        best_splits = _aggregate_histograms(
            rows, frontiers, lambda m, hist: losses[m].best_cuts(hist)
        )
        for key, splits in best_splits.items():
            trees[key].fork(splits)


def _fit_tree_weights(rows: RDD, waves: Waves) -> None:
    """Set each tree's step size in turn with a second-order line search.

    The search uses the Hessian-weighted Gram matrix of the tree outputs in each wave.
    """

    def compute_gram_matrix(
        block: Block, wave: Sequence[tuple], gradients: np.ndarray
    ) -> np.ndarray:
        outputs = np.array(
            [leaf_values.take(block.nodes(splits)) for splits, leaf_values in wave]
        )
        gram = np.zeros((len(wave), len(wave)), np.int64)
        for start in range(0, len(gradients), OVERLAP_ROWS):
            chunk = outputs[:, start : start + OVERLAP_ROWS].astype(float)
            gram += (
                chunk * gradients.imag[start : start + OVERLAP_ROWS] @ chunk.T
            ).astype(np.int64)
        return gram.astype(object)

    def compute_partial_sums(
        block: Block, model_requests: Sequence, gradients: np.ndarray
    ) -> list[np.ndarray]:
        return [compute_gram_matrix(block, wave, gradients) for wave in model_requests]

    def get_scale(tree: _Tree) -> float:
        return np.abs(tree.values).max() / OVERLAP_STEPS or 1.0

    requests = {
        (model, 0): [
            (t.forks, np.rint(t.values / get_scale(t)).astype(np.int16)) for t in wave
        ]
        for model, wave in waves.items()
    }
    for (model, _), quantized_gram in _aggregate(
        rows, requests, compute_partial_sums, lambda _, sums: sums
    ).items():
        scales = [get_scale(tree) for tree in waves[model]]
        gram, steps = quantized_gram.astype(float) * np.outer(scales, scales), np.zeros(
            len(scales)
        )
        for i, tree in enumerate(waves[model]):
            correction = steps @ gram[i] / gram[i, i] if gram[i, i] else 0.0
            tree.step = steps[i] = tree.settings.learning_rate * (1 - correction)


def _as_ensemble(
    trees: Sequence[_Tree], cuts: Sequence[np.ndarray], names: Sequence[str]
) -> TreeEnsemble:
    leaves, gains = [], [0.0] * len(names)
    for tree_id, tree in enumerate(trees, start=1):
        paths: dict[int, tuple[SplitCondition, ...]] = {ROOT: ()}
        for node in np.flatnonzero(tree.forks.inputs != NO_SPLIT).tolist():
            feature_idx, path = tree.forks.inputs[node], paths.pop(node)
            gains[feature_idx] += float(tree.gains[node])
            threshold = float(cuts[feature_idx][tree.forks.last_left_bins[node]])
            left_share = float(tree.totals[1, 2 * node] / tree.totals[1, node])
            paths[2 * node] = (
                *path,
                SplitCondition(names[feature_idx], threshold, True, False, left_share),
            )
            paths[2 * node + 1] = (
                *path,
                SplitCondition(
                    names[feature_idx], threshold, False, True, 1 - left_share
                ),
            )
        leaf_values = tree.values.tolist()
        leaves += [
            Leaf(tree_id, leaf_values[node], path) for node, path in paths.items()
        ]
    return TreeEnsemble(names, leaves, gains)
