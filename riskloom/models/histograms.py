"""Per-task gradient histograms for gradient boosting, aggregated by node and bin.

The gradient and Hessian of each row's loss are quantised to integers, so their sums are exact and
independent of how the rows are partitioned. They are packed into the real and imaginary parts of
one complex number, so that a single pass over the rows accumulates both.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_BINS = 48
# The largest quantised gradient, reached by a fully misclassified row of the higher-weighted class.
MAX_GRADIENT_UNITS = 2**20
ROOT = 1
NO_SPLIT = -1
# Up to this many splits, evaluating each split on all rows is faster than a per-row split lookup.
MAX_SEQUENTIAL_SPLITS = 128
# Bundling features is worthwhile while each joint histogram slot averages at least this many rows.
ROWS_PER_JOINT_SLOT = 6
# The cost of gathering and summing a row, relative to summing it in place.
ROW_GATHER_COST = 2


class NodeSplits(NamedTuple):
    """Each node's split feature and the last bin routed left. Node n has children 2n and 2n + 1."""

    inputs: np.ndarray
    last_left_bins: np.ndarray


class Frontier(NamedTuple):
    """The ``nodes`` that a tree may split next, and the candidate split features (``inputs``).

    The tree trains on rows whose sampling key, hashed with ``salt``, falls within ``row_share``.
    """

    forks: NodeSplits
    nodes: np.ndarray
    inputs: np.ndarray
    salt: int
    row_share: float


class Block(NamedTuple):
    """Binned training rows, with ``weights`` in gradient units. Feature n is ``bins[places[n]]``.

    Feature columns that are identical within the block, as most missing indicators are, are
    deduplicated. ``sizes`` holds the exclusive upper bound of each stored column's bin indices.
    """

    lots: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    bins: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[int, int, float, bytes]]) -> Block:
        sampling_keys, labels, weights, encoded_bins = zip(*rows, strict=True)
        bins = (
            np.frombuffer(b"".join(encoded_bins), np.uint8)
            .reshape(len(rows), -1)
            .T.copy()
        )
        index_by_column: dict[bytes, int] = {}
        column_indices = np.array(
            [
                index_by_column.setdefault(column.tobytes(), len(index_by_column))
                for column in bins
            ]
        )
        unique_columns = bins[np.unique(column_indices, return_index=True)[1]]
        unsigned_keys = np.array(sampling_keys, np.int64).view(np.uint64)
        bin_counts = unique_columns.max(axis=1).astype(int) + 1
        return cls(
            unsigned_keys,
            np.int8(labels),
            np.array(weights),
            unique_columns,
            column_indices,
            bin_counts,
        )

    def narrowed(self, feature_indices: np.ndarray) -> Block:
        """Return a block with the same rows and only the given features."""
        column_indices = np.full(len(self.places), len(feature_indices))
        selected_columns, column_indices[feature_indices] = np.unique(
            self.places[feature_indices], return_inverse=True
        )
        return self._replace(
            bins=self.bins[selected_columns],
            places=column_indices,
            sizes=self.sizes[selected_columns],
        )

    def gradients(self, margins: np.ndarray) -> np.ndarray:
        """Compute the gradient and Hessian of each row's weighted logistic loss."""
        probabilities = 1 / (1 + np.exp(-margins))
        gradients = np.empty(len(probabilities), complex)
        gradients.real = np.rint(self.weights * (probabilities - self.labels))
        gradients.imag = np.rint(self.weights * (probabilities * (1 - probabilities)))
        return gradients

    def nodes(self, splits: NodeSplits) -> np.ndarray:
        """Route each row through the splits and return its final node id."""
        n_rows = len(self.lots)
        node_dtype = np.min_scalar_type(len(splits.inputs) - 1).type
        nodes = np.full(n_rows, ROOT, node_dtype)
        split_nodes = np.flatnonzero(splits.inputs != NO_SPLIT)
        for node in split_nodes[:MAX_SEQUENTIAL_SPLITS].tolist():
            goes_right = (
                self.bins[self.places[splits.inputs[node]]]
                > splits.last_left_bins[node]
            )
            nodes += (nodes == node).view(np.uint8) * (
                goes_right.view(np.uint8) + node_dtype(node)
            )
        if len(split_nodes) <= MAX_SEQUENTIAL_SPLITS:
            return nodes
        row_indices = np.arange(n_rows)
        offset_by_node = np.where(
            splits.inputs == NO_SPLIT, -1, self.places[splits.inputs] * n_rows
        )
        while (is_internal := (offsets := offset_by_node.take(nodes)) >= 0).any():
            goes_right = self.bins.take(
                offsets + row_indices
            ) > splits.last_left_bins.take(nodes)
            nodes += is_internal * (nodes + goes_right)
        return nodes

    def sums(self, frontier: Frontier, gradients: np.ndarray) -> np.ndarray:
        """Sum the sampled rows' gradients and Hessians by ``frontier`` feature, node and bin."""
        groups = self._groups(frontier) * self._is_drawn(frontier)
        return self._histograms(frontier, groups, gradients)

    def wave_sums(
        self, frontiers: Sequence[Frontier], gradients: np.ndarray
    ) -> list[np.ndarray]:
        """Compute :meth:`sums` for several trees, sharing work among those with the same splits."""
        frontiers_by_structure = defaultdict(dict)
        for i, frontier in enumerate(frontiers):
            frontiers_by_structure[
                tuple(part.tobytes() for part in (*frontier.forks, frontier.nodes))
            ][i] = frontier
        histograms = {}
        for frontier_group in frontiers_by_structure.values():
            histograms.update(
                zip(
                    frontier_group,
                    self._shared_sums(list(frontier_group.values()), gradients),
                    strict=True,
                )
            )
        return [histograms[i] for i in range(len(frontiers))]

    def _shared_sums(
        self, frontiers: Sequence[Frontier], gradients: np.ndarray
    ) -> list[np.ndarray]:
        """Sum all rows once and subtract each tree's out-of-bag rows, when that is cheaper."""
        feature_indices = np.unique(
            np.concatenate([frontier.inputs for frontier in frontiers])
        )
        estimated_savings = sum(
            len(f.inputs) * (1 - ROW_GATHER_COST * (1 - f.row_share)) for f in frontiers
        )
        if estimated_savings <= len(feature_indices):
            return [self.sums(frontier, gradients) for frontier in frontiers]
        groups = self._groups(frontiers[0])
        full_histograms = self._histograms(
            frontiers[0]._replace(inputs=feature_indices), groups, gradients
        )

        def subtract_out_of_bag(frontier: Frontier) -> np.ndarray:
            histograms = full_histograms.take(
                feature_indices.searchsorted(frontier.inputs), axis=1
            )
            if len(out_of_bag_rows := np.flatnonzero(~self._is_drawn(frontier))):
                histograms -= self._histograms(
                    frontier, groups, gradients, out_of_bag_rows
                )
            return histograms

        return [subtract_out_of_bag(frontier) for frontier in frontiers]

    def _histograms(
        self,
        frontier: Frontier,
        groups: np.ndarray,
        gradients: np.ndarray,
        row_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build histograms over ``row_indices`` (all rows by default), excluding rows in group 0.

        Each feature bundle gets a joint histogram in one pass, which is marginalised per feature.
        """
        n_nodes = len(frontier.nodes)
        column_indices, inverse_indices = np.unique(
            self.places[frontier.inputs], return_inverse=True
        )
        bins = [self.bins[column_index] for column_index in column_indices.tolist()]
        if row_indices is not None:
            groups, gradients, *bins = (
                column.take(row_indices) for column in (groups, gradients, *bins)
            )
        bin_counts = self.sizes[column_indices].tolist()
        histograms = np.zeros((len(bins), n_nodes, MAX_BINS), complex)
        for bundle in _bundle_features(
            bin_counts, len(groups) // (ROWS_PER_JOINT_SLOT * n_nodes)
        ):
            joint_hist = np.zeros(
                (n_nodes + 1) * math.prod(bin_counts[i] for i in bundle), complex
            )
            slots = groups.astype(np.min_scalar_type(len(joint_hist)))
            for i in bundle:
                slots *= bin_counts[i]
                slots += bins[i]
            np.add.at(joint_hist, slots.astype(np.intp), gradients)
            joint_hist = joint_hist.reshape(n_nodes + 1, -1)[1:]
            for i in bundle[:-1]:
                joint_hist = joint_hist.reshape(n_nodes, bin_counts[i], -1)
                histograms[i, :, : bin_counts[i]], joint_hist = joint_hist.sum(
                    axis=2
                ), joint_hist.sum(axis=1)
            histograms[bundle[-1], :, : joint_hist.shape[1]] = joint_hist
        return np.array([histograms.real, histograms.imag]).take(
            inverse_indices, axis=1
        )

    def _groups(self, frontier: Frontier) -> np.ndarray:
        """Return the 1-based frontier position of each row's node, or 0 if outside the frontier."""
        group_by_node = np.zeros(len(frontier.forks.inputs), np.uint16)
        group_by_node[frontier.nodes] = np.arange(1, len(frontier.nodes) + 1)
        return group_by_node.take(self.nodes(frontier.forks))

    def _is_drawn(self, frontier: Frontier) -> np.ndarray:
        max_sampled_hash = np.uint64(min(int(frontier.row_share * 2**64), 2**64 - 1))
        return self.lots * np.uint64(frontier.salt | 1) <= max_sampled_hash


def _bundle_features(bin_counts: Sequence[int], max_joint_bins: int) -> list[list[int]]:
    """Group feature indices into bundles within ``max_joint_bins``; larger features stay alone."""
    bundles, joint_bins = [], math.inf
    for i in np.argsort(bin_counts).tolist():
        if joint_bins * bin_counts[i] > max_joint_bins:
            bundles.append([])
            joint_bins = 1
        bundles[-1].append(i)
        joint_bins *= bin_counts[i]
    return bundles
