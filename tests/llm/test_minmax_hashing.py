"""Tests for min-max hash similarity estimates, shingle intersections and connected components."""

import random
from itertools import pairwise

import numpy as np
from riskloom.llm.components import add_connected_components
from riskloom.llm.jobs import document_duplicates
from riskloom.llm.minmax_hashing import (
    min_max_signatures,
    pairwise_intersection_sizes,
)
from tests.llm.brute_force import components


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    values = np.random.default_rng(0).integers(0, 2**64, (4000, 6), np.uint64)
    a, b = (
        min_max_signatures(list(sets), 16, seed=1)
        for sets in (values[:, :5], values[:, 2:])
    )
    estimates = (a == b).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.9 * 0.5 * 0.5 / 32


def test_intersection_sizes_include_rare_and_common_shingles():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, n)).astype(np.uint64) for n in range(150)]
    expected = np.array(
        [[len(set(a) & set(b)) * (a is not b) for a in sets] for b in sets]
    )
    assert np.array_equal(pairwise_intersection_sizes(sets), expected)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 130), 30)
    edges = [*pairwise(path), *pairwise(range(10)), *((99, n) for n in range(50, 90))]
    actual_df = add_connected_components(
        spark.range(140), "id", spark.createDataFrame(edges, "a long, b long")
    )
    assert dict(actual_df.collect()) == components(range(140), edges)
