"""Tests for models and feature attributions against brute-force results on synthetic data."""

from __future__ import annotations

import math
import re
import tracemalloc
from dataclasses import replace
from itertools import permutations
from threading import Barrier

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.classification import RandomForestClassifier

from riskloom.models import binning, boosting, trees
from riskloom.models.base import TrainingData
from riskloom.models.baseline import BASELINE_FEATURES, fit_baselines
from riskloom.models.boosting import BoostSettings, fit_boosted
from riskloom.models.families import BOOSTED, FOREST, LINEAR, get_model_family
from riskloom.models.histograms import (
    MAX_BINS,
    NO_SPLIT,
    ROOT,
    Block,
    NodeSplits,
    Frontier,
)
from riskloom.models.linear import TIGHT_TOLERANCE, LinearSettings, fit_linear
from riskloom.models.trees import LEAF_SCHEMA, SplitCondition, Leaf, TreeEnsemble
from riskloom.operators.attributions import rank_features
from riskloom.operators.cleaning import DATE_SENTINEL
from riskloom.plans.explanation import linear_model_attributions
from riskloom.runtime import create_small_df
from riskloom.sources.catalog import Tables
from riskloom.sources.store import Store
from tests.support import (
    as_pandas,
    load,
    fit_logistic_newton,
    pairwise_auc,
    physical_plan,
)

FEATURE_NAMES = ("steady", "a", "b", "noise", "constant")
QUICK_SETTINGS = {
    LINEAR: {},
    FOREST: {"n_trees": 10, "max_depth": 5, "min_leaf_rows": 5},
    BOOSTED: {"n_trees": 40, "max_depth": 4, "learning_rate": 0.2},
}


def generate_training_data(n_rows, seed):
    """Generate data where risk rises with feature 0 and with the product of features 1 and 2."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, len(FEATURE_NAMES))).round(1).clip(-2, 2)
    x[:, -1] = 1
    margin = 2 * x[:, 0] + 2 * x[:, 1] * x[:, 2] - 2
    return x, (rng.random(n_rows) < 1 / (1 + np.exp(-margin))).astype(int)


def make_training_df(spark, x, y):
    rows = zip(range(len(x)), np.asarray(y).tolist(), x.tolist(), strict=True)
    return create_small_df(
        spark, rows, "sk_id_curr bigint, target int, inputs array<double>"
    )


@pytest.fixture(scope="module")
def examples(spark):
    return TrainingData.count(
        make_training_df(spark, *generate_training_data(900, seed=1)), FEATURE_NAMES
    )


@pytest.mark.parametrize("kind", QUICK_SETTINGS)
def test_model_generalizes_reloads_and_has_additive_attributions(
    spark, examples, tmp_path, kind
):
    family = get_model_family(kind)
    store = Store(spark, str(tmp_path))
    (model,) = family.fit(examples, [family.settings(**QUICK_SETTINGS[kind])], 42)
    model.save(store)
    scored = model.score(
        make_training_df(spark, *generate_training_data(400, seed=2)), "score"
    )
    actual = as_pandas(model.attributions(family.load(store).score(scored, "reloaded")))
    assert pairwise_auc(actual["target"], actual["score"]) > (
        0.87 if kind == BOOSTED else 0.78
    )
    assert actual["score"].equals(actual["reloaded"])
    attributions = np.stack(actual["attributions"])
    total = attributions.sum(axis=1) + actual["base_value"]
    reconstructed_scores = total if kind == FOREST else 1 / (1 + np.exp(-total))
    np.testing.assert_allclose(reconstructed_scores, actual["score"], atol=1e-9)
    assert np.abs(attributions).mean(axis=0).argmax() == np.argmax(model.gains()) == 0
    assert not attributions[:, -1].any() and model.gains()[-1] == 0


def test_concurrent_forest_fits_match_sequential_fits(examples, monkeypatch):
    family = get_model_family(FOREST)
    candidates = [family.settings(n_trees=3, max_depth=depth) for depth in (3, 1)]
    sequential = [family.fit(examples, [settings], 42)[0] for settings in candidates]
    barrier = Barrier(len(candidates), timeout=10)
    original_fit = RandomForestClassifier.fit

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    def get_scores(model):
        return as_pandas(model.score(examples.rows, "score")).sort_values("sk_id_curr")[
            "score"
        ]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_after_barrier)
    for actual, expected in zip(
        family.fit(examples, candidates, 42), sequential, strict=True
    ):
        np.testing.assert_allclose(get_scores(actual), get_scores(expected), rtol=1e-12)


def test_boosting_matches_exhaustive_split_search(spark, examples):
    x, y = generate_training_data(900, seed=1)
    weights = np.where(y == 1, (y == 0).sum() / y.sum(), 1)
    margins = np.zeros(len(y))

    def find_leaves(mask, grad, hess, depth):
        def score_node(node_mask):
            return grad[node_mask].sum() ** 2 / (hess[node_mask].sum() + 1)

        splits = [
            (mask & (v < cut), mask & (v >= cut)) for v in x.T for cut in np.unique(v)
        ]
        valid_splits = [
            split for split in splits if min(hess[child].sum() for child in split) >= 1
        ]
        best_split = max(
            [(mask,), *valid_splits], key=lambda split: sum(map(score_node, split))
        )
        if len(best_split) == 1 or depth == 0:
            return [mask]
        return [
            leaf
            for child in best_split
            for leaf in find_leaves(child, grad, hess, depth - 1)
        ]

    for _ in range(4):
        probs = 1 / (1 + np.exp(-margins))
        grad, hess = weights * (probs - y), weights * probs * (1 - probs)
        for leaf in find_leaves(np.ones(len(y), bool), grad, hess, depth=3):
            margins[leaf] -= 0.3 * grad[leaf].sum() / (hess[leaf].sum() + 1)

    settings = BoostSettings(
        n_trees=4, learning_rate=0.3, row_share=1.0, input_share=1.0
    )
    (model,) = fit_boosted(examples, [replace(settings, wave_size=1)], 42)
    actual = as_pandas(model.score(examples.rows, "score")).sort_values("sk_id_curr")
    np.testing.assert_allclose(actual["score"], 1 / (1 + np.exp(-margins)), atol=1e-5)


def test_scores_are_consistent_across_tree_batch_sizes(spark):
    x, y = generate_training_data(900, seed=1)
    data = TrainingData.count(
        make_training_df(spark, 1.0 * (x[:, :1] > 0), y), ["flag"]
    )
    settings = BoostSettings(n_trees=15, row_share=1.0, wave_size=15)
    large_batch_model, small_batch_model = fit_boosted(
        data, [settings, replace(settings, wave_size=3)], 42
    )
    actual = as_pandas(
        small_batch_model.score(
            large_batch_model.score(data.rows, "together"), "singly"
        )
    )
    np.testing.assert_allclose(actual["together"], actual["singly"], atol=0.01)


def test_boosting_splits_on_rare_flag_in_large_dataset(spark):
    noise_sql = ", ".join(f"rand({n})" for n in range(24))
    df = spark.range(200_000).selectExpr(
        "id AS sk_id_curr",
        "int(id % 10000 = 7 OR rand(99) < 0.05) AS target",
        f"array(double(id % 10000 = 7), {noise_sql}) AS inputs",
    )
    data = TrainingData.count(df, ["rare", *map(str, range(24))])
    (model,) = fit_boosted(data, [BoostSettings(n_trees=10, max_depth=1)], 42)
    assert np.argmax(model.gains()) == 0


@pytest.mark.parametrize("depth", [0, 2, 8])
def test_block_deduplicates_features_and_computes_exact_histograms(depth):
    rng, n_rows = np.random.default_rng(3), 20_000
    bins = np.uint8(
        [rng.integers(size, size=n_rows) for size in (2, 48, 1, 3, 48, 2)] * 2
    )
    sampling_keys = rng.integers(-(2**63), 2**63, n_rows).tolist()
    block = Block.of(
        [
            (key, key % 2, 1e6, bins[:, n].tobytes())
            for n, key in enumerate(sampling_keys)
        ]
    )
    assert len(block.bins) == 6

    n_nodes = 2 ** (depth + 1)
    splits = NodeSplits(
        rng.choice([1, 10], n_nodes), np.uint8(rng.integers(48, size=n_nodes))
    )
    splits.inputs[0] = splits.inputs[2**depth :] = NO_SPLIT
    nodes = np.full(n_rows, ROOT)
    row_indices = np.arange(n_rows)
    for _ in range(depth):
        nodes = 2 * nodes + (
            bins[splits.inputs[nodes], row_indices] > splits.last_left_bins[nodes]
        )
    gradients = block.gradients(rng.normal(size=n_rows))
    sampled_gradients = gradients * (block.lots < 2**63)
    histogram_indices = (nodes - 2**depth) * MAX_BINS + bins
    expected = [
        [
            np.bincount(indices, component, 2**depth * MAX_BINS)
            for indices in histogram_indices
        ]
        for component in (sampled_gradients.real, sampled_gradients.imag)
    ]
    frontier = Frontier(splits, np.arange(2**depth, n_nodes), np.arange(12), 0, 0.5)
    np.testing.assert_array_equal(
        block.sums(frontier, gradients).reshape(2, 12, -1), expected
    )


@pytest.mark.parametrize(("row_share", "n_passes"), [(1.0, 2), (0.9, 2), (0.4, 12)])
def test_trees_with_identical_splits_share_a_row_scan(monkeypatch, row_share, n_passes):
    rng, n_rows = np.random.default_rng(5), 3000
    bins = rng.integers(MAX_BINS, size=(n_rows, 5), dtype=np.uint8)
    sampling_keys = rng.integers(-(2**63), 2**63, n_rows).tolist()
    block = Block.of(
        [(key, key % 2, 1e6, bins[n].tobytes()) for n, key in enumerate(sampling_keys)]
    )
    gradients = block.gradients(rng.normal(size=n_rows))
    frontiers = []
    for n in range(12):
        splits = NodeSplits(
            np.array([NO_SPLIT, 0, NO_SPLIT, NO_SPLIT]), np.uint8([0, 20 + n % 2, 0, 0])
        )
        feature_indices = np.delete(np.arange(5), n % 5)
        salt = int(rng.integers(2**63))
        frontiers.append(
            Frontier(splits, np.array([2, 3]), feature_indices, salt, row_share)
        )
    expected = [block.sums(frontier, gradients) for frontier in frontiers]
    calls, original_nodes = [], Block.nodes
    monkeypatch.setattr(
        Block, "nodes", lambda *args: calls.append(1) or original_nodes(*args)
    )
    np.testing.assert_array_equal(block.wave_sums(frontiers, gradients), expected)
    assert len(calls) == n_passes


def test_boosting_is_independent_of_block_size_and_partitioning(examples, monkeypatch):
    candidates = [
        BoostSettings(n_trees=7, wave_size=4),
        BoostSettings(n_trees=3, max_depth=5, row_share=0.7),
    ]
    expected = fit_boosted(examples, candidates, 42)
    monkeypatch.setattr(binning, "BLOCK_CELLS", 400)
    monkeypatch.setattr(boosting, "WAVES_PER_CHECKPOINT", 1)
    repartitioned = replace(examples, rows=examples.rows.repartition(5))
    assert fit_boosted(repartitioned, candidates, 42) == expected


def test_small_histograms_reduce_in_one_task_and_rdds_are_unpersisted(
    spark, examples, monkeypatch
):
    partition_counts = []
    original_reduce_by_key = RDD.reduceByKey
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def spy_reduce_by_key(rdd, func, n_partitions):
        partition_counts.append(n_partitions)
        return original_reduce_by_key(rdd, func, n_partitions)

    monkeypatch.setattr(RDD, "reduceByKey", spy_reduce_by_key)
    fit_boosted(examples, [BoostSettings(n_trees=4, max_depth=1, wave_size=2)], 42)
    assert set(partition_counts) == {1}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_tuning_fold_is_not_split_into_blocks_smaller_than_their_histograms(spark):
    df = spark.range(33_000).selectExpr(
        "id sk_id_curr", "id % 2 target", "array(1D) inputs"
    )
    blocks = binning.build_binned_blocks(
        TrainingData.count(df, ["one"]), [np.empty(0)], 1.0, 42
    )
    assert blocks.getNumPartitions() == binning.MIN_BLOCKS


def test_concurrent_fits_share_available_cores(spark, examples):
    n_cores = spark.sparkContext.defaultParallelism
    large_data = replace(examples, n_repaid=n_cores * binning.SMALL_BLOCK_ROWS)
    single_fit_blocks, concurrent_fit_blocks = (
        binning.build_binned_blocks(
            replace(large_data, n_fits=n_fits),
            [np.empty(0)] * len(FEATURE_NAMES),
            1.0,
            42,
        )
        for n_fits in (1, n_cores)
    )
    assert single_fit_blocks.getNumPartitions() == max(n_cores, binning.MIN_BLOCKS)
    assert concurrent_fit_blocks.getNumPartitions() == binning.MIN_BLOCKS


@pytest.mark.parametrize(("rows_per_block", "n_tasks"), [(180, 4), (75, 4), (60, 8)])
def test_block_partitions_are_balanced_across_cores(
    examples, monkeypatch, rows_per_block, n_tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(binning, "BLOCK_CELLS", rows_per_block * len(FEATURE_NAMES))
    blocks = binning.build_binned_blocks(
        examples, [np.empty(0)] * len(FEATURE_NAMES), 1.0, 42
    )
    sizes = [len(block.lots) for block in blocks.collect()]
    assert blocks.getNumPartitions() == n_tasks
    assert (sum(sizes), max(sizes)) == (examples.n_rows, rows_per_block)


def test_blocks_and_margins_are_read_directly_from_cache(spark):
    blocks = spark.sparkContext.parallelize([[(1, 1, 1.0, b"a")]]).map(Block.of)
    with boosting._TrainingCache(blocks, 1) as cache:
        lineage = cache.whole().toDebugString().decode()
        cached_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    python_rdd_ids = set(map(int, re.findall(r"PythonRDD\[(\d+)\]", lineage)))
    assert len(python_rdd_ids) == 2 and python_rdd_ids <= cached_ids


@pytest.mark.parametrize(
    "cuts", [[], [0.0], [-1.0, 0.5, math.inf], range(MAX_BINS - 1)]
)
def test_bin_assignment_matches_searchsorted_right(cuts):
    cuts = np.array(cuts, float)
    values = np.array([-np.inf, -1, -0.0, 0.5, 46, np.inf, np.nan])
    assert (
        binning._assign_bins(values, cuts).tolist()
        == cuts.searchsorted(values, "right").tolist()
    )


def test_boosting_recomputes_evicted_blocks(spark, examples, monkeypatch):
    candidates = [BoostSettings(n_trees=4, wave_size=1)]
    original_add = boosting._TrainingCache.add
    expected = fit_boosted(examples, candidates, 42)

    def add_and_unpersist_all(cache, tree_batches):
        original_add(cache, tree_batches)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    monkeypatch.setattr(binning, "BLOCK_CELLS", 2000)
    monkeypatch.setattr(boosting, "WAVES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting._TrainingCache, "add", add_and_unpersist_all)
    assert fit_boosted(examples, candidates, 42) == expected


@pytest.mark.parametrize("n_rows", [3, 40])
def test_tree_attributions_match_exact_shapley_values(spark, n_rows):
    rng = np.random.default_rng(4)
    names = list("abcd")

    def make_random_condition():
        below, if_null = (rng.random(2) < 0.5).tolist()
        cover_fraction = float(rng.choice([0.0, 1.0, *rng.random(5)]))
        return SplitCondition(
            str(rng.choice(names)),
            float(rng.integers(3)),
            below,
            if_null,
            cover_fraction,
        )

    paths = (tuple(make_random_condition() for _ in range(n % 7)) for n in range(30))
    leaves = [
        Leaf(n // 3, rng.normal(), conditions) for n, conditions in enumerate(paths)
    ]
    x = rng.choice([0.0, 1.0, 2.0, math.nan], size=(n_rows, len(names)))

    def evaluate_coalition(row, coalition):
        def get_weight(condition):
            value = row[names.index(condition.feature)]
            satisfied = (
                condition.if_null
                if math.isnan(value)
                else (value < condition.cut) == condition.below
            )
            return satisfied if condition.feature in coalition else condition.share

        return sum(
            leaf.value * math.prod(map(get_weight, leaf.tests)) for leaf in leaves
        )

    def compute_shapley(row, name):
        coalitions = (order[: order.index(name)] for order in permutations(names))
        return np.mean(
            [
                evaluate_coalition(row, (*c, name)) - evaluate_coalition(row, c)
                for c in coalitions
            ]
        )

    model = TreeEnsemble(names, leaves)
    df = make_training_df(spark, x, [0] * n_rows).coalesce(1)
    for row in model.attributions(model.score(df, "score")).collect():
        assert row.attributions == pytest.approx(
            [compute_shapley(row.inputs, n) for n in names], abs=1e-12
        )
        assert row.base_value == pytest.approx(evaluate_coalition(row.inputs, ()))
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-evaluate_coalition(row.inputs, names)))
        )


def test_rank_features_aggregates_before_attaching_feature_names(spark):
    rows = [([1.0, 5.0, 0.0], [1.0, 0.0, 4.0]), ([3.0, 5.0, 2.0], [3.0, 0.0, -4.0])]
    attributions_df = create_small_df(
        spark, rows, "inputs array<double>, attributions array<double>"
    )
    ranking = rank_features(attributions_df, ["rising", "unused", "falling"])
    assert "keys=[feature" not in physical_plan(ranking)
    assert sorted(ranking.collect()) == [
        (1, "falling", 4.0, -1.0, "down"),
        (2, "rising", 2.0, 1.0, "up"),
        (3, "unused", 0.0, 0.0, "up"),
    ]


def test_scoring_does_not_copy_feature_per_split_condition():
    leaves = [
        Leaf(n, 1.0, (SplitCondition("a", n, True, False, 0.5),)) for n in range(100)
    ]
    arrays = trees._LeafArrays(TreeEnsemble(["a"], leaves))
    values = np.arange(20_000.0)[None]
    tracemalloc.start()
    margins = arrays.margins(values)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(margins, (99 - values[0]).clip(0))
    assert peak < len(leaves) * values.nbytes / 2


def test_split_condition_with_null_field_is_skipped(spark):
    valid_condition = SplitCondition("a", 1.0, True, False, 0.5)
    conditions = [
        valid_condition._asdict(),
        valid_condition._replace(feature="b", cut=None)._asdict(),
        None,
    ]
    model = TreeEnsemble.from_table(
        create_small_df(spark, [(1, 1, 0.3, conditions)], LEAF_SCHEMA)
    )
    assert model == TreeEnsemble(["a", "b"], [Leaf(1, 0.3, (valid_condition,))])


@pytest.fixture(scope="module")
def baseline(rough_dir):
    """Return standardised new applications and a function fitting the exact baseline for ``c``."""
    labelled = load(rough_dir, "application_train").to_pandas()
    new_applications = load(rough_dir, "new_applications").to_pandas()
    x, new_x = (
        pdf[list(BASELINE_FEATURES)].replace({"days_employed": {DATE_SENTINEL: np.nan}})
        for pdf in (labelled, new_applications.set_index("submission_id").sort_index())
    )
    x, new_x, y = (
        x.fillna(x.median()),
        new_x.fillna(x.median()),
        labelled["target"].to_numpy(),
    )
    z, new_z = ((pdf - x.mean()) / x.std(ddof=0) for pdf in (x, new_x))
    return new_z, lambda c: fit_logistic_newton(
        z.to_numpy(), y, c * len(y) / 2 / np.bincount(y)[y]
    )


def test_baseline_attributions_match_linear_terms(spark, rough_dir, baseline):
    standardized, (*coefficients, intercept) = baseline[0], baseline[1](1.0)
    actual = as_pandas(linear_model_attributions(spark, rough_dir))
    wide = actual.pivot(index="submission_id", columns="feature")
    terms = standardized * coefficients
    np.testing.assert_allclose(wide["attribution"][terms.columns], terms, atol=1e-4)
    np.testing.assert_allclose(
        wide["margin"].iloc[:, 0], terms.sum(axis=1) + intercept, atol=1e-4
    )
    np.testing.assert_allclose(actual["base_value"], intercept, atol=1e-5)


def test_baseline_handles_all_null_feature_and_single_class(spark, tiny_dir):
    labelled = Tables(spark, tiny_dir)["application_train"]
    null_feature_df = labelled.drop("ext_source_1").selectExpr(
        "*", "double(NULL) AS ext_source_1"
    )
    (scorer,) = fit_baselines(null_feature_df, [1.0])
    assert scorer.model.coefficients[0] == 0 and all(scorer.model.coefficients[1:])
    assert fit_baselines(labelled.where("target = 0"), [1.0]) == []


def test_tight_tolerance_fit_raises_if_not_converged(examples):
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_linear(
            examples, [LinearSettings(max_iterations=1, tolerance=TIGHT_TOLERANCE)], 42
        )
