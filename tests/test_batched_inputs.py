"""Tests that model inputs are prepared in batches and match element-wise preprocessing."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from riskloom.models import binning, training
from riskloom.models.base import TrainingData
from riskloom.models.families import BOOSTED, MODEL_FAMILIES, FOREST, LINEAR
from riskloom.models.trees import SplitCondition, Leaf, TreeEnsemble
from riskloom.operators.preparation import fit_preparation, fit_preparations, pack
from tests.support import collect_by_key, physical_plan


@pytest.fixture(scope="module")
def applications(spark):
    return spark.range(0, 120, 1, 2).selectExpr(
        "id AS sk_id_curr",
        "int(id % 10 > 6) AS target",
        "if(id % 7 = 0, NULL, id % 10) AS risk",
        "array('a', 'b', NULL)[id % 3] AS job",
    )


@pytest.fixture(scope="module")
def packed(applications):
    return pack(applications)


@pytest.fixture(scope="module")
def preparation(packed):
    return fit_preparation(packed)


def make_stump_scorer(preparation, threshold):
    leaves = [
        Leaf(1, 0.5 - below, (SplitCondition("risk", threshold, below, below, 0.5),))
        for below in (True, False)
    ]
    model = TreeEnsemble(preparation.names, leaves)
    return training.Scorer(BOOSTED, {}, preparation.unscaled(), model, 1.0)


def test_boosted_candidates_are_scored_in_single_udf_pass(packed, preparation):
    scorers = [
        make_stump_scorer(preparation, threshold) for threshold in (2.0, 5.0, 8.0)
    ]
    scored_df = training._score_candidates(scorers, packed)
    assert physical_plan(scored_df).count("ArrowEvalPython") == 1
    rows_per_scorer = [
        collect_by_key(scorer.score(packed), "sk_id_curr") for scorer in scorers
    ]
    actual = {
        key: row.scores for key, row in collect_by_key(scored_df, "sk_id_curr").items()
    }
    assert actual == {
        key: [rows[key].score for rows in rows_per_scorer] for key in range(120)
    }


def test_fold_bin_edges_match_separate_per_fold_computation(spark):
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id AS sk_id_curr",
        "int(id % 10 > 6) AS target",
        "if(id = 5, NULL, int(id % 3)) AS fold",
        "if(id % 7 < 2, NULL, sin(id) * (1 + id % 3)) AS spread",
        "if(id % 3 = 0, id, NULL) AS in_one_fold",
        "array(-0D, 0D, double('inf'), double('-inf'), double('nan'))[id % 5] AS extreme",
        "double(NULL) AS absent",
        "1 AS constant",
        "array('a', 'b')[id % 2] AS job",
    )
    packed_df = pack(df, ["fold"])
    train_filters = {fold: col("fold") != fold for fold in range(3)}
    preparations = fit_preparations(packed_df, train_filters, scale=False)
    actual = binning.find_fold_bin_edges(packed_df, preparations)
    for fold, fitted in preparations.items():
        train_data = TrainingData.count(
            fitted.apply(packed_df.where(train_filters[fold])), fitted.names
        )
        assert list(map(list, actual[fold])) == list(
            map(list, binning.find_bin_edges(train_data))
        )


def test_out_of_fold_scoring_builds_sketch_in_single_pass(packed, monkeypatch):
    calls, original = [], binning.count_in_buckets
    monkeypatch.setattr(
        binning, "count_in_buckets", lambda *args: calls.append(1) or original(*args)
    )
    scored_df = training.score_out_of_fold(
        packed, BOOSTED, {"n_trees": 2, "max_depth": 1}, 3, 42
    )
    assert (len(collect_by_key(scored_df, "sk_id_curr")), len(calls)) == (120, 1)


def assert_batched_and_equal(actual_df, expected_df):
    assert "transform(" not in physical_plan(
        actual_df
    ) and "model_inputs" in physical_plan(actual_df)
    assert collect_by_key(actual_df, "sk_id_curr") == collect_by_key(
        expected_df.select(actual_df.columns), "sk_id_curr"
    )


def test_training_uses_batched_inputs(packed, preparation, monkeypatch):
    stub_family = replace(
        MODEL_FAMILIES[LINEAR], fit=lambda train_data, candidates, seed: [train_data]
    )
    monkeypatch.setitem(MODEL_FAMILIES, LINEAR, stub_family)
    train_data = training.fit_scorer(LINEAR, {}, preparation, packed, 42).model
    assert_batched_and_equal(
        train_data.balanced().drop("weight"), preparation.apply(packed)
    )


@pytest.fixture(scope="module")
def forests(packed, preparation):
    candidates = [
        {"n_trees": 3, "max_depth": depth, "min_leaf_rows": 2} for depth in (1, 3)
    ]
    return training.fit_scorers(FOREST, candidates, preparation, packed, 42)


def test_forest_candidate_scoring_uses_batched_inputs(packed, forests):
    expected_df = forests[0].preparation.apply(packed)
    expected_df = forests[1].model.score(
        forests[0].model.score(expected_df, "shallow"), "deep"
    )
    actual_df = training._score_candidates(forests, packed).select(
        "sk_id_curr", "scores"
    )
    assert_batched_and_equal(
        actual_df, expected_df.selectExpr("*", "array(shallow, deep) AS scores")
    )


def test_forest_scoring_uses_batched_inputs(packed, forests):
    scorer = forests[1]
    expected_df = scorer.model.score(scorer.preparation.apply(packed), "score")
    assert_batched_and_equal(scorer.score(packed), expected_df)
