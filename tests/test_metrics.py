"""Tests for ranking metrics and thresholds against hand-computed and brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from riskloom.models.evaluation import (
    evaluate_scores,
    load_operating_threshold,
    save_operating_point,
)
from riskloom.operators import ranking
from riskloom.operators.decisions import (
    MisclassificationCosts,
    find_min_cost_threshold,
    grid_step,
)
from riskloom.operators.ranking import approximate_score_metrics, score_metrics
from riskloom.runtime import create_small_df
from riskloom.sources.store import Store
from tests.support import collect_by_key, pairwise_auc

SCORES_SCHEMA = "split string, target int, score double"


def test_tied_scores_get_half_auc_credit_and_share_a_threshold(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.8), ("a", 1, 0.8), ("a", 0, 0.3), ("a", 1, 0.2)]
    rows += [("flat", 0, 0.5), ("flat", 1, 0.5), ("safe", 0, 0.1), ("lost", 1, 0.4)]
    actual = collect_by_key(
        score_metrics(create_small_df(spark, rows, SCORES_SCHEMA), ["split"]), "split"
    )
    assert {
        name: (row.roc_auc, row.average_precision) for name, row in actual.items()
    } == {
        "a": pytest.approx((3.5 / 6, (1 + 2 / 3 + 3 / 5) / 3)),
        "flat": (0.5, 0.5),
        "safe": (None, None),
        "lost": (None, 1.0),
    }


def test_chunked_metrics_match_brute_force(spark, small_slabs):
    rng = np.random.default_rng(3)
    scores = np.where(rng.random(900) < 1 / 3, 0.5, rng.random(900).round(3))
    targets = (rng.random(900) < scores).astype(int)
    groups = rng.choice(["a", "a", "b"], 900)
    rows = zip(groups.tolist(), targets.tolist(), scores.tolist(), strict=True)
    for row in score_metrics(
        create_small_df(spark, rows, SCORES_SCHEMA), ["split"]
    ).collect():
        y, p = targets[groups == row.split], scores[groups == row.split]
        assert row.roc_auc == pytest.approx(pairwise_auc(y, p))
        precisions = [y[p >= score].mean() for score in p[y == 1]]
        assert row.average_precision == pytest.approx(np.mean(precisions))
        assert row.brier == pytest.approx(np.mean((p - y) ** 2))


def assert_close_to_exact(estimates, exact, key):
    estimates = collect_by_key(estimates, key)
    exact = collect_by_key(exact.where("n_rows > 0"), key)
    assert estimates.keys() == exact.keys()
    for name, row in exact.items():
        assert (estimates[name].n_rows, estimates[name].n_default) == (
            row.n_rows,
            row.n_default,
        )
        assert estimates[name].roc_auc == pytest.approx(row.roc_auc, abs=0.001)
        assert estimates[name].average_precision == pytest.approx(
            row.average_precision, abs=0.005
        )


def test_approximate_metrics_handle_clustered_and_tied_scores(spark):
    random_df = spark.range(90_000).selectExpr(
        "id % 3 AS shape", "rand(1) AS u", "rand(2) AS v"
    )
    scores = random_df.selectExpr(
        "shape",
        "int(v < u * u) AS target",
        "array(0.5 + u * 1e-9, round(u, 1), pow(u, 40))[shape] AS score",
    )
    group_cols = ["shape"]
    assert_close_to_exact(
        approximate_score_metrics(scores, group_cols),
        score_metrics(scores, group_cols),
        "shape",
    )


def test_grid_step_is_exact_at_threshold_boundaries(spark):
    grid = [k / 100 for k in range(1, 100)]
    scores = [
        0.0,
        1.0,
        *grid,
        *(math.nextafter(t, toward) for t in grid for toward in (0, 1)),
    ]
    df = create_small_df(spark, zip(scores), "score double")
    for score, step in df.select("score", grid_step(col("score"))).collect():
        assert step == sum(score >= threshold for threshold in grid)


def test_cost_ties_resolve_to_lowest_threshold(spark):
    scores = create_small_df(
        spark, [("a", 0, 0.2), ("a", 1, 0.6), ("a", 0, 0.7)], SCORES_SCHEMA
    )
    assert find_min_cost_threshold(scores) == 0.21
    assert (
        find_min_cost_threshold(
            scores, MisclassificationCosts(missed_default=1, wrong_decline=2)
        )
        == 0.71
    )


def test_threshold_is_selected_on_validation_split_and_saved(spark, tmp_path):
    rows = [
        ("validation", 0, 0.2),
        ("validation", 1, 0.6),
        ("test", 0, 0.8),
        ("test", 1, 0.9),
    ]
    scored = create_small_df(spark, rows, SCORES_SCHEMA)
    store = Store(spark, str(tmp_path))
    assert evaluate_scores(
        scored.where("split = 'test'"), MisclassificationCosts(), store
    ).isEmpty()
    assert load_operating_threshold(store) == 0.5
    metrics = collect_by_key(
        evaluate_scores(scored, MisclassificationCosts(), store), "rule"
    )
    assert metrics["cost_optimal"][1:6] == (0.21, 1, 1, 0, 0)
    assert load_operating_threshold(store) == 0.21
    for name in (
        "roc_curve",
        "precision_recall_curve",
        "cost_curve",
        "score_distribution",
    ):
        assert store.table(name).exists()


def test_saved_threshold_is_not_used_for_another_model(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    save_operating_point(store, 0.09, MisclassificationCosts(), {}, model="old")
    assert (
        load_operating_threshold(store, "old"),
        load_operating_threshold(store, "new"),
    ) == (0.09, 0.5)


def test_approximate_metrics_are_computed_independently_per_cohort(spark, monkeypatch):
    df = spark.range(0, 240_000, 1, 2).selectExpr(
        "id % 40 AS cohort", "rand(1) AS score"
    )
    df = df.withColumn("target", expr("int(rand(2) < score)"))
    exact = collect_by_key(score_metrics(df, ["cohort"]), "cohort")
    estimates = collect_by_key(approximate_score_metrics(df, ["cohort"]), "cohort")
    for cohort, row in estimates.items():
        assert 0 < abs(row.average_precision - exact[cohort].average_precision) < 0.005
        assert row.roc_auc == pytest.approx(exact[cohort].roc_auc, abs=0.001)
    monkeypatch.setattr(ranking, "MAX_BROADCAST_GROUPS", 0)
    single_cohort = approximate_score_metrics(
        df.where("cohort = 7"), ["cohort"]
    ).first()
    assert tuple(single_cohort) == pytest.approx(tuple(estimates[7]), abs=1e-12)
