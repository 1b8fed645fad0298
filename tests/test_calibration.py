"""Tests for isotonic and sigmoid calibration against reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.models.calibration import (
    Calibration,
    IsotonicCalibrator,
    reliability_bins,
)
from riskloom.runtime import create_small_df
from tests.support import load, fit_logistic_newton


@pytest.fixture(scope="module")
def scores(rough_dir):
    pdf = (
        load(rough_dir, "past_scores").to_pandas().set_index("sk_id_curr").sort_index()
    )
    return pdf.assign(score=pdf["score"].where(pdf["score"].between(0, 1)))


def filter_valid_cohort(scores, cohort):
    return scores[(scores["cohort"] == cohort) & scores["target"].isin([0, 1])].dropna()


@pytest.fixture(scope="module")
def expected_maps(scores):
    """Return reference maps: identity, isotonic (max-min formula) and sigmoid (Newton's method)."""
    pdf = filter_valid_cohort(scores, "calibration")
    counts = pdf.groupby("score")["target"].agg(["sum", "count"])
    defaults, sizes = (np.concatenate([[0], counts[name].cumsum()]) for name in counts)
    rates = [
        ((defaults[i:] - defaults[:i, None]) / (sizes[i:] - sizes[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(sizes))
    ]
    x = pdf["score"].to_numpy()
    y = pdf["target"].to_numpy()
    slope, intercept = fit_logistic_newton(x, y, np.ones(len(pdf)))
    return {
        "raw": np.asarray,
        "isotonic": lambda score: np.interp(score, counts.index, rates),
        "sigmoid": lambda score: 1
        / (1 + np.exp(-slope * np.asarray(score) - intercept)),
    }


def test_isotonic_fit_is_independent_of_partitioning(spark, scores, expected_maps):
    counts = pd.crosstab(
        *(
            filter_valid_cohort(scores, "calibration")[name]
            for name in ("score", "target")
        )
    )
    outcomes = create_small_df(
        spark, counts.itertuples(), "score double, repaid long, defaults long"
    )
    calibrator = IsotonicCalibrator.fit(outcomes.repartition(9))
    actual = np.interp(counts.index, calibrator.scores, calibrator.rates)
    np.testing.assert_allclose(
        actual, expected_maps["isotonic"](counts.index), atol=1e-12
    )


def test_skips_calibrators_with_insufficient_data(spark):
    one_class = create_small_df(spark, [(0, 0.2), (0, 0.7)], "target int, score double")
    assert list(Calibration.fit(one_class).maps) == ["isotonic"]
    empty_fit = Calibration.fit(one_class.limit(0))
    assert [row.mapped for row in empty_fit.apply(one_class, "mapped").collect()] == [
        None,
        None,
    ]


def test_equal_scores_share_one_bin(spark):
    tied_df = spark.range(40).selectExpr(
        "'all' AS cohort", "int(id < 10) AS target", "0.5D AS score"
    )
    assert reliability_bins(tied_df, ["cohort"]).collect() == [
        ("all", 1, 40, 0.5, 0.25)
    ]
