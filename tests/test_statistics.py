"""Quantiles, sketches, densities and data quality checks, with NumPy as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.operators.associations import correlate_with_default
from riskloom.operators.cleaning import DATE_SENTINEL
from riskloom.operators.distributions import density_curves, histogram
from riskloom.operators.integrity import validate_applications
from riskloom.operators.quantiles import exact_quantiles
from riskloom.plans import exploration, preparation, quality
from riskloom.runtime import create_small_df
from riskloom.sources.catalog import Tables
from tests.support import as_pandas, collect_by_key, load

QUANTILES = {"least": 0.0, "low": 0.01, "middle": 0.5, "high": 0.99, "most": 1.0}


def make_long_df(spark, groups):
    rows = ((name, value) for name, values in groups.items() for value in values)
    return create_small_df(spark, rows, "name string, value double").repartition(3)


def assert_rank_is_close(values, quantile, estimate):
    sorted_values = np.sort(values.dropna())
    if len(sorted_values) == 0:
        assert estimate is None
        return
    min_rank, max_rank = (
        (quantile + error) * len(sorted_values) for error in (-0.001, 0.001)
    )
    low, high = sorted_values.take(
        [math.floor(min_rank) - 1, math.ceil(max_rank)], mode="clip"
    )
    assert low <= estimate <= high


@pytest.mark.parametrize(
    "case", ["usual", "crowded bands", "too many bands to broadcast"]
)
def test_exact_quantiles_match_numpy(spark, request, monkeypatch, case):
    if case == "crowded bands":
        request.getfixturevalue("small_slabs")
    if case == "too many bands to broadcast":
        monkeypatch.setattr("riskloom.operators.quantiles.if_small", lambda df: None)
    rng = np.random.default_rng(1)
    groups = {
        "both signs": rng.normal(size=501) * 10.0 ** rng.integers(-200, 200, 501),
        "one narrow band": 1e9 + rng.random(400),
        "mostly zero": [0.0] * 200 + [-0.0] * 99 + [1.0, -1.0, 5e-324],
        "flag": [0.0] * 50 + [1.0] * 50,
        "even": [1.0, 2.0, 10.0, 20.0],
        "single": [3.5],
    }
    long_df = make_long_df(spark, groups | {"empty": [None, None]})
    actual = collect_by_key(exact_quantiles(long_df, ["name"], QUANTILES), "name")
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(QUANTILES.values())))
        assert actual[name][1:] == pytest.approx(expected, rel=1e-13, abs=0)


def test_density_matches_exact_gaussian_kde(spark):
    rng = np.random.default_rng(2)
    groups = {
        "far": [*rng.random(300), 1e4],
        "pair": [1.0, 2.0],
        "tied": [0.0] * 99 + [1e-3],
    }
    curves = as_pandas(
        density_curves(make_long_df(spark, groups | {"flat": [0.1] * 7}), ["name"])
    )
    assert set(curves["name"]) == set(groups)
    for name, curve in curves.groupby("name"):
        values = np.array(groups[name])
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(
            -(((curve["x"].to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
        )
        expected = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
        np.testing.assert_allclose(curve["density"], expected, rtol=1e-10, atol=1e-11)


def test_histogram_widens_range_for_constant_values(spark):
    bins = as_pandas(
        histogram(make_long_df(spark, {"flat": [0.5] * 4}), ["name"])
    ).set_index("bin")
    assert len(bins) == 50
    assert tuple(bins.loc[26]) == ("flat", 0.5, 4, 50.0)


def test_undefined_correlations_are_null(spark):
    rows = [
        (n % 2, 0.1, None, n / 10 if n % 2 else None, n % 2 * 3.0) for n in range(30)
    ]
    schema = "target int, flat double, empty double, one_class double, exact double"
    labelled_df = create_small_df(spark, rows, schema).repartition(4)
    actual = collect_by_key(
        correlate_with_default(labelled_df, labelled_df.columns[1:]), "feature"
    )
    assert [actual[name].correlation for name in labelled_df.columns[1:]] == [
        *(None, None, None),
        pytest.approx(1),
    ]


def test_rule_violations_are_counted(spark):
    rows = [(1, 0, -5), (1, 0, -5), (1, 1, DATE_SENTINEL), (2, None, 3), (3, 2, 0)]
    labelled_df = create_small_df(
        spark, rows, "sk_id_curr bigint, target int, days_birth int"
    )
    assert {
        row.rule: row.n_rows for row in validate_applications(labelled_df).collect()
    } == {
        "id_is_unique": 2,
        "no_row_repeats": 1,
        "target_is_0_or_1": 2,
        "day_is_not_positive": 1,
    }


def test_approx_medians_are_within_rank_tolerance(spark, rough_dir):
    pdf = load(rough_dir, "application_train").to_pandas()
    pdf["days_employed"] = pdf["days_employed"].replace(DATE_SENTINEL, np.nan)
    actual = preparation.approx_imputation_medians(spark, rough_dir).collect()
    assert len(actual) == len(pdf.select_dtypes("number").columns) - 2
    for row in actual:
        values = pdf[row.feature]
        assert (row.n_values, row.n_missing) == (values.count(), values.isna().sum())
        assert_rank_is_close(values, 0.5, row.median)


def test_approx_payment_quantiles_are_within_rank_tolerance(spark, rough_dir):
    pdf = load(rough_dir, "installments_payments").to_pandas()
    pdf["payment_diff"] = pdf["amt_instalment"] - pdf["amt_payment"]
    pdf["delay"] = pdf["days_entry_payment"] - pdf["days_instalment"]
    actual = exploration.approx_payment_quantiles(spark, rough_dir).collect()
    assert len(actual) == 20
    for row in actual:
        assert row.n_values == pdf[row.measure].count()
        assert_rank_is_close(pdf[row.measure], row.percent / 100, row.value)


def test_exploration_report_summary_matches_stored_tables(spark, small_dir, tmp_path):
    summary = collect_by_key(
        exploration.exploration_report(spark, small_dir, str(tmp_path)), "table_name"
    )
    for name, stored_df in Tables(spark, str(tmp_path)).many(*summary).items():
        assert stored_df.count() == summary[name].n_rows > 0
    pdf = load(small_dir, "application_train").to_pandas()
    top_correlation = summary["target_correlations"]
    assert summary["data_overview"].value == pytest.approx(pdf["target"].mean())
    assert top_correlation.value == pytest.approx(
        pdf[top_correlation.subject].corr(pdf["target"])
    )
