"""Tests that run jobs on small inputs and compare against hand-calculated results."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pytest import approx

from riskloom.models.evaluation import save_operating_point
from riskloom.operators.decisions import MisclassificationCosts
from riskloom.plans import explanation, exploration, features, quality, scoring
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.store import Store
from tests.support import add_file, load

PAYMENTS = (
    "sk_id_prev sk_id_curr days_instalment days_entry_payment amt_instalment amt_payment",
    (1, 1, -90, -86, 100, 75),
    (2, 1, -91, -94, 100, 120),
    (3, 1, -400, None, 0, math.nan),
    (4, 2, None, -5, 0, 10),
    (5, None, -1, -1, 10, 10),
)
SCORES = (
    "sk_id_curr cohort target score",
    *((n, "validation", 0, score) for n, score in enumerate([0.1, 0.3, 0.3, 0.3], 10)),
    (20, "validation", 1, 0.2),
    (21, "validation", 1, 0.6),
    (1, "test", 1, 0.11),
    (2, "test", 0, 0.1),
    (3, "test", 0, 0.5),
    (4, "test", 1, -1),
)


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Return a function that runs a job on tables given as column names followed by rows.

    Unspecified columns are null and unspecified tables are empty.
    """

    def run_job(job, **tables):
        for name in (*SCHEMAS, "saved_model"):
            if not (tmp_path / f"{name}.parquet").exists():
                columns, *rows = tables.get(name, [""])
                records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
                add_file(
                    tmp_path,
                    name,
                    pa.Table.from_pylist(records, load(tiny_dir, name).schema),
                )
        return [tuple(row) for row in job(spark, str(tmp_path)).collect()]

    return run_job


def index_by_key(rows, n_keys=1):
    return {row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:] for row in rows}


def test_bureau_features(run):
    bureau_rows = [(1, 7, "Active", 10), (2, 7, "active", 30), (3, 7, None, math.nan)]
    bureau_rows += [(4, 8, None, None), (5, None, "X", 1)]
    rows = run(
        features.bureau_features,
        bureau=("sk_id_bureau sk_id_curr credit_active amt_credit_sum", *bureau_rows),
        bureau_balance=(
            "sk_id_bureau status",
            (1, "0"),
            (1, "C"),
            (1, None),
            (2, "C"),
            (9, "5"),
        ),
    )
    actual = {row[:3]: row[3] for row in rows}
    expected = {
        (7, "buro_count", ""): 3,
        (7, "buro_active_count", ""): 1,
        (7, "buro_credit_active_rate", "active"): 0.5,
        (7, "buro_amt_credit_sum_std", ""): approx(math.sqrt(200)),
        (7, "buro_bb_months_count_sum", ""): 4,
        (7, "buro_bb_status_rate_mean", "C"): 0.75,
        (7, "buro_bb_status_rate_max", "5"): 0,
        (8, "buro_amt_credit_sum_sum", ""): 0,
        (8, "buro_bb_status_rate_mean", "C"): None,
        (8, "buro_credit_active_rate", "Active"): None,
    }
    assert {key: actual[key] for key in expected} == expected
    assert (7, "buro_credit_active_rate", "X") not in actual


def test_previous_application_features(run):
    columns = "sk_id_curr channel_type amt_application amt_credit days_first_due"
    applications = [
        *((1, channel, 10, 5, -3) for channel in "aabcdefg"),
        (2, "g", 10, 0, 365243),
    ]
    rows = run(
        features.previous_application_features,
        previous_application=(columns, *applications),
    )
    rates = {row[2]: row[3] for row in rows if row[:2] == (1, "prev_channel_type_rate")}
    assert rates == {"a": 2 / 8, **dict.fromkeys("bcdeg", 1 / 8)}
    actual = {row[:2]: row[3] for row in rows}
    assert [actual[n, "prev_app_credit_ratio_mean"] for n in (1, 2)] == [2, None]
    assert [actual[n, "prev_days_first_due_sum"] for n in (1, 2)] == [-24, 0]


def test_payment_behaviour_and_recent_windows(run):
    rows = run(features.installment_payment_behaviour, installments_payments=PAYMENTS)
    assert {row[0]: row[3:] for row in rows} == {
        1: (25, 0.75, 4, 0, 1),
        2: (-20, 1.2, 0, 3, 0),
        3: (None, None, None, None, 0),
        4: (-10, None, None, None, 0),
        5: (0, 1, 0, 0, 0),
    }
    assert sorted(run(features.recent_installment_windows)) == [
        (1, 90, 1, 1, 4, 4, 75),
        (1, 365, 2, 1 / 2, 2, 4, 195),
        (1, 730, 3, 1 / 3, 2, 4, 195),
    ]


def test_default_rate_by_late_payment_share(run):
    rows = run(
        exploration.default_rate_by_late_payment_share,
        installments_payments=PAYMENTS,
        application_train=("sk_id_curr target", (1, 1), (2, 0), (3, 0), (4, 1)),
    )
    assert index_by_key(rows) == {
        -1: (2, 1, 0.5, None),
        0: (1, 0, 0, 0),
        4: (1, 1, 1, 1 / 3),
    }


def test_history_coverage_and_key_integrity(run):
    rows = run(
        quality.history_coverage,
        application_train=("sk_id_curr target", (1, 1), (2, 0), (3, 0), (4, 0)),
        new_applications=("sk_id_curr", (5,), (5,)),
        bureau=(
            "sk_id_bureau sk_id_curr",
            (1, 1),
            (1, 1),
            (1, 2),
            (2, 5),
            (3, 6),
            (4, None),
        ),
        bureau_balance=("sk_id_bureau", (1,), (2,), (3,), (3,), (9,)),
    )
    coverage = index_by_key(rows)
    key_integrity = index_by_key(run(quality.key_integrity_check))
    assert coverage["bureau"] == (2, 0.5, 0.5, 0, 6, 2)
    assert coverage["bureau_balance"] == (2, 0.5, 0.5, 0, 5, 3)
    assert coverage["pos_cash_balance"] == (0, 0, None, 0.25, 0, 0)
    assert key_integrity["application_train"] == ("sk_id_curr", 4, 0, 4, 1, True, 0)
    assert key_integrity["bureau"] == ("sk_id_curr", 6, 1, 4, 2, False, 1)
    assert key_integrity["bureau_balance"] == ("sk_id_bureau", 5, 0, 4, 2, False, 1)


def test_segment_default_rates_and_unseen_levels(run):
    segments = {"F": (100, 10), "M": (100, 30), "XNA": (100, 20), "f": (2, 0)}
    train_rows = [
        (level, int(n < n_defaults))
        for level, (size, n_defaults) in segments.items()
        for n in range(size)
    ]
    rows = run(
        exploration.segment_default_rates,
        application_train=("code_gender target", *train_rows),
        new_applications=(
            "code_gender flag_own_car",
            ("f", None),
            ("f", "Y"),
            ("F ", None),
        ),
    )
    assert index_by_key(row[1:] for row in rows) == {
        "M": (100, 0.3, True, 1),
        "F": (100, 0.1, False, 2),
    }
    assert sorted(run(quality.unseen_level_report)) == [
        ("code_gender", "F ", 1, 0, "unseen", True),
        ("code_gender", "f", 2, 2, "rare", True),
        ("flag_own_car", "Y", 1, 0, "unseen", False),
    ]


def test_amount_box_statistics(run):
    amounts = zip(
        [0, 10, 11, 12, 100, None], [0, 100, math.nan, None, None, None], strict=True
    )
    job = exploration.amount_box_statistics
    assert index_by_key(
        run(job, application_train=("amt_credit amt_income_total", *amounts))
    ) == {
        "amt_credit": (5, 10, 11, 12, 10, 12, 1, 1),
        "amt_income_total": approx((2, 24.75, 49.5, 74.25, 0, 99, 0, 0)),
    }


def test_housing_column_correlations_and_missingness(run):
    columns = "target apartments_avg apartments_medi apartments_mode"
    housing_rows = [
        (1, 0, 0, 1),
        (0, 0.5, 1, 1),
        (0, 1, 0.5, None),
        (1, 0.9, math.nan, None),
    ]
    job = exploration.redundant_housing_columns
    correlations = index_by_key(run(job, application_train=(columns, *housing_rows)), 2)
    assert len(correlations) == 153
    assert correlations["apartments_avg", "apartments_medi"] == (3, approx(0.5))
    assert correlations["apartments_avg", "apartments_mode"] == (2, None)
    missingness = index_by_key(run(exploration.missingness_vs_default))
    assert missingness["apartments_medi"] == (1, 25, 1, approx(1 / 3), 0.5)
    assert (
        missingness["code_gender"] == (4, 100, 0.5, None, 0.5)
        and "apartments_avg" not in missingness
    )


def test_decline_reasons_match_declined_applications(spark, run, tmp_path):
    def make_split_conditions(feature):
        return [
            {
                "feature": feature,
                "cut": 1,
                "below": False,
                "if_null": False,
                "share": 0.25,
            }
        ]

    leaves = [
        (1, 0, -1, []),
        (2, 1, 2, make_split_conditions("amt_credit")),
        (3, 2, 1, make_split_conditions("cnt_children")),
    ]
    rows = run(
        explanation.decline_reasons,
        saved_model=("leaf_id tree_no leaf_value tests", *leaves),
        new_applications=(
            "submission_id amt_credit cnt_children",
            (1, 5, 2),
            (2, 5, 0),
            (3, 0, 0),
        ),
        feature_glossary=("term meaning", ("amt_", "A sum.")),
    )
    assert sorted(rows) == [
        (1, 1, approx(0.880797), "amt_credit", 1.5, "A sum."),
        (1, 2, approx(0.880797), "cnt_children", 0.75, "—"),
        (2, 1, approx(0.731059), "amt_credit", 1.5, "A sum."),
    ]
    job_dirs = str(tmp_path), str(tmp_path / "out")
    save_operating_point(Store(spark, job_dirs[1]), 0.8, MisclassificationCosts(), {})
    declined_df = scoring.score_with_saved_model(spark, *job_dirs).where(
        "decision != 'approve'"
    )
    for result_df in (declined_df, explanation.decline_reasons(spark, *job_dirs)):
        assert {row.submission_id for row in result_df.collect()} == {1}
