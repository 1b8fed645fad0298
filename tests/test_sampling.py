"""Splits, folds and samples have exact sizes and are independent of partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.operators.sampling import (
    SplitPlan,
    assign_splits,
    validate_splits,
    summarize_splits,
)
from riskloom.plans import splits
from tests.support import as_pandas, collect_by_key, physical_plan


def make_labelled_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id AS sk_id_curr", "int(id % 12 = 0) AS target"
    )


def assert_proportional(sample, population):
    for label, size in population["target"].value_counts().items():
        assert (
            abs(
                (sample["target"] == label).sum() - size * len(sample) / len(population)
            )
            < 1
        )


@pytest.mark.parametrize("n_rows", [0, 1, 20, 340, 100_001])
def test_split_sizes_are_exact(spark, n_rows):
    pdf = as_pandas(assign_splits(make_labelled_df(spark, n_rows)))
    test = pdf[pdf["split"] == "test"]
    train_val = pdf[pdf["split"] != "test"]
    validation = train_val[train_val["split"] == "validation"]
    assert sorted(pdf["sk_id_curr"]) == list(range(n_rows))
    assert len(test) == math.ceil(3 * n_rows / 20)
    assert len(validation) == math.ceil(3 * len(train_val) / 17)
    assert_proportional(test, pdf)
    assert_proportional(validation, train_val)


def test_split_depends_on_seed_not_partitioning(spark):
    labelled_df = make_labelled_df(spark, 500)
    baseline = collect_by_key(assign_splits(labelled_df), "sk_id_curr")
    assert collect_by_key(assign_splits(labelled_df, seed=1), "sk_id_curr") != baseline
    assert (
        collect_by_key(assign_splits(labelled_df.repartition(7)), "sk_id_curr")
        == baseline
    )


def test_fold_and_sample_assignments_avoid_shuffles(spark, tiny_dir):
    for job in (
        splits.stratified_folds,
        splits.tuning_subsample,
        splits.explanation_sample,
    ):
        assert "Exchange" not in physical_plan(job(spark, tiny_dir))


def test_stored_split_follows_plan_and_is_independent_of_id_order(spark, small_dir):
    plan = SplitPlan(test=0.5, validation=0.1, stratify=False)
    pdf = as_pandas(splits.stratified_split(spark, small_dir, plan=plan)).sort_values(
        "sk_id_curr"
    )
    assert pdf["split"].value_counts().to_dict() == {
        "test": 1000,
        "train": 800,
        "validation": 200,
    }
    is_test = (pdf["split"] == "test").to_numpy()
    assert abs(np.corrcoef(is_test, np.arange(len(pdf)))[0, 1]) < 0.08
    assert abs(np.corrcoef(is_test[1:], is_test[:-1])[0, 1]) < 0.08


def test_invalid_splits_and_plans_are_rejected(spark):
    labelled_df = make_labelled_df(spark, 30)
    with pytest.raises(ValueError, match="not in exactly one split"):
        validate_splits(assign_splits(labelled_df).where("sk_id_curr > 0"), labelled_df)
    with pytest.raises(ValueError, match="filled and unique"):
        summarize_splits(assign_splits(labelled_df.union(labelled_df)))
    with pytest.raises(ValueError, match="no 'target' column"):
        assign_splits(labelled_df.drop("target"))
    with pytest.raises(ValueError, match="leave rows to train on"):
        SplitPlan(test=0.5, validation=0.5)


def test_fold_sizes_are_balanced_overall_and_per_class(spark, rough_dir):
    pdf = as_pandas(splits.stratified_folds(spark, rough_dir))
    for column, n_folds in splits.FOLDS.items():
        for subset in (pdf, pdf[pdf["target"] == 0], pdf[pdf["target"] == 1]):
            sizes = np.bincount(subset[column])
            assert len(sizes) == n_folds and np.ptp(sizes) <= 1


def test_sample_sizes_are_exact_regardless_of_file_layout(spark, small_dir, rough_dir):
    samples = dict(
        iter(
            as_pandas(splits.tuning_subsample(spark, rough_dir)).groupby("sample_size")
        )
    )
    assert {size: pdf["sk_id_curr"].nunique() for size, pdf in samples.items()} == {
        1_000: 1_000,
        50_000: 2_000,
    }
    assert_proportional(samples[1_000], samples[50_000])
    single_file_sample, multi_file_sample = (
        sorted(
            splits.explanation_sample(spark, data_dir)
            .where("sample_size = 100")
            .collect()
        )
        for data_dir in (small_dir, rough_dir)
    )
    assert (
        single_file_sample == multi_file_sample and len(set(single_file_sample)) == 100
    )
