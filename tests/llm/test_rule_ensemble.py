"""Tests for the rule ensemble's held-out accuracy and its recovery of a known rule."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.jobs import quality_scores
from riskloom.llm.rule_ensemble import (
    RuleSettings,
    fit_rules,
)
from tests.support import as_pandas, load, pairwise_auc


def test_job_is_accurate_on_held_out_labels(spark, small_dir):
    scores = as_pandas(quality_scores(spark, small_dir))
    assert (
        len(scores) == len(load(small_dir, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        crc32(str(n).encode()) % 3 == 1 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(load(small_dir, "labels").to_pandas())
    assert (holdout.predicted == holdout.quality).mean() > 0.97
    assert pairwise_auc(holdout.quality, holdout.score) > 0.97


def test_learns_conjunction_from_bounded_sample(spark):
    x, y, noise = np.random.default_rng(0).random((3, 2000))
    y_true = (x > 0.5) & (y <= 0.6)
    features_df = spark.createDataFrame(
        pa.table({"doc_id": range(2000), "x": x, "y": y, "noise": noise})
    )
    labels_df = spark.createDataFrame(
        pa.table({"doc_id": range(2000), "quality": y_true.astype(int)})
    )
    settings = RuleSettings(n_trees=8, max_depth=2, max_fit_rows=600, penalty=0.01)
    model = fit_rules(features_df, labels_df, settings)
    top_rule = max(model.weights, key=model.weights.get)
    assert "`x` >" in top_rule and "`y` <=" in top_rule
    scores = as_pandas(features_df.select(model.probability().alias("score"))).score
    assert ((scores >= 0.5) == y_true).mean() > 0.97
