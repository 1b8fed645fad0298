"""Tuning and out-of-fold scoring: holdout performance and data leakage checks."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from riskloom.models.families import BOOSTED, SearchSpace
from riskloom.models.training import score_out_of_fold
from riskloom.operators.preparation import pack
from tests.support import collect_by_key, load, pairwise_auc

QUICK_SEARCH = {
    BOOSTED: SearchSpace({"n_trees": [10], "max_depth": [1, 2, 3]}, budget=2)
}


@pytest.fixture(scope="module")
def auc_floor(small_dir):
    """Return the midpoint between chance (0.5) and the AUC of `ext_source_2` alone."""
    pdf = load(small_dir, "application_train").to_pandas().dropna(subset="ext_source_2")
    return (pairwise_auc(pdf["target"], -pdf["ext_source_2"]) + 0.5) / 2


@pytest.fixture(scope="module")
def drawn(spark):
    return spark.range(0, 300, 1, 2).selectExpr(
        "id AS sk_id_curr",
        "array('train', 'train', 'validation', 'test')[id % 4] AS split",
        "if(id % 7 = 0, NULL, rand(1)) AS risk",
        "int(rand(2) < coalesce(risk, 0.5)) AS target",
    )


def test_out_of_fold_scoring_excludes_held_out_rows_from_training(drawn):
    def collect_scores(df):
        scores_df = score_out_of_fold(
            pack(df, ["split"]), BOOSTED, {"n_trees": 5}, 3, 42
        )
        return collect_by_key(scores_df.where("sk_id_curr != 0"), "sk_id_curr")

    baseline = collect_scores(drawn)
    perturbed = collect_scores(
        drawn.withColumn("risk", expr("if(sk_id_curr = 0, 1e6, risk)"))
    )
    outlier_fold = np.bincount([row.fold for row in baseline.values()]).argmin()
    assert {row.fold for key, row in baseline.items() if perturbed[key] != row} == {
        0,
        1,
        2,
    } - {outlier_fold}
