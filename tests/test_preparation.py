"""Preprocessing is fitted on training rows only and produces fixed-length feature vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col

from riskloom.models.stages import build_preprocessing_stages
from riskloom.operators.preparation import fit_preparation, fit_preparations, pack
from riskloom.operators.quantiles import series_quantiles
from riskloom.runtime import create_small_df
from riskloom.sources.catalog import Tables
from tests.support import collect_by_key, session_setting

FORM_SCHEMA = (
    "sk_id_curr bigint, gappy double, full int, empty double, job string, car string"
)


@pytest.fixture(scope="module")
def training(spark):
    amounts = [1.0, 2.0, 10.0, 20.0, float("nan")]
    jobs = ["rare", "edge", "edge", None, "Missing"]
    rows = [
        (n, amounts[n % 5], 7, None, jobs[n] if n < 5 else "usual", "Y")
        for n in range(200)
    ]
    return pack(create_small_df(spark, rows, FORM_SCHEMA))


@pytest.fixture(scope="module")
def fitted(training):
    return fit_preparation(training)


def test_imputation_and_encoding_use_training_statistics(spark, fitted):
    rows = [(1, None, None, 4.0, "unseen", "N"), (2, 3.0, 1, None, None, "Y")]
    new_df = create_small_df(spark, rows, FORM_SCHEMA)
    actual = collect_by_key(fitted.unscaled().apply(pack(new_df)), "sk_id_curr")
    assert dict(zip(fitted.names, zip(actual[1].inputs, actual[2].inputs))) == {
        "gappy": (6, 3),
        "full": (7, 1),
        "MISSING:gappy": (1, 0),
        "MISSING:empty": (0, 1),
        "job_Missing": (0, 1),
        "job_edge": (0, 0),
        "job_usual": (0, 0),
        "job_infrequent": (1, 0),
        "car_Y": (0, 1),
    }


def test_scaling_standardises_imputed_training_values(training, fitted):
    inputs = np.array([row.inputs for row in fitted.apply(training).collect()])[:, :4]
    np.testing.assert_allclose(inputs.mean(axis=0), 0, atol=1e-12)
    np.testing.assert_allclose(inputs.std(axis=0), [1, 0, 1, 0], atol=1e-12)


def test_fitting_subsets_together_matches_separate_fits(training):
    subsets = {"early": col("sk_id_curr") < 3, "late": col("sk_id_curr") >= 2}
    fits = fit_preparations(training, subsets)
    for name, condition in subsets.items():
        assert (
            fits[name].unscaled()
            == fit_preparation(training.where(condition)).unscaled()
        )


def test_errors_name_missing_and_unsupported_columns(spark, fitted):
    with pytest.raises(ValueError, match="'gappy', 'full'"):
        fitted.apply(pack(spark.range(1)))
    with pytest.raises(TypeError, match="today"):
        pack(spark.range(1).selectExpr("current_date() AS today"))


def test_preprocessing_stages_survive_pipeline_save_and_load(spark, tiny_dir, tmp_path):
    tables = Tables(spark, tiny_dir)
    path = str(tmp_path / "model")
    estimator = LogisticRegression(labelCol="target", regParam=1.0, maxIter=5)
    model = Pipeline(stages=[*build_preprocessing_stages(), estimator]).fit(
        tables["application_train"]
    )
    model.save(path)
    original, reloaded = (
        collect_by_key(m.transform(tables["new_applications"]), "submission_id")
        for m in (model, PipelineModel.load(path))
    )
    names = model.stages[2].preparation.names
    assert original == reloaded
    assert {len(row.features) for row in reloaded.values()} == {len(names)}
    assert {"credit_term", "days_employed_anom"} <= set(names) and "target" not in names


def test_series_quantiles_are_exact_across_arrow_batches(spark, small_slabs):
    exprs = [
        "randn(1)",
        "1 + rand(2) / 1e6",
        "double(id % 2)",
        "if(id % 3 = 0, -0D, id - 400D)",
    ]
    df = spark.range(0, 600, 1, 2).selectExpr(*exprs).toDF(*"abcd")

    def extract_series(batch):
        return [np.empty(0), *(column.to_numpy() for column in batch.columns)]

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        actual = collect_by_key(
            series_quantiles(df, extract_series, {"median": 0.5, "top": 0.9}), "at"
        )
    assert actual.keys() == {1, 2, 3, 4}
    for index, values in enumerate(np.array(df.collect()).T, start=1):
        assert actual[index][1:] == pytest.approx(
            (600, *np.quantile(values, [0.5, 0.9])), rel=1e-14
        )


@pytest.mark.parametrize("features", [None, ["gappy"], ["job"]])
def test_feed_values_match_preprocessed_inputs(spark, fitted, features):
    rows = [(1, None, 8, 3.0, "unseen", None), (2, 0.1, None, None, "edge", "Y")] * 150
    packed = pack(create_small_df(spark, rows, FORM_SCHEMA), only=features)
    selected = fitted.of_features(packed.numeric + packed.text)
    for preparation in (selected, selected.unscaled()):
        feed, table = preparation.feed(packed), preparation.add_inputs(packed).toArrow()
        values = feed.values(*(table[name].combine_chunks() for name in feed.columns))
        assert values.T.tolist() == table["inputs"].to_pylist()
