"""Preprocessing as Spark ML pipeline stages, for use before any Spark ML estimator.

A ``Pipeline`` that starts with :func:`build_preprocessing_stages` can be saved, loaded and
cross-validated like any other, and each fit learns the preprocessing from its own training rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from riskloom.functions.columns import replace_nan_with_null
from riskloom.operators.cleaning import (
    APPLICATION_RATIOS,
    Ratio,
    add_ratios,
    clean_application_form,
)
from riskloom.operators.preparation import Preparation, fit_preparation, pack


class FormCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NaN and the application form's sentinel values with null."""

    flag_not_employed = Param(
        Params._dummy(), "flag_not_employed", "whether to add the 0/1 flag"
    )

    def __init__(self, flag_not_employed: bool = True):
        super().__init__()
        self._set(flag_not_employed=flag_not_employed)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_application_form(
            replace_nan_with_null(dataset), self.getOrDefault(self.flag_not_employed)
        )


class RatioFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ratio features whose source columns are present."""

    ratios = Param(
        Params._dummy(), "ratios", "the name, numerator and denominator of each ratio"
    )

    def __init__(self, ratios: Iterable[Ratio] = APPLICATION_RATIOS):
        super().__init__()
        self._set(ratios=[list(ratio) for ratio in ratios])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_ratios(
            dataset, (Ratio(*fields) for fields in self.getOrDefault(self.ratios))
        )


class PreparedInputs(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted preprocessing, replacing its input columns with a ``features`` vector."""

    learned = Param(Params._dummy(), "learned", "the fitted preparation as JSON")

    def __init__(self, preparation: Preparation = Preparation(())):
        super().__init__()
        self._set(learned=json.dumps(preparation.to_json()))

    @property
    def preparation(self) -> Preparation:
        return Preparation.from_json(json.loads(self.getOrDefault(self.learned)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preparation = self.preparation
        prepared_df = preparation.apply(
            pack(dataset, {*dataset.columns} - {*preparation.features()})
        )
        return prepared_df.withColumn("features", array_to_vector("inputs")).drop(
            "inputs"
        )


class InputPreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation, encoding and optional scaling for all columns except ids and the target."""

    scale = Param(Params._dummy(), "scale", "whether to standardise the numeric inputs")

    def __init__(self, scale: bool = True):
        super().__init__()
        self._set(scale=scale)

    def _fit(self, dataset: DataFrame) -> PreparedInputs:
        return PreparedInputs(
            fit_preparation(pack(dataset), self.getOrDefault(self.scale))
        )


def build_preprocessing_stages(scale: bool = True) -> list[Transformer | Estimator]:
    """Return the pipeline stages that transform raw applications into a ``features`` vector."""
    return [FormCleaner(), RatioFeatures(), InputPreparation(scale)]
