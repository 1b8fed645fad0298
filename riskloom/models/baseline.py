"""Interpretable linear baseline model trained on eight application features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.models.base import MissingClassError
from riskloom.models.families import LINEAR
from riskloom.models.linear import TIGHT_TOLERANCE
from riskloom.models.training import Scorer, fit_scorers
from riskloom.operators.preparation import (
    VALUE,
    ModelInput,
    Preparation,
    fit_preparation,
    pack_applications,
)
from riskloom.operators.sampling import DEFAULT_SEED

BASELINE_FEATURES = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "days_birth",
    "days_employed",
    "amt_credit",
    "amt_annuity",
    "region_rating_client",
)


def fit_baselines(labelled_df: DataFrame, c_values: Sequence[float]) -> list[Scorer]:
    """Fit one model on all rows per value of ``c``, or return an empty list if a class is missing.

    An all-null feature is kept as a constant, so its coefficient is 0.
    """
    packed = pack_applications(labelled_df, only=BASELINE_FEATURES)
    fitted = {spec.feature: spec for _, spec in fit_preparation(packed).numbered(VALUE)}
    inputs = (
        fitted.get(name, ModelInput(name, name, VALUE, 0.0))
        for name in BASELINE_FEATURES
    )
    candidates = [{"c": c, "tolerance": TIGHT_TOLERANCE} for c in c_values]
    try:
        return fit_scorers(
            LINEAR, candidates, Preparation(tuple(inputs)), packed, DEFAULT_SEED
        )
    except MissingClassError:
        return []
