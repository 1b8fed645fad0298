"""Supported model families and their hyperparameter search spaces."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from riskloom.models.base import TrainingData, Model
from riskloom.models.boosting import BoostSettings, fit_boosted
from riskloom.models.forest import ForestModel, ForestSettings, fit_forest
from riskloom.models.linear import LinearModel, LinearSettings, fit_linear
from riskloom.models.trees import TreeEnsemble
from riskloom.sources.store import Store

LINEAR = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"

# Hyperparameters by name; omitted ones keep their defaults.
Params = Mapping[str, Any]


@dataclass(frozen=True)
class SearchSpace:
    """A hyperparameter grid and the maximum number of combinations to try."""

    grid: Mapping[str, Sequence]
    budget: int = 10

    def draw(self, seed: int) -> list[Params]:
        """Return all combinations if the budget allows, otherwise sample without replacement."""
        combinations = list(product(*self.grid.values()))
        if len(combinations) > self.budget:
            combinations = random.Random(seed).sample(combinations, self.budget)
        return [dict(zip(self.grid, values, strict=True)) for values in combinations]


@dataclass(frozen=True)
class ModelFamily:
    """Defines how to configure, fit and load one type of model."""

    settings: type
    fit: Callable[[TrainingData, Sequence, int], Sequence[Model]]
    load: Callable[[Store], Model]
    search: SearchSpace
    needs_scaling: bool = False


# Ordered from simplest to most flexible; ties in model selection go to the earlier entry.
MODEL_FAMILIES = {
    LINEAR: ModelFamily(
        LinearSettings,
        fit_linear,
        LinearModel.load,
        SearchSpace({"c": (0.01, 0.1, 1.0, 10.0)}, budget=4),
        needs_scaling=True,
    ),
    FOREST: ModelFamily(
        ForestSettings,
        fit_forest,
        ForestModel.load,
        SearchSpace(
            {
                "n_trees": (150, 200),
                "max_depth": (8, 12),
                "min_leaf_rows": (20, 50, 100),
                "inputs_per_split": ("sqrt", 0.3),
            },
            budget=6,
        ),
    ),
    BOOSTED: ModelFamily(
        BoostSettings,
        fit_boosted,
        TreeEnsemble.load,
        SearchSpace(
            {
                "max_depth": (3, 5, 7),
                "learning_rate": (0.03, 0.05, 0.1),
                "row_share": (0.7, 0.9, 1.0),
                "input_share": (0.7, 0.9, 1.0),
            },
            budget=10,
        ),
    ),
}


def get_model_family(name: str) -> ModelFamily:
    """Look up ``name`` in :data:`MODEL_FAMILIES`."""
    if name not in MODEL_FAMILIES:
        raise ValueError(f"Unknown model '{name}'; choose from {list(MODEL_FAMILIES)}")
    return MODEL_FAMILIES[name]


def needs_scaling(family_names: Sequence[str]) -> bool:
    """Return whether any of the given model families requires standardised inputs."""
    return any(get_model_family(name).needs_scaling for name in family_names)
