"""Model training, hyperparameter tuning and model selection without data leakage.

Preprocessing is part of training, so it is fitted separately for every fold and every refit.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, lit, posexplode

from riskloom.config import RunConfig
from riskloom.models.base import BinEdges, TrainingData, MissingClassError, Model
from riskloom.models.binning import find_fold_bin_edges
from riskloom.models.families import (
    BOOSTED,
    MODEL_FAMILIES,
    LINEAR,
    Params,
    get_model_family,
    needs_scaling,
)
from riskloom.models.trees import TreeEnsemble, score_ensembles
from riskloom.operators.preparation import (
    Packed,
    Preparation,
    fit_preparation,
    fit_preparations,
)
from riskloom.operators.ranking import SCORE, score_metrics
from riskloom.operators.reshape import union_frames
from riskloom.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    fold_column,
    sample_membership_flags,
    in_split,
)
from riskloom.runtime import checkpoint, parallel_map, run_in_parallel
from riskloom.sources.schemas import APPLICANT, TARGET

# The more interpretable linear model stays viable if its validation ROC-AUC gap is below this.
ROC_AUC_TOLERANCE = 0.01
# Each task loads every candidate model, so it needs about this many rows to amortize the cost.
ROWS_PER_SCORING_TASK = 3_000


@dataclass(frozen=True)
class Scorer:
    """A trained model of family ``kind``, bundled with its fitted preprocessing."""

    kind: str
    params: Params
    preparation: Preparation
    model: Model
    default_weight: float

    def inputs(self, packed: Packed) -> DataFrame:
        """Return the passthrough columns and the model ``inputs``, preprocessed in batches."""
        batch_input = self.preparation.feed(packed)
        return batch_input.add_inputs(packed.rows).drop(*batch_input.columns)

    def score(self, packed: Packed) -> DataFrame:
        """Return the passthrough columns and the uncalibrated ``score``."""
        if isinstance(self.model, TreeEnsemble):
            batch_input = self.preparation.feed(packed)
            return self.model.score(packed.rows, SCORE, batch_input).drop(
                *batch_input.columns
            )
        return self.model.score(self.inputs(packed), SCORE).drop("inputs")


@dataclass(frozen=True)
class Trial:
    """Per-fold ROC-AUC and tuning metric for one hyperparameter set on the tuning sample."""

    params: Params
    fold_aucs: Sequence[float]
    fold_scores: Sequence[float]
    n_rows: int

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)

    @property
    def mean_score(self) -> float:
        return fmean(self.fold_scores)


@dataclass(frozen=True)
class TunedModel:
    """Results for a model family refitted on the full training split with its best parameters."""

    model: str
    best_params: Params
    cv_roc_auc: float | None
    val_roc_auc: float
    val_average_precision: float
    refit_seconds: float

    @property
    def measures(self) -> tuple[float | None, float, float]:
        return self.cv_roc_auc, self.val_roc_auc, self.val_average_precision


@dataclass(frozen=True)
class ModelSelection:
    """Model comparison results, with the best model refitted on training and validation data."""

    trials: Mapping[str, Sequence[Trial]]
    contenders: Sequence[TunedModel]
    winner: TunedModel
    scorer: Scorer

    @property
    def linear_is_close(self) -> bool:
        """Whether the linear model was not selected but is within ``ROC_AUC_TOLERANCE``."""
        linear_models = (
            c for c in self.contenders if c.model == LINEAR and c is not self.winner
        )
        return any(
            self.winner.val_roc_auc - c.val_roc_auc < ROC_AUC_TOLERANCE
            for c in linear_models
        )


def fit_scorers(
    family_name: str,
    candidates: Sequence[Params],
    preparation: Preparation,
    training: Packed,
    seed: int,
    n_fits: int = 1,
    bin_edges: BinEdges | None = None,
) -> list[Scorer]:
    """Fit one model per candidate parameter set on the data ``preparation`` was fitted on.

    ``n_fits`` is the number of concurrent calls to this function. ``bin_edges`` optionally
    supplies precomputed bin edges for the training features.
    """
    family = get_model_family(family_name)
    preparation = preparation if family.needs_scaling else preparation.unscaled()
    batch_input = preparation.feed(training)
    train_data = TrainingData.count(
        batch_input.add_inputs(training.rows), preparation.names, batch_input
    )
    if not train_data.has_both_classes:
        raise MissingClassError("The training rows")
    settings = [family.settings(**params) for params in candidates]
    models = family.fit(
        replace(train_data, n_fits=n_fits, cuts=bin_edges), settings, seed
    )
    return [
        Scorer(family_name, params, preparation, model, train_data.default_weight)
        for params, model in zip(candidates, models, strict=True)
    ]


def fit_scorer(
    family_name: str,
    params: Params,
    preparation: Preparation,
    training: Packed,
    seed: int,
    n_fits: int = 1,
    bin_edges: BinEdges | None = None,
) -> Scorer:
    """Fit a model for a single parameter set. See :func:`fit_scorers`."""
    return fit_scorers(
        family_name, [params], preparation, training, seed, n_fits, bin_edges
    )[0]


def measure(scorer: Scorer, held_out: Packed) -> Row:
    """Compute exact ranking metrics for a scorer on a single held-out split."""
    metrics = score_metrics(scorer.score(held_out), ["split"]).first()
    if metrics is None or metrics.roc_auc is None:
        raise MissingClassError("The held-out rows")
    return metrics


def cross_validate(
    training: Packed, family_names: Sequence[str], config: RunConfig
) -> dict[str, list[Trial]]:
    """Cross-validate each family's candidates on the same stratified folds of a training sample."""
    sample, spark = _sample_for_tuning(training, config), training.rows.sparkSession
    sample, preparations = _prepare_folds(
        sample, family_names, config.tune_folds, config.seed
    )
    n_scoring_tasks = (
        sample.rows.count() // (config.tune_folds * ROWS_PER_SCORING_TASK) + 1
    )

    def fit_and_score_fold(job: tuple[str, int]) -> DataFrame:
        family_name, fold = job
        candidates = config.candidates(family_name)
        train_folds = sample.where(col("fold") != fold)
        scorers = fit_scorers(
            family_name, candidates, preparations[fold], train_folds, config.seed
        )
        held_out_df = sample.rows.where(col("fold") == fold).repartition(
            n_scoring_tasks, APPLICANT
        )
        scored_df = _score_candidates(scorers, replace(sample, rows=held_out_df))
        exploded_scores = posexplode("scores").alias("candidate", SCORE)
        return checkpoint(
            scored_df.select(
                lit(family_name).alias("kind"), "fold", TARGET, exploded_scores
            )
        )

    scores_df = union_frames(
        parallel_map(spark, fit_and_score_fold, product(family_names, preparations))
    )
    metrics_df = score_metrics(scores_df, ["kind", "candidate", "fold"]).dropna(
        subset="roc_auc"
    )
    results = {(row.kind, row.candidate, row.fold): row for row in metrics_df.collect()}

    def build_trial(family_name: str, candidate_idx: int, params: Params) -> Trial:
        fold_metrics = [
            results.get((family_name, candidate_idx, fold)) for fold in preparations
        ]
        if None in fold_metrics:
            raise MissingClassError("Every tuning fold")
        aucs, scores = (
            [row[name] for row in fold_metrics]
            for name in ("roc_auc", config.tune_metric)
        )
        return Trial(params, aucs, scores, sum(row.n_rows for row in fold_metrics))

    return {
        f: [build_trial(f, *item) for item in enumerate(config.candidates(f))]
        for f in family_names
    }


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean tuning metric, taking the first on ties."""
    return max(trials, key=lambda trial: trial.mean_score)


def select_model(labelled: Packed, config: RunConfig) -> ModelSelection:
    """Tune each model family on the training split, compare on validation and refit the best.

    A family with a single candidate skips tuning, so it has no cross-validated ROC-AUC.
    """
    spark = labelled.rows.sparkSession
    family_names = [name for name in MODEL_FAMILIES if name in config.compare]
    split_filters = {"comparison": in_split(TRAIN), "final": ~in_split(TEST)}
    training = labelled.where(split_filters["comparison"])
    tunable_families = [
        name for name in family_names if len(config.candidates(name)) > 1
    ]
    trials, preparations = run_in_parallel(
        spark,
        lambda: (
            cross_validate(training, tunable_families, config)
            if tunable_families
            else {}
        ),
        lambda: fit_preparations(labelled, split_filters, needs_scaling(family_names)),
    )

    def refit_and_evaluate(family_name: str) -> TunedModel:
        params = config.candidates(family_name)[0]
        cv_auc = None
        start_time = time.monotonic()
        if family_name in trials:
            best = best_trial(trials[family_name])
            params, cv_auc = best.params, best.mean_auc
        scorer = fit_scorer(
            family_name, params, preparations["comparison"], training, config.seed
        )
        elapsed = time.monotonic() - start_time
        metrics = measure(scorer, labelled.where(in_split(VALIDATION)))
        return TunedModel(
            family_name,
            params,
            cv_auc,
            metrics.roc_auc,
            metrics.average_precision,
            elapsed,
        )

    tuned_models = parallel_map(spark, refit_and_evaluate, family_names)
    selected = max(tuned_models, key=lambda model: model.val_roc_auc)
    train_val = labelled.where(split_filters["final"])
    scorer = fit_scorer(
        selected.model,
        selected.best_params,
        preparations["final"],
        train_val,
        config.seed,
    )
    return ModelSelection(trials, tuned_models, selected, scorer)


def score_out_of_fold(
    labelled: Packed, family_name: str, params: Params, n_folds: int, seed: int
) -> DataFrame:
    """Return each row's ``fold`` and its ``score`` from a model fitted on the other folds."""
    cv_data, preparations = _prepare_folds(labelled, [family_name], n_folds, seed)
    bin_edges = (
        find_fold_bin_edges(cv_data, preparations) if family_name == BOOSTED else {}
    )

    def fit_and_score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        train_folds = cv_data.where(~is_held_out)
        scorer = fit_scorer(
            family_name,
            params,
            preparations[fold],
            train_folds,
            seed,
            n_folds,
            bin_edges.get(fold),
        )
        return checkpoint(scorer.score(cv_data.where(is_held_out)))

    return union_frames(
        parallel_map(labelled.rows.sparkSession, fit_and_score_fold, preparations)
    )


def evaluate_feature_sets(
    labelled: Packed,
    feature_sets: Sequence[Sequence[str]],
    family_name: str,
    params: Params,
    seed: int,
) -> list[float]:
    """Return the validation ROC-AUC for each feature set, using the same model configuration."""
    training = labelled.where(in_split(TRAIN))
    preparation = fit_preparation(training, needs_scaling([family_name]))

    def compute_validation_auc(features: Sequence[str]) -> float:
        scorer = fit_scorer(
            family_name, params, preparation.of_features(set(features)), training, seed
        )
        return measure(scorer, labelled.where(in_split(VALIDATION))).roc_auc

    return parallel_map(
        labelled.rows.sparkSession, compute_validation_auc, feature_sets
    )


def _score_candidates(scorers: Sequence[Scorer], packed: Packed) -> DataFrame:
    """Add a ``scores`` array column. All scorers must share a model family and preprocessing."""
    models = [scorer.model for scorer in scorers]
    if isinstance(models[0], TreeEnsemble):
        return score_ensembles(models, packed.rows, scorers[0].preparation.feed(packed))
    df = scorers[0].inputs(packed)
    score_cols = [f"score_{i}" for i in range(len(models))]
    for score_col, model in zip(score_cols, models, strict=True):
        df = model.score(df, score_col)
    return df.withColumn("scores", array(*score_cols))


def _sample_for_tuning(training: Packed, config: RunConfig) -> Packed:
    """Draw the tuning sample and compact its partitions so repeated fits avoid a full scan."""
    if not 0 < config.tune_rows < training.rows.count():
        return training
    (is_sampled,) = sample_membership_flags(
        training.rows, [config.tune_rows], True, config.seed
    )
    return replace(
        training, rows=training.rows.where(is_sampled).hint("rebalance")
    ).checkpointed()


def _prepare_folds(
    labelled: Packed, family_names: Sequence[str], n_folds: int, seed: int
) -> tuple[Packed, Mapping[int, Preparation]]:
    """Add a ``fold`` column and fit each fold's preprocessing on the remaining folds."""
    cv_data = labelled.with_column("fold", fold_column(labelled.rows, n_folds, seed))
    train_filters = {fold: col("fold") != fold for fold in range(n_folds)}
    return cv_data, fit_preparations(
        cv_data, train_filters, needs_scaling(family_names)
    )
