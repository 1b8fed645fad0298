"""Probability calibration and reliability metrics.

Upweighting the rare default class improves a model's ranking but inflates its scores. A calibrator
fitted on labelled scores maps them back to default probabilities.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    when,
)

from riskloom.functions.aggregates import sum_or_zero
from riskloom.functions.scalars import count_at_or_below, flag, logistic, divide_or_zero
from riskloom.functions.sqltext import double_array_literal
from riskloom.models.linear import (
    TIGHT_TOLERANCE,
    LinearSettings,
    to_ml_vectors,
    fit_logistic,
)
from riskloom.operators.quantiles import LAST_POSITION, values_at_positions
from riskloom.operators.ranking import (
    SCORE,
    class_counts,
    is_probability,
    score_metrics,
    squared_error,
)
from riskloom.runtime import broadcast_if_small, checkpoint, parallel_map
from riskloom.sources.schemas import TARGET

RAW = "raw"
RELIABILITY_BINS = 10


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression, interpolated linearly between knots and constant outside their range."""

    method: ClassVar[str] = "isotonic"
    scores: Sequence[float]
    rates: Sequence[float]

    @classmethod
    def fit(cls, counts_df: DataFrame) -> IsotonicCalibrator | None:
        """Fit on the output of :func:`count_outcomes_by_score`; return None if it is empty.

        Spark ML pools adjacent violators in one task per score range, then merges only the pools.
        """
        n_rows = col("defaults") + col("repaid")
        weighted_df = counts_df.withColumns(
            {"label": col("defaults") / n_rows, "weight": n_rows}
        )
        if weighted_df.isEmpty():
            return None
        model = IsotonicRegression(featuresCol=SCORE, weightCol="weight").fit(
            weighted_df
        )
        rates = model.predictions.toArray().clip(0, 1)
        return cls(model.boundaries.toArray().tolist(), rates.tolist())

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the calibrated ``score`` as ``output_col``, or null where scoring failed."""
        score = col(SCORE)
        knot_idx = col("_knots_passed")

        def get_segment_bounds(knots: Sequence[float]) -> tuple[Column, Column]:
            padded = double_array_literal([knots[0], *knots, knots[-1]])
            return padded[knot_idx], padded[knot_idx + 1]

        (start, end), (low, high) = get_segment_bounds(self.scores), get_segment_bounds(
            self.rates
        )
        interpolated = least(
            low + (high - low) * divide_or_zero(score - start, end - start), high
        )
        return (
            df.withColumn("_knots_passed", count_at_or_below(self.scores, score))
            .withColumn(output_col, when(is_probability(score), interpolated))
            .drop("_knots_passed")
        )


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Platt scaling (Platt, 1999) of the raw score, with light regularization on the slope."""

    method: ClassVar[str] = "sigmoid"
    slope: float
    intercept: float

    @classmethod
    def fit(cls, counts_df: DataFrame) -> SigmoidCalibrator | None:
        """Fit on the output of :func:`count_outcomes_by_score`; return None if a class is missing."""
        class_sizes = counts_df.agg(
            sum_or_zero("repaid"), sum_or_zero("defaults")
        ).first()
        if not all(class_sizes):
            return None
        label_and_weight = posexplode(array("repaid", "defaults")).alias(
            TARGET, "weight"
        )
        weighted_df = counts_df.select(
            array(SCORE).alias("inputs"), label_and_weight
        ).where("weight > 0")
        settings = LinearSettings(tolerance=TIGHT_TOLERANCE)
        (slope,), intercept = fit_logistic(
            to_ml_vectors(weighted_df), sum(class_sizes), settings
        )
        return cls(slope, intercept)

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the calibrated ``score`` as ``output_col``, or null where scoring failed."""
        score = col(SCORE)
        calibrated = logistic(self.slope * score + self.intercept)
        return df.withColumn(output_col, when(is_probability(score), calibrated))


Calibrator = IsotonicCalibrator | SigmoidCalibrator
# Order matters: if two calibrators fit equally well, the first is selected.
CALIBRATOR_TYPES = {cls.method: cls for cls in (IsotonicCalibrator, SigmoidCalibrator)}


@dataclass(frozen=True)
class Calibration:
    """The successfully fitted calibrators and their in-sample Brier scores."""

    maps: Mapping[str, Calibrator]
    fit_errors: Mapping[str, float | None]

    @classmethod
    def fit(cls, scores_df: DataFrame) -> Calibration:
        """Fit every calibrator type on out-of-sample scores."""
        counts_df = count_outcomes_by_score(scores_df)
        results = parallel_map(
            scores_df.sparkSession,
            lambda calibrator_cls: calibrator_cls.fit(counts_df),
            CALIBRATOR_TYPES.values(),
        )
        calibrators = {
            calibrator.method: calibrator for calibrator in results if calibrator
        }
        brier_exprs = (
            _brier_score(col(method)).alias(method)
            for method in (RAW, *CALIBRATOR_TYPES)
        )
        return cls(
            calibrators,
            _add_calibrated_scores(counts_df, calibrators)
            .agg(*brier_exprs)
            .first()
            .asDict(),
        )

    @property
    def method(self) -> str | None:
        """The calibration method with the lowest Brier score, ignoring floating-point noise."""
        return min(
            self.maps,
            key=lambda method: round(self.fit_errors[method], 14),
            default=None,
        )

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Apply the best calibrator to ``score`` and add the result as ``output_col``."""
        return apply_calibrator(self.maps.get(self.method), df, output_col)

    def versions(self, scores_df: DataFrame) -> DataFrame:
        """Unpivot the raw and calibrated scores into ``(method, target, score)`` rows."""
        return _add_calibrated_scores(scores_df, self.maps).unpivot(
            TARGET, [RAW, *self.maps], "method", SCORE
        )

    def effect(self, scores_df: DataFrame) -> DataFrame:
        """Compute each method's Brier score, mean score, default rate and ROC-AUC on held-out data.

        Scores are rounded to nine decimals for ranking, so those on a calibrator's flat segment tie.
        """
        unpivoted_df = self.versions(scores_df)
        score = col(SCORE)
        ranking_df = score_metrics(
            unpivoted_df.withColumn(SCORE, F.round(score, 9)), ["method"]
        )
        means_df = unpivoted_df.groupBy("method").agg(
            avg(squared_error()).alias("test_brier"),
            avg(score).alias("test_mean"),
            avg(TARGET).alias("test_default_rate"),
        )
        return means_df.join(
            ranking_df.selectExpr("method", "roc_auc AS test_roc_auc"), "method"
        )

    def to_json(self) -> dict:
        return {"method": self.method, **asdict(self)}

    @classmethod
    def from_json(cls, data: Mapping) -> Calibration:
        calibrators = {
            method: CALIBRATOR_TYPES[method](**fields)
            for method, fields in data["maps"].items()
        }
        return cls(calibrators, data["fit_errors"])


def count_outcomes_by_score(scores_df: DataFrame) -> DataFrame:
    """Count ``defaults`` and ``repaid`` per distinct score, so frequent scores don't cause skew."""
    return checkpoint(scores_df.groupBy(SCORE).agg(*class_counts()))


def apply_calibrator(
    calibrator: Calibrator | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Apply the calibrator, or add a null column if none could be fitted."""
    if calibrator is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    return calibrator.apply(df, output_col)


def reliability_bins(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean score and default rate per group and score decile; ties share a bin."""
    edge_positions = {
        f"edge_{n}": expr(f"{n} * {LAST_POSITION} div {RELIABILITY_BINS}")
        for n in range(1, RELIABILITY_BINS)
    }
    edges_df = values_at_positions(
        scores_df.withColumnRenamed(SCORE, "value"), group_cols, edge_positions
    )
    bin_number = sum((flag(col(edge) < col(SCORE)) for edge in edge_positions), lit(1))
    return (
        scores_df.join(broadcast_if_small(edges_df), list(group_cols))
        .groupBy(*group_cols, bin_number.alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg(SCORE).alias("mean_score"),
            avg(TARGET).alias("default_rate"),
        )
    )


def _add_calibrated_scores(
    df: DataFrame, calibrators: Mapping[str, Calibrator]
) -> DataFrame:
    for method in CALIBRATOR_TYPES:
        df = apply_calibrator(calibrators.get(method), df, method)
    return df.withColumn(RAW, col(SCORE))


def _brier_score(probability: Column) -> Column:
    defaults = col("defaults")
    repaid = col("repaid")
    squared_errors = defaults * F.pow(1 - probability, 2) + repaid * F.pow(
        probability, 2
    )
    return F.sum(squared_errors) / F.sum(defaults + repaid)
