"""Linear baseline: class-balanced, L2-regularised logistic regression, trained with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, transform, zip_with

from riskloom.functions.scalars import flag, logistic
from riskloom.functions.sqltext import double_array_literal
from riskloom.models.base import TrainingData
from riskloom.runtime import checkpoint, parallel_map
from riskloom.sources.schemas import TARGET
from riskloom.sources.store import Store

# Tolerance for fits whose coefficients are reported, rather than only used for ranking.
TIGHT_TOLERANCE = 1e-7
# Such a fit fails to converge if any component of the mean loss gradient exceeds this magnitude.
MAX_TIGHT_GRADIENT = 1e-5
# The solver runs hundreds of short iterations, so scheduling overhead would dominate smaller tasks.
TASK_CELLS = 16_000_000


@dataclass(frozen=True)
class LinearSettings:
    """``c`` is the inverse L2 strength: the objective is ``c * sum(loss) + ||w||^2 / 2``."""

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients, and the training feature means used as the attribution baseline."""

    names: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    means: Sequence[float]

    def margin(self) -> Column:
        """Return the log-odds of default."""
        terms = zip_with(
            "inputs", double_array_literal(self.coefficients), lambda x, coef: x * coef
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, logistic(self.margin()))

    def attributions(self, df: DataFrame) -> DataFrame:
        coefficients = double_array_literal(self.coefficients)
        means = double_array_literal(self.means)
        mean_contribution = sum(
            coef * mean
            for coef, mean in zip(self.coefficients, self.means, strict=True)
        )
        return df.withColumns(
            {
                "attributions": transform(
                    "inputs", lambda x, i: coefficients[i] * (x - means[i])
                ),
                "base_value": lit(self.intercept + mean_contribution),
            }
        )

    def gains(self) -> list[float]:
        return [abs(coefficient) for coefficient in self.coefficients]

    def save(self, store: Store) -> None:
        store.document("coefficients").write(asdict(self))

    @classmethod
    def load(cls, store: Store) -> LinearModel:
        return cls(**store.document("coefficients").read())


def to_ml_vectors(weighted_df: DataFrame) -> DataFrame:
    """Convert ``(inputs, target, weight)`` rows to Spark ML's ``(features, label, weight)``.

    The result is checkpointed so that an estimator's many jobs don't each carry the full lineage.
    """
    label = flag(col(TARGET) == 1).cast("double").alias("label")
    return checkpoint(
        weighted_df.select(array_to_vector("inputs").alias("features"), label, "weight")
    )


def fit_logistic(
    vectors_df: DataFrame, total_weight: float, settings: LinearSettings
) -> tuple[list[float], float]:
    """Fit a logistic regression and return its coefficients and unpenalised intercept.

    Spark ML minimises the mean loss, not the sum, so the penalty is divided by the total weight.
    """
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / (settings.c * total_weight),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    ).fit(vectors_df)
    coefficients = model.coefficients.toArray().tolist()
    if settings.tolerance <= TIGHT_TOLERANCE:
        weighted_error = col("weight") * (
            vector_to_array("probability")[1] - col("label")
        )
        inputs = vector_to_array("features")
        coef_gradients = (
            F.sum(weighted_error * inputs[i]) + coef / settings.c
            for i, coef in enumerate(coefficients)
        )
        gradient = (
            model.transform(vectors_df)
            .agg(F.sum(weighted_error), *coef_gradients)
            .first()
        )
        if max(map(abs, gradient)) > MAX_TIGHT_GRADIENT * total_weight:
            raise ArithmeticError(
                f"Logistic regression did not converge with {settings}"
            )
    return coefficients, model.intercept


def fit_linear(
    examples: TrainingData, candidates: Sequence[LinearSettings], seed: int
) -> list[LinearModel]:
    """Fit one model per candidate. The optimum is unique, so ``seed`` is unused."""
    vectors_df = to_ml_vectors(examples.balanced()).coalesce(
        examples.tasks_of(TASK_CELLS)
    )
    means = (
        vectors_df.agg(Summarizer.mean(col("features"))).first()[0].toArray().tolist()
    )

    def fit_candidate(settings: LinearSettings) -> LinearModel:
        return LinearModel(
            examples.names, *fit_logistic(vectors_df, examples.n_rows, settings), means
        )

    return parallel_map(vectors_df.sparkSession, fit_candidate, candidates)
