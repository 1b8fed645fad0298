"""Decision thresholds, confusion matrices and misclassification costs.

A row is flagged for review if its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from riskloom.functions.scalars import flag, divide_or_zero
from riskloom.operators.ranking import SCORE, class_counts
from riskloom.sources.schemas import TARGET

APPROVE, REVIEW = "approve", "review/decline"
PROBABILITY = "probability_default"
DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are k / GRID_STEPS, for k from 1 to GRID_STEPS - 1.
GRID_STEPS = 100


@dataclass(frozen=True)
class MisclassificationCosts:
    """Relative costs of false negatives (lost principal) and false positives (lost margin)."""

    missed_default: float = 10
    wrong_decline: float = 1

    def total(self) -> Column:
        """Return the total misclassification cost from the ``fn`` and ``fp`` columns."""
        return self.missed_default * col("fn") + self.wrong_decline * col("fp")


def add_decision(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add a ``decision`` column by applying the threshold to ``probability_default``."""
    decision = when(col(PROBABILITY) >= threshold, REVIEW).otherwise(APPROVE)
    return scored_df.withColumn("decision", decision)


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates; loan default is the positive class."""
    flagged = col(SCORE) >= threshold
    defaulted = col(TARGET) == 1
    return [
        count_if(flagged & defaulted).alias("tp"),
        count_if(flagged & ~defaulted).alias("fp"),
        count_if(~flagged & defaulted).alias("fn"),
        count_if(~flagged & ~defaulted).alias("tn"),
    ]


def add_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts; each is 0 where undefined."""
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    return counts_df.withColumns(
        {
            "precision": divide_or_zero(tp, tp + fp),
            "recall": divide_or_zero(tp, tp + fn),
            "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix_cells(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return each group's four ``(actual, predicted)`` cells with row counts and group shares."""
    cell_labels = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cells = (
        expr(f"struct({actual} AS actual, {predicted} AS predicted, {name} AS n_rows)")
        for name, (actual, predicted) in cell_labels.items()
    )
    return (
        scored_df.groupBy(*group_cols)
        .agg(*confusion_counts(threshold), count("*").alias("n_group"))
        .select(*group_cols, inline(array(*cells)), "n_group")
        .withColumn("share", col("n_rows") / col("n_group"))
        .drop("n_group")
    )


def grid_step(score: Column) -> Column:
    """Return the number of grid thresholds at or below a probability.

    Flooring ``100 * score`` would put scores such as 0.29 in the wrong bin, because the
    floating-point product is slightly below 29.
    """
    nearest = floor(score * GRID_STEPS + 0.5)
    return least(
        nearest - flag(nearest / GRID_STEPS > score), lit(GRID_STEPS - 1)
    ).cast("int")


def grid_counts(
    scored_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each class per group and grid step ``k``, which is sufficient to select a threshold."""
    return scored_df.groupBy(*group_cols, grid_step(col(SCORE)).alias("k")).agg(
        *class_counts(), *extra_aggs
    )


def grid_confusion(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group and grid ``threshold`` from :func:`grid_counts` output."""
    k = col("k")

    def sum_counts(field: str, flagged: bool) -> Column:
        steps = F.filter("steps", lambda step: (step["k"] >= k) == flagged)
        return aggregate(
            steps, lit(0).cast("long"), lambda acc, step: acc + step[field]
        )

    return (
        counts_df.groupBy(*group_cols)
        .agg(collect_list(struct("k", "defaults", "repaid")).alias("steps"))
        .withColumn("k", explode(sequence(lit(1), lit(GRID_STEPS - 1))))
        .select(
            *group_cols,
            k,
            (k / GRID_STEPS).alias("threshold"),
            sum_counts("defaults", flagged=True).alias("tp"),
            sum_counts("repaid", flagged=True).alias("fp"),
            sum_counts("defaults", flagged=False).alias("fn"),
            sum_counts("repaid", flagged=False).alias("tn"),
        )
    )


def cost_sweep(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return :func:`grid_confusion` with costs; ``is_best`` marks the lowest min-cost threshold."""
    cost_window = Window.partitionBy(*group_cols).orderBy("cost", "k")
    return (
        grid_confusion(counts_df, group_cols)
        .withColumn("cost", costs.total())
        .withColumns(
            {
                "relative_cost": try_divide("cost", first("cost").over(cost_window)),
                "is_best": row_number().over(cost_window) == 1,
            }
        )
    )


def find_min_cost_threshold(
    scored_df: DataFrame, costs: MisclassificationCosts = MisclassificationCosts()
) -> float:
    """Return the grid threshold that minimizes cost, taking the lowest threshold on ties."""
    confusion_df = grid_confusion(grid_counts(scored_df, []), [])
    return confusion_df.orderBy(costs.total(), "k").first()["threshold"]


def cost_sensitivity(
    validation_df: DataFrame, test_df: DataFrame, cost_ratios: Sequence[int]
) -> DataFrame:
    """For each cost ratio, select a threshold on validation data and evaluate it on test data.

    Each ratio is used as the false negative cost ``cost_fn``; a false positive costs 1.
    """
    cost = col("cost_fn") * col("fn") + col("fp")
    best_thresholds_df = (
        grid_confusion(grid_counts(validation_df, []), [])
        .withColumn("cost_fn", explode(lit(list(cost_ratios))))
        .groupBy("cost_fn")
        .agg(
            min_by("k", struct(cost, "k")).alias("k"),
            F.min(cost).alias("validation_cost"),
        )
    )
    test_results_df = best_thresholds_df.join(
        grid_confusion(grid_counts(test_df, []), []), "k"
    ).select(
        "cost_fn",
        "threshold",
        "validation_cost",
        "tp",
        "fp",
        "fn",
        "tn",
        cost.alias("test_cost"),
    )
    return add_classification_metrics(test_results_df)
