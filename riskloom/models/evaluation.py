"""Select the operating threshold on the validation set and evaluate it on the test set."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from riskloom.functions.sqltext import typed_literal
from riskloom.operators.decisions import (
    DEFAULT_THRESHOLD,
    MisclassificationCosts,
    add_classification_metrics,
    confusion_matrix_cells,
    confusion_counts,
    cost_sweep,
    grid_counts,
)
from riskloom.operators.distributions import histogram
from riskloom.operators.ranking import (
    SCORE,
    curve_metrics,
    precision_recall,
    roc_points,
    score_curve,
)
from riskloom.operators.sampling import TEST, VALIDATION, in_split
from riskloom.runtime import create_small_df
from riskloom.sources.schemas import TARGET
from riskloom.sources.store import Store

COST_OPTIMAL = "cost_optimal"
BASE_RATE = "base_rate"
TEST_METRICS_SCHEMA = (
    "rule string, threshold double, tp bigint, fp bigint, fn bigint, tn bigint, precision double, "
    "recall double, f1 double, roc_auc double, average_precision double, brier double"
)


def save_operating_point(
    store: Store,
    threshold: float,
    costs: MisclassificationCosts,
    test_metrics: Mapping,
    model: str = "",
) -> None:
    """Save the scoring threshold for ``model``, with its cost assumptions and test metrics."""
    store.document("operating_point").write(
        {
            "model": model,
            "threshold": threshold,
            "costs": asdict(costs),
            "chosen_on": VALIDATION,
            "test_metrics": dict(test_metrics),
        }
    )


def load_operating_threshold(
    store: Store, model: str = "", default: float = DEFAULT_THRESHOLD
) -> float:
    """Return the saved threshold, or ``default`` if it is missing or belongs to another model."""
    point = store.document("operating_point").read()
    return point["threshold"] if point and point["model"] == model else default


def score_histograms(scores_df: DataFrame) -> DataFrame:
    """Compute a score histogram for each class."""
    return histogram(scores_df.withColumnRenamed(SCORE, "value"), [TARGET])


def evaluate_scores(
    scores_df: DataFrame, costs: MisclassificationCosts, store: Store, model: str = ""
) -> DataFrame:
    """Save the held-out scores, test curves and operating point, and return the test metrics.

    ``scores_df`` must have ``split``, ``target`` and ``score`` columns. Metrics are reported at two
    thresholds: the cost-optimal one and the validation default rate, which is the natural choice
    when both classes are weighted equally. Returns an empty DataFrame if the validation or test
    split is empty.
    """
    held_out_df = scores_df.where(in_split(VALIDATION) | in_split(TEST))
    held_out_df = store.table("held_out_scores").replace(held_out_df)
    group_cols = ["split"]
    test_df = held_out_df.where(in_split(TEST))
    cost_curve_df = store.table("cost_curve").replace(
        cost_sweep(grid_counts(held_out_df, group_cols), group_cols, costs)
    )
    best_by_split = {row.split: row for row in cost_curve_df.where("is_best").collect()}
    if len(best_by_split) < 2:
        return create_small_df(store.spark, [], TEST_METRICS_SCHEMA)

    best = best_by_split[VALIDATION]
    base_rate = (best.tp + best.fn) / (best.tp + best.fp + best.fn + best.tn)
    thresholds = typed_literal(
        {COST_OPTIMAL: best.threshold, BASE_RATE: base_rate}, "map<string, double>"
    )
    confusion_df = (
        test_df.select("*", explode(thresholds).alias("rule", "threshold"))
        .groupBy(*group_cols, "rule", "threshold")
        .agg(*confusion_counts(col("threshold")))
    )
    curve_df = score_curve(test_df, group_cols)
    curve_metrics_df = curve_metrics(curve_df, group_cols).select(
        *group_cols, "roc_auc", "average_precision", "brier"
    )
    metrics_df = store.write_tables(
        {
            "test_metrics": add_classification_metrics(confusion_df)
            .join(curve_metrics_df, group_cols)
            .drop(*group_cols),
            "roc_curve": roc_points(curve_df, []),
            "precision_recall_curve": precision_recall(curve_df, []),
            "confusion_matrix": confusion_matrix_cells(test_df, [], best.threshold),
            "score_distribution": score_histograms(test_df),
        }
    )["test_metrics"]
    optimal_metrics = (
        metrics_df.where(col("rule") == COST_OPTIMAL).drop("rule", "threshold").first()
    )
    save_operating_point(store, best.threshold, costs, optimal_metrics.asDict(), model)
    return metrics_df
