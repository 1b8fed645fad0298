"""Ranking metrics for default scores: ROC and precision-recall curves and the areas under them.

The functions take rows with a ``score`` and a 0/1 ``target``, grouped by the ``by`` columns. Rows
are aggregated by score first, so ties are handled exactly at no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.scalars import clip_upper, divide_or_zero
from riskloom.functions.sqltext import typed_array, number
from riskloom.operators.joins import join_summary
from riskloom.operators.quantiles import SKETCH_ACCURACY
from riskloom.operators.running import running_totals
from riskloom.sources.schemas import TARGET

SCORE = "score"
# Avoids division by zero in F1 when precision and recall are both 0.
F1_EPSILON = 1e-12
SUMMARY_STEPS = 2_000
# Bin edges take 16 KB per group.
MAX_BROADCAST_GROUPS = 2_000


def is_probability(score: Column) -> Column:
    """Check that a score is in [0, 1]. Failed scoring leaves null or an out-of-range code."""
    return score.between(0, 1)


def filter_valid_scores(scores: DataFrame, cohort: str | None = None) -> DataFrame:
    """Keep rows with a valid probability and a 0/1 target, optionally for a single cohort."""
    valid_df = scores.where(is_probability(col(SCORE)) & col(TARGET).isin(0, 1))
    return valid_df if cohort is None else valid_df.where(col("cohort") == cohort)


def class_counts() -> list[Column]:
    """Return the ``defaults`` and ``repaid`` count aggregates."""
    defaulted = col(TARGET) == 1
    return [count_if(defaulted).alias("defaults"), count_if(~defaulted).alias("repaid")]


def squared_error() -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    return F.pow(col(SCORE) - col(TARGET), 2)


def score_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct score (``threshold``).

    ``defaults`` and ``repaid`` count the rows at the threshold, ``tp`` and ``fp`` count those at or
    above it, and ``n_default`` and ``n_repaid`` are the group totals.
    """
    counts_df = scores.groupBy(*by, col(SCORE).alias("threshold")).agg(*class_counts())
    cumulative_df = running_totals(
        counts_df, by, -col("threshold"), ["defaults", "repaid"]
    )
    return cumulative_df.withColumnsRenamed(
        {
            "running_defaults": "tp",
            "running_repaid": "fp",
            "total_defaults": "n_default",
            "total_repaid": "n_repaid",
        }
    )


def roc_points(curve_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the true and false positive rates at each point of a :func:`score_curve`."""
    tpr = try_divide("tp", "n_default")
    fpr = try_divide("fp", "n_repaid")
    return curve_df.select(
        *by, "threshold", "tp", "fp", tpr.alias("tpr"), fpr.alias("fpr")
    )


def precision_recall(curve_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 at each point of a :func:`score_curve`."""
    n_flagged = col("tp") + col("fp")
    precision = col("tp") / n_flagged
    recall = divide_or_zero(col("tp"), col("n_default"))
    return curve_df.select(
        *by,
        "threshold",
        n_flagged.alias("n_flagged"),
        precision.alias("precision"),
        recall.alias("recall"),
        (2 * precision * recall / (precision + recall + F1_EPSILON)).alias("f1"),
    )


def curve_metrics(curve_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, ROC-AUC, average precision and Brier score per :func:`score_curve` group.

    ROC-AUC is the probability that a default scores higher than a repaid loan, with ties counting
    half. Average precision is a step-wise sum; Spark ML's ``areaUnderPR`` interpolates linearly,
    which overestimates performance. A metric is null if a class it requires is absent.
    """
    score, defaults, repaid, tp = map(col, ("threshold", "defaults", "repaid", "tp"))
    n_default = F.sum(defaults)
    n_repaid = F.sum(repaid)
    n_rows = n_default + n_repaid
    concordant_pairs = F.sum(repaid * (tp - defaults / 2))
    weighted_precision_sum = F.sum(defaults * (tp / (tp + col("fp"))))
    return curve_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_default.alias("n_default"),
        clip_upper(
            try_divide(concordant_pairs, n_default.cast("double") * n_repaid), 1.0
        ).alias("roc_auc"),
        clip_upper(try_divide(weighted_precision_sum, n_default), 1.0).alias(
            "average_precision"
        ),
        (
            F.sum(defaults * F.pow(1 - score, 2) + repaid * F.pow(score, 2)) / n_rows
        ).alias("brier"),
        (F.sum((defaults + repaid) * score) / n_rows).alias("mean_score"),
        (n_default / n_rows).alias("default_rate"),
    )


def score_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact :func:`curve_metrics` from scored rows."""
    return curve_metrics(score_curve(scores, by), by)


def approximate_score_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC within 0.001 and average precision within 0.005, without shuffling scores.

    The first pass computes approximate score quantiles of each group's defaults as bin edges. The
    second counts the rows on and between the edges. Ordering is lost only within a bin, which holds
    under 0.07% of the group's defaults; this bounds both errors for any distribution. Each group
    has its own edges, so groups do not affect each other.
    """
    score = col(SCORE)
    edges = col("_edges")
    edge_index = col("_edges_passed")
    scores = scores.select(*by, SCORE, TARGET, xxhash64(*by).alias("_group"))
    quantiles = typed_array(
        (number(i / SUMMARY_STEPS) for i in range(SUMMARY_STEPS + 1)), "double"
    )
    edges_expr = percentile_approx(score, quantiles, SKETCH_ACCURACY).alias("_edges")
    edges_df = scores.where(col(TARGET) == 1).groupBy("_group").agg(edges_expr)
    joined_df = join_summary(scores, edges_df, "_group", MAX_BROADCAST_GROUPS)
    # A binary search built from plain expressions stays in codegen, which never copies the edges.
    joined_df = joined_df.withColumn("_edges_passed", lit(0))
    for bit in reversed(range((SUMMARY_STEPS + 1).bit_length())):
        next_index = edge_index + (1 << bit)
        at_or_above_edge = get(edges, next_index - 1) <= score
        joined_df = joined_df.withColumn(
            "_edges_passed", when(at_or_above_edge, next_index).otherwise(edge_index)
        )
    bin_index = when(get(edges, edge_index - 1) == score, 2 * edge_index - 1).otherwise(
        2 * edge_index
    )
    metrics_df = score_metrics(joined_df.withColumn(SCORE, bin_index), by)
    return metrics_df.select(*by, "n_rows", "n_default", "roc_auc", "average_precision")
