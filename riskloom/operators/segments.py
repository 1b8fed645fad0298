"""Default rates, score metrics and fairness metrics by customer segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.functions.aggregates import fraction_where
from riskloom.operators.decisions import confusion_counts
from riskloom.operators.preparation import MISSING_LEVEL, is_common_level
from riskloom.operators.ranking import SCORE, score_metrics
from riskloom.operators.reshape import union_with_label, unpivot_categorical
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import TARGET

# Categorical application columns used to segment customers in reports.
SEGMENT_COLUMNS = (
    "name_education_type",
    "name_income_type",
    "code_gender",
    "name_family_status",
    "name_contract_type",
    "occupation_type",
)
# Protected attributes under fair lending law.
PROTECTED_COLUMNS = ("code_gender", "name_family_status")
# Rates for smaller segments are too noisy to report.
MIN_SEGMENT_ROWS = 100


def default_rates(
    labelled_df: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Rank each column's segments by default rate and flag those above the overall rate.

    Segments with fewer than ``MIN_SEGMENT_ROWS`` rows are excluded.
    """
    default_rate = fraction_where(col(TARGET) == 1)
    overall_rate = lit(labelled_df.agg(default_rate).first()[0])
    rank_window = Window.partitionBy("feature").orderBy(desc("default_rate"), "level")
    return (
        _unpivot_segments(labelled_df, columns, [TARGET])
        .groupBy("feature", "level")
        .agg(count("*").alias("n_rows"), default_rate.alias("default_rate"))
        .where(col("n_rows") >= MIN_SEGMENT_ROWS)
        .withColumn("above_overall", col("default_rate") > overall_rate)
        .withColumn("rank", row_number().over(rank_window))
    )


def score_quality(
    scored_df: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute calibration and ranking metrics per segment of at least ``MIN_SEGMENT_ROWS`` rows."""
    return (
        score_metrics(
            _unpivot_segments(scored_df, columns, [TARGET, SCORE]), ["feature", "level"]
        )
        .where(col("n_rows") >= MIN_SEGMENT_ROWS)
        .select(
            "feature",
            "level",
            "n_rows",
            "default_rate",
            "mean_score",
            "brier",
            "roc_auc",
        )
    )


def decision_parity(
    scored_df: DataFrame, threshold: float, columns: Sequence[str] = PROTECTED_COLUMNS
) -> DataFrame:
    """Compute approval and error rates per group, with nulls grouped under 'Missing'.

    ``approval_ratio`` compares a group's approval rate with that of the attribute's largest group.
    """
    group_stats_df = checkpoint(
        unpivot_categorical(scored_df, columns, [TARGET, SCORE])
        .fillna({"level": MISSING_LEVEL})
        .groupBy("feature", "level")
        .agg(count("*").alias("n_rows"), *confusion_counts(threshold))
        .withColumn("approval_rate", expr("(fn + tn) / n_rows"))
    )
    largest_group_rate = min_by("approval_rate", struct(-col("n_rows"), "level"))
    reference_df = group_stats_df.groupBy("feature").agg(
        largest_group_rate.alias("usual_rate")
    )
    return group_stats_df.join(broadcast(reference_df), "feature").select(
        col("feature").alias("attribute"),
        "level",
        lit(threshold).alias("threshold"),
        "n_rows",
        expr("(tp + fn) / n_rows").alias("default_rate"),
        "approval_rate",
        expr("try_divide(tp, tp + fn)").alias("recall"),
        expr("try_divide(fp, fp + tn)").alias("false_positive_rate"),
        try_divide("approval_rate", "usual_rate").alias("approval_ratio"),
    )


def uncommon_levels(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find levels in ``new_df`` that are 'unseen' or too 'rare' in training to encode separately.

    ``pooled`` indicates whether the column's encoding has a shared bucket for infrequent levels.
    """
    dfs = {
        "train": unpivot_categorical(train_df, columns),
        "new": unpivot_categorical(new_df, columns),
    }
    uncommon_df = checkpoint(
        union_with_label(dfs, "side")
        .fillna({"level": MISSING_LEVEL})
        .groupBy("feature", "level")
        .agg(
            *(
                count_if(col("side") == side).alias(f"n_{side}")
                for side in ("new", "train")
            )
        )
        .where(~is_common_level(col("n_train"), lit(train_df.count())))
    )
    seen_in_training = col("n_train") > 0
    pooled_flags_df = uncommon_df.groupBy("feature").agg(
        bool_or(seen_in_training).alias("pooled")
    )
    return (
        uncommon_df.where(col("n_new") > 0)
        .withColumn("status", when(seen_in_training, "rare").otherwise("unseen"))
        .join(broadcast(pooled_flags_df), "feature")
    )


def _unpivot_segments(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return unpivot_categorical(df, columns, keep).where(col("level").isNotNull())
