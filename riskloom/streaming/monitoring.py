"""Streaming jobs that monitor application data quality and model score quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from riskloom.functions.aggregates import fraction_where
from riskloom.operators.cleaning import DATE_SENTINEL
from riskloom.operators.decisions import MisclassificationCosts, cost_sweep, grid_counts
from riskloom.operators.ranking import SCORE, squared_error, filter_valid_scores
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, RATINGS, SUBMITTED_AT
from riskloom.sources.store import Batch, Store
from riskloom.streaming.feeds import Pace, consume_stream, read_table_stream


def stream_daily_intake_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert daily volume, missing-value and sentinel-value metrics into ``daily_intake``."""
    store = Store(spark, out_dir)
    table = store.table("daily_intake")

    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        table.upsert(updates_df, "day", batch)

    submissions_df = read_table_stream(
        Tables(spark, data_dir), "new_applications", pace
    )
    daily_metrics_df = submissions_df.groupBy(
        col(SUBMITTED_AT).cast("date").alias("day")
    ).agg(
        count("*").alias("n_submissions"),
        count_if(col(APPLICANT).isNull()).alias("n_no_id"),
        count_if(col("days_employed") == DATE_SENTINEL).alias("n_employed_sentinel"),
        *(
            fraction_where(col(rating).isNull()).alias(f"missing_{rating}")
            for rating in RATINGS
        ),
        avg("amt_credit").alias("mean_credit"),
    )
    consume_stream(
        daily_metrics_df, "update", upsert_batch, store, "daily_intake", pace
    )
    return table.read()


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Maintain each cohort's Brier score and minimum-cost threshold in ``score_monitor``.

    Streaming state is bounded at 100 aggregate rows per cohort, one per threshold grid step.
    """
    store = Store(spark, out_dir)
    table = store.table("score_monitor")

    def overwrite_metrics(counts_df: DataFrame, batch: Batch) -> None:
        table.replace(_cohort_metrics(counts_df, costs), notes={"batch": batch.number})

    scores_df = filter_valid_scores(
        read_table_stream(Tables(spark, data_dir), "past_scores", pace)
    )
    sum_exprs = (
        F.sum(SCORE).alias("score_sum"),
        F.sum(squared_error()).alias("error_sum"),
    )
    counts_df = grid_counts(scores_df, ["cohort"], *sum_exprs)
    consume_stream(
        counts_df, "complete", overwrite_metrics, store, "score_monitor", pace
    )
    return table.read()


def _cohort_metrics(counts_df: DataFrame, costs: MisclassificationCosts) -> DataFrame:
    n_rows = F.sum(col("defaults") + col("repaid"))
    metrics_df = counts_df.groupBy("cohort").agg(
        n_rows.alias("n_rows"),
        (F.sum("defaults") / n_rows).alias("default_rate"),
        (F.sum("score_sum") / n_rows).alias("mean_score"),
        (F.sum("error_sum") / n_rows).alias("brier"),
    )
    min_cost_df = cost_sweep(counts_df, ["cohort"], costs).where("is_best")
    return metrics_df.join(
        min_cost_df.selectExpr(
            "cohort", "threshold AS best_threshold", "fn", "fp", "cost"
        ),
        "cohort",
    )
