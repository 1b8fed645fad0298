"""Streaming jobs that produce application decisions with the inherited model.

History features are materialized when a stream starts, so micro-batches never read raw history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from riskloom.functions.columns import numeric_columns
from riskloom.models.evaluation import load_operating_threshold
from riskloom.models.inherited import InheritedModel
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, SUBMISSION, SUBMITTED_AT
from riskloom.sources.store import Batch, Store
from riskloom.streaming.feeds import Pace, consume_stream, read_table_stream


def stream_score_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append a decision to ``submission_decisions`` for each incoming application."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    model = InheritedModel.load(tables).with_stored_history(tables, store)
    threshold = load_operating_threshold(store)
    table = store.table("submission_decisions")

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        decisions = model.decide(batch_df, [SUBMISSION, APPLICANT], threshold)
        table.append(decisions.drop("inputs"), batch)

    submissions = read_table_stream(tables, "new_applications", pace)
    numeric_df = submissions.select(*numeric_columns(submissions))
    consume_stream(
        numeric_df, "append", append_batch, store, "submission_decisions", pace
    )
    return table.read()


def stream_latest_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the decision for each applicant's latest submission into ``latest_decisions``.

    The streaming state holds that submission's numeric columns, so an older submission that
    arrives late never replaces it.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    model = InheritedModel.load(tables).with_stored_history(tables, store)
    threshold = load_operating_threshold(store)
    table = store.table("latest_decisions")

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        decisions = model.decide(
            batch_df, [APPLICANT, SUBMISSION, "n_submissions"], threshold
        )
        table.upsert(decisions.drop("inputs"), APPLICANT, batch)

    submissions = read_table_stream(tables, "new_applications", pace).where(
        col(APPLICANT).isNotNull()
    )
    numeric_struct = struct(*numeric_columns(submissions, exclude=[APPLICANT]))
    latest_submission = max_by(numeric_struct, struct(SUBMITTED_AT, SUBMISSION))
    latest_df = (
        submissions.groupBy(APPLICANT)
        .agg(count("*").alias("n_submissions"), latest_submission.alias("newest"))
        .select(APPLICANT, "n_submissions", "newest.*")
    )
    consume_stream(latest_df, "update", upsert_batch, store, "latest_decisions", pace)
    return table.read()
