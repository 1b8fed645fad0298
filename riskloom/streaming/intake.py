"""Streaming ingestion of applications and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.operators.repayment import repayment_features, repayment_totals
from riskloom.sources.catalog import Tables
from riskloom.sources.deliveries import classify_lines, loaded_lines, route_lines
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.store import Batch, Store
from riskloom.streaming.feeds import Pace, consume_stream, read_table_stream


def stream_load_application_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append incoming lines to ``applications`` or ``rejected_lines``; return counts per file."""
    store = Store(spark, out_dir)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        for name, df in route_lines(batch_df).items():
            store.table(name).append(df, batch)

    lines = read_table_stream(Tables(spark, data_dir), "application_lines", pace)
    consume_stream(
        classify_lines(lines), "append", append_batch, store, "application_lines", pace
    )
    return (
        loaded_lines(store)
        .groupBy("file_name", "status")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def stream_installment_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``repayment_features`` as payments arrive.

    The streaming state is a fixed set of running totals per applicant, regardless of payment
    count. Each micro-batch upserts only the affected applicants.
    """
    store = Store(spark, out_dir)
    table = store.table("repayment_features")

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(repayment_features(batch_df), APPLICANT, batch)

    payments = read_table_stream(Tables(spark, data_dir), "installments_payments", pace)
    consume_stream(
        repayment_totals(payments),
        "update",
        upsert_batch,
        store,
        "repayment_features",
        pace,
    )
    return table.read()
