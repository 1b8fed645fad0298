"""Ingestion jobs that load raw files into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from riskloom.operators.profile import control_totals
from riskloom.operators.reshape import union_with_label
from riskloom.runtime import cached, checkpoint
from riskloom.sources.catalog import Tables
from riskloom.sources.deliveries import (
    classify_forms,
    classify_lines,
    load_history_feeds,
    loaded_lines,
    read_lines,
    route_lines,
)
from riskloom.sources.schemas import (
    APPLICANT,
    DELIVERED_APPLICATION,
    HISTORY_SCHEMAS,
    SCHEMAS,
    TARGET,
)
from riskloom.sources.store import Store


def load_application_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into ``applications``, routing invalid ones to ``rejected_lines``.

    Returns each line's status and fields. A rerun overwrites both tables.
    """
    store = Store(spark, out_dir)
    with cached(
        classify_lines(Tables(spark, data_dir)["application_lines"])
    ) as classified_df:
        store.write_tables(route_lines(classified_df))
    return loaded_lines(store).select("line_id", "status", *DELIVERED_APPLICATION.names)


def load_full_applications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_path: str | None = None,
) -> DataFrame:
    """Load full application forms in any CSV layout into ``applications`` or ``rejected_lines``.

    Reads the CSV files at ``input_path``, or the ``form_lines`` table by default. The latest
    labelled record per applicant is also written to ``application_train``, so that training can
    run on ``out_dir``. Returns each line's status and fields.
    """
    store = Store(spark, out_dir)
    schema = SCHEMAS["application_train"]
    lines_df = (
        read_lines(spark, input_path)
        if input_path
        else Tables(spark, data_dir)["form_lines"]
    )
    written_tables = store.write_tables(
        route_lines(checkpoint(classify_forms(lines_df, schema)))
    )
    latest_record = max_by(struct(*schema.names), struct("file_name", "line_no")).alias(
        "form"
    )
    labelled_df = (
        written_tables["applications"]
        .dropna(subset=TARGET)
        .groupBy(APPLICANT)
        .agg(latest_record)
    )
    store.table("application_train").replace(labelled_df.select("form.*"))
    return loaded_lines(store).select("line_id", "status", *schema.names)


def load_history_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = tuple(HISTORY_SCHEMAS),
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Load the CSV history feeds into typed tables and return control totals for each column.

    Feeds in ``single_line`` must have no multiline fields, as their files are split across tasks.
    """
    loaded_tables = load_history_feeds(
        Tables(spark, data_dir), Store(spark, out_dir), feeds, single_line
    )
    return union_with_label(
        {name: control_totals(df) for name, df in loaded_tables.items()}, "table_name"
    )
