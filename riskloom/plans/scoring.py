"""Batch scoring jobs that apply an existing model to applications without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.config import RunConfig
from riskloom.models.evaluation import load_operating_threshold
from riskloom.models.exported import find_bundle
from riskloom.models.inherited import InheritedModel
from riskloom.models.lifecycle import ModelRun
from riskloom.operators.decisions import PROBABILITY
from riskloom.operators.ranking import SCORE
from riskloom.runtime import checkpoint, new_shared_path
from riskloom.sources.catalog import Tables
from riskloom.sources.csv_files import is_csv, write_csv
from riskloom.sources.deliveries import classify_forms, read_lines, route_lines
from riskloom.sources.schemas import APPLICANT, SUBMISSION
from riskloom.sources.store import Store

DECISION_COLUMNS = (SUBMISSION, APPLICANT, PROBABILITY, "decision")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Score applications with the pretrained model and the threshold in ``out_dir`` (default 0.5).

    ``input_path`` points to a table or CSV files and defaults to ``new_applications``. Decisions
    are written as CSV to a new directory at ``output_path``.
    """
    tables = Tables(spark, data_dir)
    threshold = load_operating_threshold(Store(spark, out_dir))
    applications_df = tables.applications(input_path)
    decisions_df = InheritedModel.load(tables).decide(
        applications_df, [SUBMISSION, APPLICANT], threshold
    )
    output_path = output_path or new_shared_path(spark, "decisions")
    return write_csv(decisions_df.select(*DECISION_COLUMNS), output_path)


def score_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_path: str | None = None,
    output_path: str | None = None,
    bundle_path: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Score applications with a trained model bundle and its stored threshold (default 0.5).

    The bundle is resolved in order from the export at ``bundle_path``, the run saved in
    ``out_dir``, then the ``trained_bundle`` table. ``input_path`` points to CSV files or a table
    and defaults to ``form_lines``. Decisions are written as CSV to a new directory at
    ``output_path``, and malformed lines to ``<output_path>_rejected``.
    """
    run = ModelRun(spark, data_dir, out_dir, config)
    bundle = find_bundle(run.tables, out_dir, bundle_path)
    output_path = (output_path or new_shared_path(spark, "decisions")).rstrip("/")
    if input_path and not is_csv(input_path):
        applications_df = run.tables.applications(input_path).withColumn(
            "line_id", col(SUBMISSION)
        )
    else:
        lines_df = (
            read_lines(spark, input_path) if input_path else run.tables["form_lines"]
        )
        routed_tables = route_lines(
            checkpoint(classify_forms(lines_df, run.form_schema(bundle)))
        )
        write_csv(routed_tables["rejected_lines"], f"{output_path}_rejected")
        applications_df = routed_tables["applications"]
    decisions_df = run.decide(
        bundle, run.features(bundle, applications_df, ["line_id"])
    )
    score_columns = col(SCORE).alias("raw_score"), PROBABILITY, "threshold"
    decisions_df = checkpoint(
        decisions_df.select("line_id", APPLICANT, *score_columns, "decision")
    )
    write_csv(decisions_df.drop("raw_score", "threshold"), output_path)
    return decisions_df
