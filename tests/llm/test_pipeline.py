"""Tests that the corpus jobs and the full pipeline handle empty input tables."""

import pytest

import corpus_pipeline
from riskloom.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.piece_round_trip,
        jobs.document_likelihoods,
        jobs.archived_pages,
        jobs.license_report,
        jobs.quality_scores,
        jobs.embedding_duplicates,
        jobs.secret_report,
        jobs.line_quality_report,
        jobs.document_duplicates,
        jobs.source_mix_report,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
