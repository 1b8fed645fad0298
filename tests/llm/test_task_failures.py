"""Tests that multi-stage operators return the same results when tasks crash and are retried."""

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from riskloom.llm import jobs
from riskloom.llm.warc import ArchiveSettings, read_archives, write_archives
from riskloom.sources.catalog import Tables
from tests.support import collect_by_key


@pytest.fixture
def start_crashing(monkeypatch, tmp_path_factory):
    """Yield a callable that enables fault injection in ``mapInArrow``.

    Once enabled, each task's first attempt kills its Python worker after the first batch.
    """
    crash_marker_dir = tmp_path_factory.mktemp("crashes")
    original_map_in_arrow = DataFrame.mapInArrow

    def crashing_map_in_arrow(df, func, schema):
        def crash_on_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    Path(crash_marker_dir, uuid4().hex).touch()
                    os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    yield lambda: monkeypatch.setattr(DataFrame, "mapInArrow", crashing_map_in_arrow)
    assert any(crash_marker_dir.iterdir())


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (jobs.document_likelihoods, "doc_id"),
        (jobs.document_duplicates, "doc_id"),
        (jobs.embedding_duplicates, "vec_id"),
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, tiny_dir, start_crashing, job, key
):
    expected = collect_by_key(job(spark, tiny_dir), key)
    start_crashing()
    actual = collect_by_key(job(spark, tiny_dir), key)
    assert actual.keys() == expected.keys()
    assert all(
        tuple(actual[n]) == pytest.approx(tuple(row)) for n, row in expected.items()
    )


def test_partial_shard_write_is_idempotent_on_retry(
    spark, tiny_dir, tmp_path, start_crashing
):
    pages_df = Tables(spark, tiny_dir)["pages"]
    settings = ArchiveSettings(max_file_bytes=10_000, shard_bytes=100_000)
    expected = collect_by_key(
        write_archives(pages_df, str(tmp_path / "calm"), settings), "file"
    )
    start_crashing()
    assert (
        collect_by_key(
            write_archives(pages_df, str(tmp_path / "rough"), settings), "file"
        )
        == expected
    )
    assert max(entry.part for entry in expected.values()) > 0
    assert read_archives(spark, str(tmp_path / "rough")).count() == pages_df.count()
