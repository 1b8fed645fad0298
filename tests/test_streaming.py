"""Streams reach the batch result whatever the order of arrival, and after a crash."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.sources.store import Document, Store
from riskloom.streaming import decisions, intake, monitoring, results_sql
from riskloom.streaming.feeds import Pace
from tests.support import add_file, assert_matches_sql, shuffle_and_split, load, run_sql

FEEDS = {
    intake.stream_load_application_files: "application_lines",
    intake.stream_installment_features: "installments_payments",
    decisions.stream_score_applications: "new_applications",
    decisions.stream_latest_decisions: "new_applications",
    monitoring.stream_daily_intake_quality: "new_applications",
    monitoring.stream_score_monitor: "past_scores",
}


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_stream_survives_a_crash_between_writing_and_committing(
    spark, rough_dir, tmp_path, monkeypatch, job
):
    feed, data = FEEDS[job], tmp_path / "data"
    for table in {"saved_model", "bureau", "installments_payments"} - {feed}:
        add_file(data, table, load(rough_dir, table))
    first, second, third = shuffle_and_split(load(rough_dir, feed), 3)
    write = Document.write

    def deliver_and_run(rows):
        add_file(data, feed, rows)
        return job(spark, str(data), str(tmp_path / "out"), Pace(max_files=1))

    def write_and_crash(document, value):
        write(document, value)
        raise OSError("made-up power cut")

    deliver_and_run(first)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Document, "write", write_and_crash)
        deliver_and_run(second)
    statement = getattr(results_sql, job.__name__.upper())
    assert_matches_sql(deliver_and_run(third), rough_dir, statement)


def test_a_paced_stream_takes_in_files_until_it_is_stopped(spark, tiny_dir, tmp_path):
    first, second = shuffle_and_split(load(tiny_dir, "new_applications"), 2)
    add_file(tmp_path, "new_applications", first)
    job = monitoring.stream_daily_intake_quality
    pace = Pace(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job, spark, str(tmp_path), pace=pace)
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(tmp_path, "new_applications", second)
            deadline = time.monotonic() + 120
            while not any(
                p.batchId == 1 and p.numInputRows for p in query.recentProgress
            ):
                assert time.monotonic() < deadline and query.isActive
                time.sleep(0.1)
        finally:
            query.stop()
    assert_matches_sql(
        running.result(), tiny_dir, results_sql.STREAM_DAILY_INTAKE_QUALITY
    )


def test_a_single_file_is_a_feed_too_and_is_read_once(spark, tiny_dir, tmp_path):
    for _ in range(2):
        days = monitoring.stream_daily_intake_quality(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(days, tiny_dir, results_sql.STREAM_DAILY_INTAKE_QUALITY)


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_an_empty_feed_gives_an_empty_table(spark, tiny_dir, tmp_path, job):
    for table in {"saved_model", "bureau", "installments_payments"} - {FEEDS[job]}:
        add_file(tmp_path, table, load(tiny_dir, table))
    (tmp_path / f"{FEEDS[job]}.parquet").mkdir()
    result = job(spark, str(tmp_path))
    expected = run_sql(tiny_dir, getattr(results_sql, job.__name__.upper()))
    assert result.isEmpty() and result.columns == expected.column_names


def test_a_stored_table_is_refused_as_a_feed(spark, tmp_path):
    Store(spark, str(tmp_path)).table("installments_payments").replace(spark.range(1))
    with pytest.raises(ValueError, match="count rows twice"):
        intake.stream_installment_features(spark, str(tmp_path))
