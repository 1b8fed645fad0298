"""Tests for the line-level quality filters on labelled documents."""

import random

from riskloom.llm.jobs import line_quality_report
from tests.support import as_pandas, load


def test_drops_low_quality_and_keeps_high_quality_documents(spark, small_dir):
    report = as_pandas(line_quality_report(spark, small_dir))
    report = report[~report.base_failed].merge(load(small_dir, "labels").to_pandas())
    assert (
        report.kept[report.quality == 1].all()
        and report.kept[report.quality == 0].mean() < 0.1
    )
