"""Every job with a reference SQL query matches it on skewed data containing edge cases."""

from __future__ import annotations

import pytest

from riskloom.cli import discover_jobs
from riskloom.plans import (
    evaluation_sql,
    explanation_sql,
    exploration_sql,
    features_sql,
    loading_sql,
    preparation_sql,
    quality_sql,
    scoring_sql,
    splits_sql,
)
from tests.support import assert_matches_sql, physical_plan

JOBS = discover_jobs()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        *(loading_sql, quality_sql, exploration_sql, features_sql, preparation_sql),
        *(splits_sql, evaluation_sql, explanation_sql, scoring_sql),
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(physical_plan(df))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    return plans


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, rough_dir, stored_plans, name):
    result_df = JOBS[name](spark, rough_dir)
    plan = "\n".join([*stored_plans, physical_plan(result_df)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, rough_dir, STATEMENTS[name])
