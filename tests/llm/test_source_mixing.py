"""Tests for source mixing targets, and for sampling thresholds against a sort-based reference."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.jobs import source_mix_report
from riskloom.llm.source_mixing import named_weights, plan_mix
from tests.support import as_pandas, physical_plan


def redistribute_budget(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while True:
        scale = Fraction(budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        over_cap = {
            source for source in uncapped if scale * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def test_refined_thresholds_match_full_sort_and_samples_are_nested(spark):
    rng = np.random.default_rng(0)
    table = pa.table(
        {
            "doc_id": range(9000),
            "text": ["w " * size for size in rng.integers(1, 30, 9000)],
            "source": rng.choice(["hot", "warm", "unwanted"], 9000, p=[0.7, 0.2, 0.1]),
        }
    )
    docs_df = spark.createDataFrame(table)
    plan = plan_mix(docs_df, named_weights({"hot": 2, "warm": 1}), shares=[0.3, 1.3])
    sampling_keys = as_pandas(plan.lots.select("doc_id", "lot"))
    small, large = (
        as_pandas(plan.report(s)).merge(sampling_keys).sort_values("lot")
        for s in plan.shares
    )
    assert (small.copies.to_numpy() <= large.copies.to_numpy()).all()
    assert not large.copies[large.source == "unwanted"].any()
    for _, group in (*small.groupby("source"), *large.groupby("source")):
        prefix_sums = np.cumsum([0, *group["size"], *group["size"]])
        assert (
            group.taken.sum()
            == prefix_sums[np.abs(prefix_sums - group.target.iloc[0]).argmin()]
        )

    mixed_df = plan.apply(docs_df, 1.3)
    assert not any(
        node in physical_plan(mixed_df)
        for node in ("Sort", "hashpartitioning", "Python")
    )
    assert sorted(as_pandas(mixed_df).doc_id) == sorted(
        large.doc_id.repeat(large.copies)
    )


def test_handles_duplicate_rows_empty_sources_and_budget_above_caps(
    spark, no_broadcasts
):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (2, None, "empty")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    actual = (
        plan_mix(docs_df, named_weights({}, default=1), shares=[9]).report(9).collect()
    )
    expected = [
        (1, 2, 4, 8.0, 4),
        (1, 2, 4, 8.0, 4),
        (2, 0, 0, 0.0, 0),
        (None, 1, 1, 2.0, 2),
    ]
    assert sorted((row[:5] for row in actual), key=str) == expected
