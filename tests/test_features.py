"""Tests for cleaning, history aggregation, and joining features to applications."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from riskloom.operators import joins, rollup
from riskloom.operators.cleaning import (
    DATE_SENTINEL,
    Ratio,
    add_ratios,
    clean_application_form,
)
from riskloom.operators.history import rank_request_levels, roll_up_payments
from riskloom.operators.joins import skew_aware_join, join_lookups
from riskloom.operators.matrix import (
    AggregateCache,
    join_features,
    join_packed_features,
    write_feature_matrix,
)
from riskloom.operators.preparation import pack_applications
from riskloom.operators.rollup import (
    unpivot_rollup,
    observed_levels,
    roll_up,
    top_levels,
)
from riskloom.plans import features
from riskloom.runtime import create_small_df
from riskloom.sources.catalog import Tables
from riskloom.sources.files import Location
from riskloom.sources.store import Store
from riskloom.streaming.results_sql import STREAM_INSTALLMENT_FEATURES
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_by_key,
    shuffle_and_split,
    load,
    physical_plan,
    max_partition_rows,
    session_setting,
)

HISTORY_SCHEMA = "id bigint, amount double, kind string"


def test_cleaning_replaces_only_exact_sentinel_values(spark):
    rows = [
        (1, DATE_SENTINEL, "XNA", "XNA"),
        (2, None, "xna", None),
        (3, -5, None, "Bank"),
    ]
    df = create_small_df(
        spark, rows, "id int, days_employed int, code_gender string, other string"
    )
    assert sorted(clean_application_form(df).collect()) == [
        (1, None, None, "XNA", 1),
        (2, None, "xna", None, 0),
        (3, -5, None, "Bank", 0),
    ]
    assert clean_application_form(df, flag_not_employed=False).columns == df.columns
    assert clean_application_form(df.select("id")).columns == ["id"]


def test_ratio_is_finite_or_null(spark):
    rows = [(6.0, 4.0), (5.0, 0.0), (0.0, 0.0), (None, 1.0), (1e308, 1e-308)]
    ratios = [Ratio("share", "a", "b"), Ratio("skipped", "a", "absent")]
    derived = add_ratios(create_small_df(spark, rows, "a double, b double"), ratios)
    assert derived.columns == ["a", "b", "share"]
    assert [row.share for row in derived.collect()] == [1.5, None, None, None, None]


def test_roll_up_skips_nulls_and_returns_zero_for_all_null_sums(spark):
    rows = [(1, 10.0, "a"), (1, 20.0, "a"), (1, 30.0, "b"), (1, None, None)]
    rows += [(2, None, None), (2, None, None), (3, 5.0, "b"), (None, 9.0, "a")]
    history = create_small_df(spark, rows, HISTORY_SCHEMA)
    actual = collect_by_key(
        roll_up(history, "id", "h", levels=observed_levels(history, ["kind"])), "id"
    )
    assert actual[1].asDict() == {
        "id": 1,
        "h_count": 4,
        "h_amount_min": 10,
        "h_amount_max": 30,
        "h_amount_mean": 20,
        "h_amount_sum": 60,
        "h_amount_std": 10,
        "h_kind_a_rate": 2 / 3,
        "h_kind_b_rate": 1 / 3,
    }
    assert tuple(actual[2]) == (2, 2, None, None, None, 0, None, None, None)
    assert tuple(actual[3]) == (3, 1, 5, 5, 5, 5, None, 0, 1)
    assert None not in actual


def test_colliding_level_names_get_distinct_columns(spark):
    levels = ["A B", "A_B", "a b", "a_b_2", "", "`'.${x}"]
    history = create_small_df(
        spark, [(n, 1.0, level) for n, level in enumerate(levels)], HISTORY_SCHEMA
    )
    wide_df = roll_up(history, "id", "h", statistics=(), levels={"kind": levels})
    assert len(set(wide_df.columns)) == len(levels) + 2
    matched_df = unpivot_rollup(wide_df, "id").where(
        "feature = 'h_kind_rate' AND value = 1"
    )
    assert {row.id: row.level for row in matched_df.collect()} == dict(
        enumerate(levels)
    )


def test_levels_rank_by_applicants_rather_than_rows(spark):
    rows = [(1, 0.0, "bulk")] * 50 + [
        (2, 0.0, "b"),
        (3, 0.0, "b"),
        (4, 0.0, "a"),
        (4, 0.0, None),
    ]
    ranking = top_levels(
        create_small_df(spark, rows, HISTORY_SCHEMA), "id", ["kind"], 2
    )
    assert sorted(ranking.collect()) == [
        ("kind", 1, "b", 2.0, 2),
        ("kind", 2, "a", 1.0, 1),
    ]


def test_hot_keys_use_broadcast_join(spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END").alias(
        "key"
    )
    df = spark.range(300).select("id", join_key)
    lookup = spark.range(200).selectExpr("id AS key", "id * 2 AS doubled").hint("merge")
    joined = skew_aware_join(df, [lookup], "key", hot_key_rows=50)
    assert collect_by_key(joined, "id") == collect_by_key(
        df.join(lookup, "key", "left"), "id"
    )
    assert "BroadcastHashJoin" in physical_plan(joined)


def test_plans_prune_columns_and_minimize_shuffles(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    payments_plan = physical_plan(
        roll_up_payments(tables["installments_payments"]).select("ins_late_mean")
    )
    assert payments_plan.count("Exchange") == 1 and "amt_payment" not in payments_plan
    assert "Exchange" not in physical_plan(
        features.application_ratio_features(spark, tiny_dir)
    )
    ranking_plan = physical_plan(rank_request_levels(tables["previous_application"]))
    assert "row_number(), 6, Partial" in ranking_plan


def test_cache_hits_until_cleared_or_inputs_change(spark, tiny_dir, tmp_path):
    first_batch, second_batch = shuffle_and_split(load(tiny_dir, "pos_cash_balance"), 2)
    add_file(tmp_path, "pos_cash_balance", first_batch)
    store = Store(spark, str(tmp_path / "out"))

    def is_hit(enabled=True, levels=None):
        cache = AggregateCache(store, enabled)
        tables = Tables(spark, str(tmp_path))
        return cache.get_current(["pos_cash"], tables, levels)["pos_cash"].from_cache

    assert [is_hit(enabled=False), is_hit(), is_hit(), is_hit(False)] == [
        False,
        False,
        True,
        False,
    ]
    AggregateCache(store).clear()
    assert [is_hit(), is_hit()] == [False, True]
    add_file(tmp_path, "pos_cash_balance", second_batch)
    assert not is_hit()
    assert not is_hit(levels={"pos_cash": {"name_contract_status": ["Active"]}})


def test_feature_matrix_history_sources_are_configurable(spark, tiny_dir, tmp_path):
    features.build_feature_matrix(spark, tiny_dir, str(tmp_path), history=[])
    matrix_df = Tables(spark, str(tmp_path))["feature_matrix"]
    assert matrix_df.columns == load(tiny_dir, "application_train").column_names
    with pytest.raises(ValueError, match="Unknown history source 'weather'"):
        features.build_feature_matrix(spark, tiny_dir, history=["weather"])


def test_feature_matrix_with_duplicate_applications_is_not_published(spark, tmp_path):
    applications = spark.range(3).toDF("sk_id_curr")
    table = Store(spark, str(tmp_path)).table("matrix")
    with pytest.raises(ValueError, match="3 applications gave 6 rows"):
        write_feature_matrix(applications, [applications.union(applications)], table)
    assert not table.exists()


def test_incremental_merge_matches_full_roll_up(spark, rough_dir, tmp_path):
    batches = shuffle_and_split(load(rough_dir, "installments_payments"), 3)
    for batch_id, batch in enumerate(batches):
        add_file(tmp_path, f"delivery_{batch_id}", batch)
    for batch_id in (0, 1, 0, 2, 2):
        path = f"{tmp_path}/delivery_{batch_id}.parquet"
        merged = features.merge_payment_delivery(
            spark, rough_dir, f"{tmp_path}/out", path
        )
    assert_matches_sql(merged.drop("change"), rough_dir, STREAM_INSTALLMENT_FEATURES)
    n_upserted = pc.count_distinct(batches[-1]["sk_id_curr"]).as_py()
    assert merged.where("change != 'kept'").count() == n_upserted


def test_merge_ingests_new_files_and_rejects_modified_files(spark, tiny_dir, tmp_path):
    table_name = "installments_payments"
    dirs = (str(tmp_path), f"{tmp_path}/out")
    for batch in shuffle_and_split(load(tiny_dir, table_name), 2):
        add_file(tmp_path, table_name, batch)
        merged = features.merge_payment_delivery(spark, *dirs)
    assert_matches_sql(merged.drop("change"), tiny_dir, STREAM_INSTALLMENT_FEATURES)
    pq.write_table(batch[:5], min(tmp_path.glob(f"{table_name}.parquet/*")))
    with pytest.raises(ValueError, match="has changed"):
        features.merge_payment_delivery(spark, *dirs)


def test_fingerprint_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    file = tmp_path / "month=1" / "part.parquet"
    location = Location(spark, str(tmp_path))
    file.parent.mkdir()
    file.write_text("old")
    os.utime(file, (1e9, 1e9))
    before = location.fingerprint()
    assert location.fingerprint() == before
    file.write_text("new")
    assert location.fingerprint() != before


def test_rate_column_limit_is_configurable(spark):
    df = spark.range(5001).selectExpr("string(id) AS kind")
    with pytest.raises(ValueError, match="raise spark.riskloom.maxRateColumns"):
        observed_levels(df, ["kind"])
    with session_setting(spark, "spark.riskloom.maxRateColumns", "6000"):
        assert len(observed_levels(df, ["kind"])["kind"]) == 5001


def test_high_cardinality_rates_use_join_and_match_inline_rates(spark, monkeypatch):
    many_levels = [f"code {n}" for n in range(rollup.MAX_INLINE_LEVELS)] + ["it's", ""]
    kinds_by_id = {
        1: ["code 7", "code 7", "it's", "unlisted", None],
        2: [None],
        3: ["unlisted"],
        4: [""],
    }
    rows = [
        (n, 1.0, kind, "a")
        for n, kinds in {**kinds_by_id, None: many_levels}.items()
        for kind in kinds
    ]
    history = create_small_df(spark, rows, f"{HISTORY_SCHEMA}, level string")
    levels = {"kind": many_levels, "level": ["a", "b"]}
    joined = roll_up(history, "id", "h", levels=levels)
    actual = collect_by_key(joined, "id")
    rates = {n: (row.h_count, row.h_kind_code_7_rate) for n, row in actual.items()}
    assert rates == {1: (5, 0.5), 2: (1, None), 3: (1, 0), 4: (1, 0)}

    monkeypatch.setattr(rollup, "MAX_INLINE_LEVELS", len(many_levels))
    inline = roll_up(history, "id", "h", levels=levels)
    assert "Join" in physical_plan(joined) and "Join" not in physical_plan(inline)
    assert (inline.schema, collect_by_key(inline, "id")) == (joined.schema, actual)


@pytest.fixture
def skewed_history(spark):
    """Return a history table with 300 rows for one hot key and two each for 450 other keys."""
    key_expr = "if(id < 300, -1, id div 2) AS id"
    return spark.range(1200).selectExpr(
        key_expr, "id % 7 AS amount", "string(id % 5 % 3) AS kind"
    )


@pytest.mark.parametrize("hot_key_rows", [100, 10_000])
def test_large_roll_up_is_repartitioned(skewed_history, monkeypatch, hot_key_rows):
    def run_roll_up():
        return roll_up(
            skewed_history, "id", "h", ("min", "mean", "sum"), {"kind": ["0", "1"]}
        )

    expected = run_roll_up()
    monkeypatch.setattr(joins, "TASK_CELLS", 500)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    actual = run_roll_up()
    assert (actual.schema, collect_by_key(actual, "id")) == (
        expected.schema,
        collect_by_key(expected, "id"),
    )
    assert max_partition_rows(actual) < 50


def test_level_ranking_is_unchanged_for_large_tables(skewed_history, monkeypatch):
    expected = collect_by_key(top_levels(skewed_history, "id", ["kind"], 3), "rank")
    monkeypatch.setattr(joins, "TASK_CELLS", 2000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    actual = collect_by_key(top_levels(skewed_history, "id", ["kind"], 3), "rank")
    assert [pytest.approx(tuple(expected[n])) for n in (1, 2, 3)] == [
        actual[n] for n in (1, 2, 3)
    ]


def test_large_table_applies_window_before_explode(spark, monkeypatch):
    rows = [
        (1, "a", "x"),
        (1, "a", None),
        (1, "a", "y"),
        (1, "b", None),
        (2, None, "y"),
    ]
    history = create_small_df(
        spark, [*rows, (None, "b", "x")], "id int, size string, level string"
    )
    monkeypatch.setattr(joins, "TASK_CELLS", 50)
    ranking = top_levels(history, "id", ["size", "level"], 2)
    assert "Window" in physical_plan(ranking).partition("Generate")[2]
    assert sorted(ranking.collect()) == [
        ("level", 1, "y", 1.5, 2),
        ("level", 2, "x", 0.5, 1),
        ("size", 1, "a", 0.75, 3),
        ("size", 2, "b", 0.25, 1),
    ]


def test_large_join_is_repartitioned(spark, monkeypatch):
    df = spark.range(600).toDF("sk_id_curr")
    lookup = spark.range(400).selectExpr("id AS sk_id_curr", "id * 2 AS doubled")
    expected = collect_by_key(df.join(lookup, "sk_id_curr", "left"), "sk_id_curr")
    monkeypatch.setattr(joins, "TASK_CELLS", 75)
    for joined in (
        join_features(df, [lookup]),
        join_lookups(df, [lookup], "sk_id_curr"),
    ):
        assert collect_by_key(joined, "sk_id_curr") == expected
        assert max_partition_rows(joined) < 50


@pytest.mark.parametrize("n_sides", [0, 2])
def test_packing_before_join_matches_packing_after(spark, n_sides):
    applications = create_small_df(
        spark,
        [(1, 0, DATE_SENTINEL, -9000, "XNA", "train"), (2, 1, -5, None, "F", "test")]
        + [(3, 0, None, -1, None, "train")],
        "sk_id_curr bigint, target int, days_employed int, days_birth int, code_gender string, "
        "split string",
    )
    feature_dfs = [
        create_small_df(
            spark,
            [(1, 2, float("nan")), (9, 1, 1.0)],
            "sk_id_curr long, a int, b double",
        ),
        create_small_df(
            spark,
            [(1, None, 0.5), (2, "x", None)],
            "sk_id_curr long, c string, d double",
        ),
    ][:n_sides]
    actual = join_packed_features(applications, feature_dfs, ["split"])
    expected = pack_applications(join_features(applications, feature_dfs), ["split"])
    assert (actual.numeric, actual.text) == (expected.numeric, expected.text)
    assert actual.rows.dtypes == expected.rows.dtypes
    assert collect_by_key(actual.rows, "sk_id_curr") == collect_by_key(
        expected.rows, "sk_id_curr"
    )
