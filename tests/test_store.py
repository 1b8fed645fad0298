"""Table writes are atomic, and intermediate results use storage shared by all executors."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskloom import runtime
from riskloom.sources import store as store_module
from riskloom.sources.store import Batch, Store
from tests.support import physical_plan


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, str(tmp_path)).table("numbers")


def make_id_value_df(spark, *rows):
    return runtime.create_small_df(spark, rows, "id int, value string")


def test_failed_write_preserves_previous_table(spark, table):
    table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) AS id")
        )
    with pytest.raises(ValueError):
        table.replace(spark.range(5), check=Mock(side_effect=ValueError))
    assert table.read().count() == 3


def test_reading_invalidated_table_raises(spark, table):
    table.replace(spark.range(3))
    table.invalidate()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_batch(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(
            make_id_value_df(spark, (batch_id, "row")), Batch("feed", batch_id)
        )
    assert sorted(table.read().collect()) == [(0, "row"), (1, "row")]


def test_upserts_keep_latest_row_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    expected = {}
    for batch_id, ids in enumerate([(1, 2, 3), (2, 4), (2, 3), (5,), (1,)]):
        updates = dict.fromkeys(ids, f"batch {batch_id}")
        table.upsert(
            make_id_value_df(spark, *updates.items()), "id", Batch("feed", batch_id)
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    table.upsert(make_id_value_df(spark, (2, "replayed")), "id", Batch("feed", 1))
    assert dict(table.read().collect()) == expected


@pytest.mark.parametrize("keyed", [False, True])
def test_small_batches_are_compacted_without_rewriting_base(
    spark, table, monkeypatch, keyed
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 8)
    table.replace(spark.range(0, 100_000, 1, 1).selectExpr("id", "rand(1) AS value"))
    (base_part,) = table.parts
    for batch_id in range(40):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
            "id", "2D AS value"
        )
        if keyed:
            table.upsert(batch_df, "id", Batch("feed", batch_id))
        else:
            table.append(batch_df, Batch("feed", batch_id))
        assert len(table.parts) <= 8 and table.parts[0] == base_part
    totals = table.read().selectExpr("count(*)", "count_if(value = 2)").first()
    assert totals == (100_000 if keyed else 100_040, 40)


def test_broadcast_if_small_respects_row_limit(spark):
    small_df = spark.range(10**7).where("id % 1000000 = 0")
    dfs = {limit: runtime.broadcast_if_small(small_df, limit) for limit in (9, 10)}
    assert all(df.count() == 10 for df in dfs.values())
    plans = {
        limit: physical_plan(spark.range(10**9).join(dfs[limit], "id")) for limit in dfs
    }
    assert "Broadcast" in plans[10] and "Broadcast" not in plans[9]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 ids"):
        runtime.collect_bounded(spark.range(4), 3, "ids")


def test_cluster_requires_configured_shared_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert runtime.new_shared_path(mock_spark, "output").startswith(
        "hdfs:///shared/riskloom/output-"
    )


def test_parallel_map_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.parallel_map(spark, lambda x: 1 / x, [1, 0, 2])
