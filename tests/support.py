"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_by_key(df: DataFrame, key_col: str) -> dict:
    """Collect rows into a dict keyed by ``key_col``, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def load(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def add_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_draft"
    pq.write_table(table, staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def shuffle_and_split(table: pa.Table, n_parts: int, seed: int = 0) -> list[pa.Table]:
    """Shuffle the rows and split them into ``n_parts`` tables."""
    permutation = np.random.default_rng(seed).permutation(len(table))
    return [table.take(indices) for indices in np.array_split(permutation, n_parts)]


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query.

    Row order is ignored, and doubles are compared with a tolerance of 1e-9.
    """
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df: DataFrame) -> int:
    return (
        as_pandas(df.withColumn("task", spark_partition_id()))["task"]
        .value_counts()
        .max()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config within a ``with`` block. On exit it is unset, not restored."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def pairwise_auc(targets: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive (default) with every negative (repaid)."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    score_diffs = scores[targets == 1][:, None] - scores[targets == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def fit_logistic_newton(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression by Newton's method; return coefficients, then intercept.

    The L2 penalty is half the sum of squared coefficients and excludes the intercept.
    """
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coefs = np.zeros(x.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (weights * (probs - y)) + penalty @ coefs
        coefs -= np.linalg.solve(
            (x.T * weights * probs * (1 - probs)) @ x + penalty, gradient
        )
    return coefs


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    sort_cols = sorted(pdf, key=lambda name: pa.types.is_floating(table[name].type))
    return pdf.loc[pdf.round(6).sort_values(sort_cols).index].reset_index(drop=True)
