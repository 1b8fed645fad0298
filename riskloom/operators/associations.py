"""Feature-target and pairwise association metrics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode

from riskloom.functions.aggregates import pearson_correlation
from riskloom.functions.sqltext import typed_array, identifier, string_array_literal
from riskloom.operators.ranking import SCORE, score_metrics
from riskloom.operators.reshape import (
    explode_with_position,
    feature_rank,
    fill_missing_features,
    unpivot_numeric,
)
from riskloom.runtime import create_small_df
from riskloom.sources.schemas import TARGET


def correlate_with_default(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's Pearson ``correlation`` with the target and its non-null ``n_rows``."""
    correlations_df = (
        unpivot_numeric(labelled_df, columns, [TARGET])
        .where(col("value").isNotNull())
        .groupBy("feature")
        .agg(
            count("*").alias("n_rows"),
            pearson_correlation(col("value"), col(TARGET)).alias("correlation"),
        )
    )
    return fill_missing_features(correlations_df, columns, zero=["n_rows"])


def top_correlations(correlations_df: DataFrame, n_features: int) -> DataFrame:
    """Return the top non-null correlations by magnitude, breaking ties at nine decimals by name."""
    rank = feature_rank(F.round(F.abs("correlation"), 9))
    ranked_df = correlations_df.where(col("correlation").isNotNull()).select(
        rank.alias("rank"), "*"
    )
    return ranked_df.where(col("rank") <= n_features)


def univariate_roc_auc(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC of each column used as a score, ignoring nulls."""
    long_df = unpivot_numeric(labelled_df, columns, [TARGET]).where(
        col("value").isNotNull()
    )
    metrics_df = score_metrics(long_df.withColumnRenamed("value", SCORE), ["feature"])
    count_cols = ["n_rows", "n_default"]
    return fill_missing_features(
        metrics_df.select("feature", *count_cols, "roc_auc"), columns, zero=count_cols
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Spark ML's correlation matrix requires complete rows. Here each row updates the running
    moments of its non-null column pairs, and only those partial aggregates are shuffled.
    """
    names = sorted(columns)
    values = typed_array((f"double({identifier(name)})" for name in names), "double")
    a, b, x, y = map(col, "abxy")
    correlations_df = (
        df.select(values.alias("values"), posexplode(values).alias("a", "x"))
        .where(x.isNotNull())
        .select(a, x, explode_with_position("values", "b", "y"))
        .where((a < b) & y.isNotNull())
        .groupBy(a, b)
        .agg(count("*").alias("n_rows"), pearson_correlation(x, y).alias("correlation"))
    )
    index_pairs = ((i, j) for j in range(len(names)) for i in range(j))
    pairs_df = create_small_df(df.sparkSession, index_pairs, "a int, b int")
    return pairs_df.join(correlations_df, ["a", "b"], "left").select(
        string_array_literal(names)[a].alias("column_a"),
        string_array_literal(names)[b].alias("column_b"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
        "correlation",
    )
