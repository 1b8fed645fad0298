"""Reshape wide tables to long format, so that one small aggregation covers all columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
)

from riskloom.functions.sqltext import (
    typed_array,
    identifier,
    text,
    string_array_literal,
)
from riskloom.runtime import create_small_df


def explode_with_position(
    array: Column | str, position_alias: str, value_alias: str
) -> Column:
    """Explode an array into position and value rows; an empty array gives a single row of nulls.

    A plain ``posexplode`` makes Spark infer a filter on the array's size. For an array of many
    derived columns, optimizing that filter takes exponential time.
    """
    return posexplode_outer(array).alias(position_alias, value_alias)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    id_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``(*id_columns, feature, value)`` rows, including nulls."""
    values = typed_array(
        (f"CAST({identifier(name)} AS {data_type})" for name in columns), data_type
    )
    long_df = df.select(*id_columns, posexplode(values).alias("feature", "value"))
    return long_df.withColumn("feature", string_array_literal(columns)[col("feature")])


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply :func:`unpivot_columns`, casting each ``value`` to double."""
    return unpivot_columns(df, columns, "double", id_columns)


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply :func:`unpivot_columns`, casting ``value`` to string and renaming it to ``level``."""
    return unpivot_columns(df, columns, "string", id_columns).withColumnRenamed(
        "value", "level"
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    overrides: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Return a ``(feature, *aggregates)`` row per column in one pass, even for an empty table.

    Each aggregate is a SQL template with ``{}`` as the column placeholder. ``overrides`` replaces
    the aggregates for specific columns and must use the same output names.
    """
    structs = []
    for column in columns:
        quoted, templates = identifier(column), (overrides or {}).get(
            column, aggregates
        )
        fields = [
            f"{sql.replace('{}', quoted)} AS {name}" for name, sql in templates.items()
        ]
        structs.append(f"struct({text(column)} AS feature, {', '.join(fields)})")
    summary_df = df.agg(expr(f"array({', '.join(structs)})").alias("records"))
    return summary_df.select(inline_outer("records"))


def fill_missing_features(
    results_df: DataFrame, features: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing feature, with 0 in the ``zero`` columns and null elsewhere.

    ``results_df`` must have at most one row per feature.
    """
    features_df = create_small_df(
        results_df.sparkSession, ([name] for name in features), "feature string"
    )
    return features_df.join(broadcast(results_df), "feature", "left").fillna(
        0, subset=list(zero)
    )


def feature_rank(metric: Column | str) -> Column:
    """Rank features from 1 by descending ``metric``, breaking ties by name.

    Expects one row per ``feature``. The row count is then bounded by the source's column count, so
    a single-partition sort is safe.
    """
    return row_number().over(Window.orderBy(desc(metric), "feature"))


def union_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply :func:`union_frames`, prepending a ``label_column`` with each DataFrame's name."""
    return union_frames(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
