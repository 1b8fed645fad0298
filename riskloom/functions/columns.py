"""Helpers for selecting columns by data type."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.sqltext import identifier


def columns_of_type(
    df: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of type ``data_type``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType, exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, exclude)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts and sums NaN instead of treating it as missing."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    replacements = {
        name: expr(f"nanvl({identifier(name)}, NULL)") for name in float_columns
    }
    return df.withColumns(replacements)
