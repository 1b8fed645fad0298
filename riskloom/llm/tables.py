"""Helpers for materializing intermediate tables in shared storage and for size-aware joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit

from riskloom.operators.joins import skew_aware_join
from riskloom.runtime import new_shared_path

MAX_BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table is small. Assumes a few numeric columns."""
    return broadcast(df) if _is_broadcastable(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, extra_bytes: Column | None = None
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key, handling key skew in ``df``.

    The size estimate assumes a few numeric columns; ``extra_bytes`` gives any other bytes per row.
    """
    if _is_broadcastable(lookup_df, extra_bytes):
        return df.join(broadcast(lookup_df), key, "left")
    return skew_aware_join(df, [lookup_df], key)


def _is_broadcastable(df: DataFrame, extra_bytes: Column | None = None) -> bool:
    extra_or_zero = lit(0) if extra_bytes is None else coalesce(extra_bytes, lit(0))
    return (
        df.agg(F.sum(extra_or_zero + ROW_BYTES)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
