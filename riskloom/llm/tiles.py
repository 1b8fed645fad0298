"""Tiled pairwise comparison within candidate groups of any size.

A large group is split into blocks, and each pair of blocks forms a tile: a bounded unit of work
that any task can run. Member pairs exist only as matrix cells within a tile, and each tile emits
at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    signum,
    when,
    xxhash64,
)

from riskloom.llm.batches import arrow_schema, find_run_boundaries
from riskloom.llm.tables import join_lookup, materialize
from riskloom.session import ship_package

OUTPUT_ROWS = 10_000


def assign_tiles(
    members: DataFrame,
    member: str,
    block_fraction: Column,
    is_passive: Column | None = None,
) -> DataFrame:
    """Assign each (``group``, member) to tiles so that every pair in a group is compared in one.

    Only pairs of two passive members may be skipped. ``block_fraction`` is the fraction of a block
    that a member occupies. In the result, ``side`` is -1 or 1 for the two blocks of a ``tile``, and
    0 when a block is compared with itself. ``n_blocks`` is the group's block count, with passive
    blocks numbered last.
    """
    df = members.withColumn(
        "is_passive", lit(False) if is_passive is None else is_passive
    )
    n_active, n_passive = (
        ceil(F.sum(when(col("is_passive") == flag, block_fraction).otherwise(0)))
        for flag in (False, True)
    )
    block_counts = n_active.alias("n_active"), (n_active + n_passive).alias("n_blocks")
    group_sizes = (
        df.groupBy("group").agg(*block_counts).where("n_blocks > 1 OR n_active = 0")
    )
    df = join_lookup(df, materialize(group_sizes, "large-groups"), "group")
    df = df.fillna({"n_active": 1, "n_blocks": 1}).where("n_active > 0")
    other_blocks = expr("sequence(0, IF(is_passive, n_active, n_blocks) - 1)")
    df = df.withColumn("lot", xxhash64(member)).withColumn(
        "other", explode(other_blocks)
    )
    block = expr(
        "IF(is_passive, n_active + pmod(lot, n_blocks - n_active), pmod(lot, n_active))"
    )
    tile = least(block, "other") * col("n_blocks") + greatest(block, "other")
    side = signum(block - col("other")).cast("int")
    return df.select(
        member, "group", tile.alias("tile"), side.alias("side"), "n_blocks"
    )


def map_tiles(
    rows: DataFrame,
    member: str,
    kernel: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: str,
) -> DataFrame:
    """Apply ``kernel`` to the distinct rows of each tile, sorted by the ``member`` column."""
    ship_package(rows.sparkSession)
    schema = arrow_schema(columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for _, slices in groupby(
            _split_batches_by_tile(batches), key=lambda item: item[0]
        ):
            result = kernel(pa.concat_batches([batch for _, batch in slices]))
            if len(result[0]):
                buffer.append(pa.record_batch(list(result), schema=schema))
                n_rows += len(result[0])
            if n_rows >= OUTPUT_ROWS:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned = rows.repartition("group", "tile").distinct()
    return partitioned.sortWithinPartitions("group", "tile", member).mapInArrow(
        map_partition, columns
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        groups = batch["group"].to_numpy()
        tiles = batch["tile"].to_numpy()
        for start, end in pairwise(find_run_boundaries(groups, tiles)):
            yield (groups[start], tiles[start]), batch[start:end]
