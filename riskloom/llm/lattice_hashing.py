"""Near-duplicate embedding detection with multi-probe LSH on the E8 lattice.

Each hash table randomly projects the unit vectors onto a few eight-dimensional blocks and
quantizes every block to the nearest point of E8, whose cells are far more spherical than cubes. A
vector is assigned to its own cell and the nearest neighbouring cells. Vectors that share a cell are
compared by exact cosine similarity, and each pair is counted only in the shared cell with the
lowest id. The core of a dense near-duplicate cluster is connected using an angular bound, which
avoids pairwise comparisons within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.batches import map_slices
from riskloom.llm.components import add_connected_components
from riskloom.llm.tables import broadcast_if_small, join_lookup, materialize
from riskloom.llm.tiles import assign_tiles, label_components, map_tiles
from riskloom.llm.vector_cores import build_core_edges, find_cores, add_main_core_flag

HASHED_AT_ONCE = 128
CELLS_AT_ONCE = 2048

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a face with it.
ROOTS = np.array(
    [
        point
        for values in ((-1, 0, 1), (-0.5, 0.5))
        for point in product(values, repeat=8)
        if sum(point) % 2 == 0 and sum(x * x for x in point) == 2
    ]
)


@dataclass(frozen=True)
class LatticeSettings:
    """Parameters for E8 lattice hashing.

    ``cell_width`` is in units of the distance between two vectors at exactly ``min_cosine``. More
    ``blocks`` or a smaller width reduce false-positive collisions; more ``tables`` and ``probes``
    improve recall. A task compares at most about ``block_rows`` by ``block_rows`` vectors.
    """

    min_cosine: float = 0.98
    tables: int = 10
    blocks: int = 3
    probes: int = 4
    cell_width: float = 8.0
    block_rows: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.min_cosine < 1:
            raise ValueError("min_cosine must lie between 0 and 1")


def embedding_components(
    embeddings: DataFrame, settings: LatticeSettings = LatticeSettings()
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``, ``label``) rows by cosine similarity.

    Returns ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (minimum
    reachable id) and ``kept``. Only vectors with the same label and dimension are compared. A row
    has no edges if its id, label or vector is null, or if the vector is zero or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the maximum (label, embedding). Other
    columns are ignored.
    """
    max_row = F.max(struct("label", "embedding")).alias("row")
    df = embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(max_row)
    is_valid = expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    hashes = xxhash64("label", "embedding"), xxhash64(lit(1), "embedding", "label")
    digest = when(is_valid, concat_ws(" ", *map(F.hex, hashes)))
    df = materialize(
        df.select("vec_id", "row.*").withColumn("digest", digest), "vectors"
    )

    aggs = F.min("vec_id").alias("first_id"), count("*").alias("copies")
    duplicates = (
        df.where("digest IS NOT NULL").groupBy("digest").agg(*aggs).where("copies > 1")
    )
    df = join_lookup(df, materialize(duplicates, "copied-vectors"), "digest").fillna(
        {"copies": 1}
    )
    df = df.withColumn("first_id", coalesce("first_id", "vec_id"))
    edges = _find_similarity_edges(
        df.where("digest IS NOT NULL AND vec_id = first_id"), settings
    )

    degrees = edges.groupBy(col("a").alias("first_id")).agg(
        F.sum("n").alias("n_partners")
    )
    df = join_lookup(df, materialize(degrees, "partners"), "first_id")
    return add_connected_components(df, "first_id", edges).select(
        "vec_id",
        expr("coalesce(n_partners, 0) + copies - 1").alias("n_links"),
        "component_id",
        expr("vec_id <=> component_id").alias("kept"),
    )


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point along the last axis (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, and the same points shifted by one half.
    """
    integer = _nearest_d8_point(points)
    half_int = _nearest_d8_point(points - 0.5) + 0.5
    delta = np.square(points - integer).sum(axis=-1) - np.square(points - half_int).sum(
        axis=-1
    )
    return np.where(delta[..., None] <= 0, integer, half_int)


def lattice_cells(vectors: np.ndarray, settings: LatticeSettings) -> np.ndarray:
    """Return the 64-bit ids of each vector's base cell and probed cells in every hash table."""
    rng = np.random.default_rng([settings.seed, vectors.shape[1]])
    shape = (settings.tables, settings.blocks, 8)
    width = settings.cell_width * np.sqrt(2 - 2 * settings.min_cosine)
    projection = rng.standard_normal((vectors.shape[1], np.prod(shape))) / width
    shift = rng.uniform(0, 2, shape)
    # Cell ids are linear in the doubled coordinates, so moving along a root adds a constant offset.
    coeffs = rng.integers(-(2**63), 2**63, shape)
    salts = rng.integers(-(2**63), 2**63, settings.tables)
    root_offsets = (coeffs @ (2 * ROOTS).astype(np.int64).T).reshape(
        1, settings.tables, -1
    )

    cells = []
    for start in range(0, len(vectors), HASHED_AT_ONCE):
        scaled, norms = _rescale_with_norms(vectors[start : start + HASHED_AT_ONCE])
        points = (scaled / norms[:, None] @ projection).reshape(-1, *shape) + shift
        centres = nearest_e8_point(points)
        base_ids = (((2 * centres).astype(np.int64) * coeffs).sum(axis=(2, 3)) + salts)[
            ..., None
        ]
        costs = ((centres - points).reshape(-1, 8) @ ROOTS.T).reshape(
            len(base_ids), settings.tables, -1
        )
        nearest = np.argpartition(costs, settings.probes)[..., : settings.probes]
        probe_ids = base_ids + np.take_along_axis(root_offsets, nearest, axis=2)
        cells.append(
            np.concatenate([base_ids, probe_ids], axis=2).reshape(len(base_ids), -1)
        )
    return np.concatenate(cells)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, flip the rounding with the largest error."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.copysign(1, error)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale vectors by exact powers of two to avoid overflow, and return them with their norms."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _find_similarity_edges(vectors: DataFrame, settings: LatticeSettings) -> DataFrame:
    """Return edges (a, b, n), each connecting ``a`` to ``b`` and adding ``n`` to ``a``'s degree."""
    vector_type = dict(vectors.dtypes)["embedding"]
    hashed = map_slices(
        vectors.select(
            "vec_id", "copies", "embedding", xxhash64("label").alias("salt")
        ),
        "embedding",
        partial(_hash_vectors, settings=settings),
        f"vec_id long, copies long, embedding {vector_type}, cells array<long>",
    )
    hashed = materialize(hashed, "lattice-cells")
    members = _build_candidate_groups(hashed)
    large_cell_members = members.where(col("count") > settings.block_rows)
    cores = find_cores(hashed, large_cell_members, settings.min_cosine)
    row_weight = lit(1 / settings.block_rows)
    is_passive = col("in_main_core")
    tiles = assign_tiles(
        add_main_core_flag(members, cores), "vec_id", row_weight, is_passive
    )
    tiles = materialize(tiles.drop("n_blocks"), "tiles")
    # A core's id is one of its members' cell ids, and their pairs are already counted in that cell.
    prior_cells = F.filter(
        "cells", lambda cell: (cell < col("group")) | (cell == col("core"))
    )
    df = join_lookup(hashed, cores, "vec_id").join(broadcast_if_small(tiles), "vec_id")
    kernel = partial(_compare_tile, min_cosine=settings.min_cosine)
    edges = map_tiles(
        df.withColumn("cells", prior_cells), "vec_id", kernel, "a long, b long, n long"
    )
    edges = edges.unionByName(build_core_edges(hashed, cores))
    return materialize(
        edges.groupBy("a", "b").agg(F.sum("n").alias("n")), "vector-links"
    )


def _build_candidate_groups(hashed: DataFrame) -> DataFrame:
    """Return (``group``, ``vec_id``, ``count``) rows for the cells that contain candidate pairs.

    Near duplicates share dozens of cells. To avoid shuffling their vectors to each one, cells are
    deduplicated by a 128-bit digest of their member ids, keeping the lowest cell id.
    """
    entries = hashed.select("vec_id", explode("cells").alias("group"))
    shared = materialize(
        entries.groupBy("group").count().where("count > 1"), "shared-cells"
    )
    entries = materialize(
        join_lookup(entries, shared, "group").where("count > 1"), "shared-entries"
    )
    digest = struct(*(bit_xor(xxhash64(lit(salt), "vec_id")) for salt in range(2)))
    cells = entries.groupBy("group", "count").agg(digest.alias("digest"))
    deduped = (
        cells.groupBy("digest", "count")
        .agg(F.min("group").alias("group"))
        .drop("digest")
    )
    members = join_lookup(
        entries.drop("count"), materialize(deduped, "needed-cells"), "group"
    )
    return materialize(members.where("count > 1"), "cell-members")


def _hash_vectors(rows: pa.RecordBatch, settings: LatticeSettings) -> Sequence:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    cells = np.empty((len(rows), settings.tables * (settings.probes + 1)), np.int64)
    for length in np.unique(lengths):
        mask = lengths == length
        cells[mask] = lattice_cells(
            _to_matrix(rows["embedding"].filter(mask)), settings
        )
    cells = np.sort(cells + rows["salt"].to_numpy()[:, None])
    offsets = pa.array(np.arange(len(rows) + 1) * cells.shape[1], pa.int32())
    return *rows.columns[:3], pa.ListArray.from_arrays(offsets, cells.ravel())


def _compare_tile(tile: pa.RecordBatch, min_cosine: float) -> Sequence[np.ndarray]:
    ids = tile["vec_id"].to_numpy()
    side = tile["side"].to_numpy()
    adjacency = (side[:, None] == -side) & ~_already_compared_mask(tile["cells"])
    np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return ids[:0], ids[:0], ids[:0]
    vectors, norms = _rescale_with_norms(_to_matrix(tile["embedding"]))
    adjacency = np.triu(
        adjacency & (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine)
    )
    adjacency = adjacency | adjacency.T
    degrees = adjacency @ tile["copies"].to_numpy()
    has_edges = degrees > 0
    return (
        ids[has_edges],
        ids[label_components(adjacency)[has_edges]],
        degrees[has_edges],
    )


def _already_compared_mask(prior_cells: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of tile rows whose ``prior_cells`` overlap."""
    row_indices = np.repeat(np.arange(len(prior_cells)), np.diff(prior_cells.offsets))
    _, cells, counts = np.unique(
        prior_cells.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[cells]
    row_indices = row_indices[is_shared]
    cells = (np.cumsum(counts > 1) - 1)[cells[is_shared]]
    compared = np.zeros((len(prior_cells), len(prior_cells)), bool)
    n_shared = np.count_nonzero(counts > 1)
    for start in range(0, n_shared, CELLS_AT_ONCE):
        in_batch = (cells >= start) & (cells < start + CELLS_AT_ONCE)
        incidence = np.zeros(
            (len(prior_cells), min(CELLS_AT_ONCE, n_shared - start)), np.float32
        )
        incidence[row_indices[in_batch], cells[in_batch] - start] = 1
        compared |= incidence @ incidence.T > 0
    return compared
