"""Tests for E8 lattice decoding, LSH bucket recall and near-duplicate embedding detection."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import lattice_hashing
from riskloom.llm.lattice_hashing import (
    ROOTS,
    LatticeSettings,
    embedding_components,
    lattice_cells,
    nearest_e8_point,
)
from tests.support import collect_by_key


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    centres = nearest_e8_point(points)
    assert len(ROOTS) == 240
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        np.ptp(centres % 1, axis=1) == 0
    ).all()
    assert ((points - centres) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize(
    ("cosine", "least", "most"), [(0.98, 0.999, 1), (0.3, 0, 0.005)]
)
def test_collision_rate_is_within_bounds(cosine, least, most):
    base, noise = np.random.default_rng(0).standard_normal((2, 3000, 64))
    base = unit(base)
    orthogonal = unit(noise - base * (noise * base).sum(axis=1, keepdims=True))
    rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
    a, b = (lattice_cells(vectors, LatticeSettings()) for vectors in (base, rotated))
    assert least <= (a[:, :, None] == b[:, None]).any(axis=(1, 2)).mean() <= most


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_map_tiles = lattice_hashing.map_tiles

    def spy_map_tiles(df, *args):
        tiled_row_counts.append(df.count())
        return original_map_tiles(df, *args)

    monkeypatch.setattr(lattice_hashing, "map_tiles", spy_map_tiles)
    near_duplicate_expr = (
        "transform(sequence(1, 64), n -> 1e200 * (sin(n) + hash(id, n) / 4e10))"
    )
    df = spark.range(20_000).selectExpr(
        "id AS vec_id", f"{near_duplicate_expr} AS embedding", "1 AS label"
    )
    counts_df = embedding_components(df).groupBy("n_links", "component_id").count()
    assert counts_df.collect() == [(19_999, 0, 20_000)]
    assert tiled_row_counts == [0]


def test_invalid_or_incomparable_vectors_are_not_linked(spark, no_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1)]
    rows += [(31, [1e200, 2e200], 1), (32, [1e-200, 2e-200], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    actual = collect_by_key(embedding_components(df), "vec_id")
    assert [actual.pop(n)[1:] for n in (30, 31, 32)] == [
        (2, 30, True),
        *[(2, 30, False)] * 2,
    ]
    assert len(actual) == 16 and all(
        row[1:] == (0, n, True) for n, row in actual.items()
    )
