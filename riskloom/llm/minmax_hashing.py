"""Near-duplicate detection by min-max hashing (Ji et al., "Min-max hash for Jaccard similarity").

Under a random permutation, two sets are as likely to share their maximum as their minimum. Each
permutation therefore yields two signature values per evaluation, with slightly lower variance than
two independent permutations. Documents that match on an LSH band of the signature become
candidates, which are then verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from riskloom.llm.batches import (
    WordSplitter,
    map_slices,
    concat_ranges,
    find_run_boundaries,
)
from riskloom.llm.components import add_connected_components
from riskloom.llm.expressions import select_doc_text
from riskloom.llm.tables import broadcast_if_small, join_lookup, materialize
from riskloom.llm.tiles import assign_tiles, label_components, map_tiles

MAX_MATRIX_CELLS = 1 << 22
# Shingles in more than this fraction of a tile's rows are counted by matrix product, not pairwise.
COMMON_SHINGLE_FRACTION = 1 / 32

_split_words = WordSplitter(b" \t\n\v\f\r")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinMaxSettings:
    """Settings for matching documents with a Jaccard similarity of at least ``min_percent``.

    Each shingle has ``shingle_words`` words. With the default bands, the false negative rate is
    about 6 in 100,000 pairs at exactly 80% similarity, and 3 in 10 million at 85%. A task compares
    two blocks at a time, each of about ``block_rows`` documents or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 6
    block_rows: int = 1024
    block_shingles: int = 1_000_000
    seed: int = 42

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError(
                "bands must be even: one half holds minima and the other maxima"
            )


def near_duplicate_components(
    docs: DataFrame, settings: MinMaxSettings = MinMaxSettings()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.

    Words are ASCII-lowercased. Text shorter than the shingle size yields one shingle of all its
    words. Rows with no words, null text or a null id match nothing and are kept. Rows that share an
    id are treated as one document with multiple texts. Other columns are ignored.
    """
    texts = select_doc_text(docs)
    schema = "doc_id long, n_shingles long, digest string, bands array<long>"
    sketches = map_slices(
        texts, "text", partial(_compute_sketches, settings=settings), schema
    )
    digest = when(col("doc_id").isNotNull() & (col("n_shingles") > 0), col("digest"))
    sketches = materialize(sketches.withColumn("digest", digest), "min-max-sketches")

    digest_aggs = F.min("doc_id").alias("first_id"), count("*").alias("n")
    duplicate_digests = (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*digest_aggs)
        .where("n > 1")
    )
    rows = join_lookup(
        sketches, materialize(duplicate_digests.drop("n"), "copied-sets"), "digest"
    )
    rows = rows.withColumn("first_id", coalesce("first_id", "doc_id"))

    members = _build_candidate_groups(
        rows.where("digest IS NOT NULL AND doc_id = first_id")
    )
    edges = _verify_candidates(texts, members, settings)
    return add_connected_components(rows, "first_id", edges).select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinMaxSettings = MinMaxSettings()
) -> DataFrame:
    """Deduplicate to the row with the minimum id in each component, preserving all columns.

    Ties on id are broken by text in descending order. All rows with a null id are kept.
    """
    components = near_duplicate_components(docs, settings).where("doc_id IS NOT NULL")
    duplicate_ids = (
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids = materialize(duplicate_ids, "duplicate-ids")
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = duplicate_ids.where("kept").select("doc_id")
    if not tied_ids.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("row.text"))
        )
        tied_rows = rows.join(broadcast_if_small(tied_ids), "doc_id", "left_semi")
        deduped = deduped.unionByName(
            tied_rows.withColumn("place", row_number).where("place = 1").drop("place")
        )
    return deduped.select("row.*")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words, bounds = _split_words(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(bounds[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    starts = bounds[:-1] + width * np.arange(len(texts))
    n_words = np.diff(bounds)
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def min_max_signatures(
    sets: Sequence[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's per-permutation minima followed by its maxima. Sets must be non-empty."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**32, n_permutations, np.uint32) | 1
    )
    signatures = np.empty((2, n_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(-1, len(sets)).T


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes, with a zero diagonal."""
    n = len(sets)
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(
        np.arange(n, dtype=np.int32), [len(shingles) for shingles in sets]
    )[order]
    bounds = find_run_boundaries(values[order])
    starts, counts = bounds[:-1], np.diff(bounds)
    is_common = counts > max(1, n * COMMON_SHINGLE_FRACTION)

    intersections = np.zeros(n * n, np.int32)
    is_rare = ~is_common & (counts > 1)
    left = concat_ranges(starts[is_rare], counts[is_rare] - 1)
    right = left + 1
    ends = np.repeat(bounds[1:][is_rare], counts[is_rare] - 1)
    while len(left):
        np.add.at(
            intersections, set_ids[left] * np.int64(n) + set_ids[right], np.int32(1)
        )
        has_next = right + 1 < ends
        left = left[has_next]
        right = right[has_next] + 1
        ends = ends[has_next]
    intersections = intersections.reshape(n, n) + intersections.reshape(n, n).T

    common_indices = np.flatnonzero(is_common)
    chunk_size = max(1, MAX_MATRIX_CELLS // n)
    for offset in range(0, len(common_indices), chunk_size):
        chunk = common_indices[offset : offset + chunk_size]
        incidence = np.zeros((len(chunk), n), np.float32)
        chunk_set_ids = set_ids[concat_ranges(starts[chunk], counts[chunk])]
        incidence[np.repeat(np.arange(len(chunk)), counts[chunk]), chunk_set_ids] = 1
        intersections += (incidence.T @ incidence).astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return intersections


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _compute_sketches(rows: pa.RecordBatch, settings: MinMaxSettings) -> Sequence:
    sets = shingle_sets(rows["text"], settings.shingle_words)
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
    ]
    shape = (settings.bands, settings.band_rows)
    signatures = min_max_signatures(padded_sets, np.prod(shape) // 2, settings.seed)
    multipliers = np.random.default_rng([settings.seed, 1]).integers(
        -(2**63), 2**63, shape
    )
    band_hashes = (signatures.reshape(-1, *shape) * multipliers).sum(axis=2)
    offsets = pa.array(np.arange(len(sets) + 1) * settings.bands, pa.int32())
    return (
        rows["doc_id"],
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
        pa.ListArray.from_arrays(offsets, band_hashes.ravel()),
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (``group``, ``doc_id``, ``n_shingles``) rows, with each shared LSH bucket in one group.

    Near-duplicates share many buckets, so buckets are merged to avoid shuffling a text once per
    bucket. Each bucket is labeled with its minimum document id (the pivot), then relabeled with the
    minimum pivot of any document sharing that label. Stopping after two propagation steps prevents
    chains of random collisions from merging everything into one group.
    """
    entries = sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    id_range_aggs = F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    shared_buckets = (
        entries.groupBy("bucket").agg(*id_range_aggs).where("pivot < last").drop("last")
    )
    entries = join_lookup(
        entries, materialize(shared_buckets, "shared-buckets"), "bucket"
    )
    by_document = entries.where("pivot IS NOT NULL").groupBy("doc_id", "n_shingles")
    candidates = materialize(
        by_document.agg(collect_set("pivot").alias("pivots")), "candidates"
    )
    members = candidates.withColumn("pivot", explode("pivots"))
    groups = members.groupBy("pivot").agg(F.min(array_min("pivots")).alias("group"))
    members = join_lookup(members, materialize(groups, "bucket-groups"), "pivot")
    return materialize(
        members.select("group", "doc_id", "n_shingles").distinct(), "group-members"
    )


def _verify_candidates(
    texts: DataFrame, members: DataFrame, settings: MinMaxSettings
) -> DataFrame:
    """Return edges (a, b) that connect the documents in a group that meet the similarity threshold.

    Large groups take two passes. The first compares all members against a single block, which
    connects a large cluster of near-duplicates in linear time. The second compares only the members
    outside the largest component against all others.
    """
    shingle_load = least(col("n_shingles") / settings.block_shingles, lit(0.5))
    load = greatest(shingle_load, lit(1 / settings.block_rows))

    def find_edges(rows: DataFrame, is_passive: Column) -> DataFrame:
        tiles = assign_tiles(rows, "doc_id", load, is_passive)
        # A two-block tile also covers the pairs within each block.
        tiles = tiles.where("side != 0 OR n_blocks = 1").select(
            "doc_id", "group", "tile"
        )
        tiled_texts = texts.join(
            broadcast_if_small(materialize(tiles, "tiles")), "doc_id"
        )
        return map_tiles(
            tiled_texts,
            "doc_id",
            partial(_compare_tile, settings=settings),
            "a long, b long",
        )

    large_groups = (
        members.groupBy("group").agg(ceil(F.sum(load)).alias("n")).where("n > 2")
    )
    large_groups = materialize(large_groups, "crowded-groups")
    if large_groups.isEmpty():
        return find_edges(members, lit(False))
    members = join_lookup(members, large_groups, "group")
    initial_edges = find_edges(
        members, expr("n IS NOT NULL AND pmod(hash(doc_id), 2 * n) > 0")
    )
    initial_edges = materialize(initial_edges, "first-links")
    labeled = materialize(
        add_connected_components(
            members.where("n IS NOT NULL"), "doc_id", initial_edges
        ),
        "crowds",
    )
    largest_id = F.max(struct("count", "component_id"))["component_id"].alias("main_id")
    largest_components = (
        labeled.groupBy("group", "component_id")
        .count()
        .groupBy("group")
        .agg(largest_id)
    )
    labeled = join_lookup(
        labeled, materialize(largest_components, "main-components"), "group"
    )
    return initial_edges.unionByName(
        find_edges(labeled, col("component_id") == col("main_id"))
    )


def _compare_tile(
    tile: pa.RecordBatch, settings: MinMaxSettings
) -> Sequence[np.ndarray]:
    ids = tile["doc_id"].to_numpy()
    sets = shingle_sets(tile["text"], settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = pairwise_intersection_sizes(sets)
    percent = np.int64(settings.min_percent)
    adjacency = (intersections > 0) & (
        (100 + percent) * intersections >= percent * (sizes[:, None] + sizes)
    )
    roots = ids[label_components(adjacency)]
    return ids[ids != roots], roots[ids != roots]
