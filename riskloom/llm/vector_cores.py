"""Link dense clusters of near-duplicate vectors without pairwise comparison.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle
of a centroid match each other. They form a clique, called a core, whose edges are counted in linear
time. Cores are only an optimization: other vectors are still compared with all their candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from riskloom.llm.expressions import bind
from riskloom.llm.tables import broadcast_if_small, join_lookup, materialize

# Well above cosine rounding error, so no pair in a core falls below the similarity threshold.
ROUNDING_MARGIN = 1e-9


def find_cores(
    vectors: DataFrame, large_groups: DataFrame, min_cosine: float
) -> DataFrame:
    """Return (``vec_id``, ``core``), where all pairs in a core have similarity >= ``min_cosine``.

    ``vectors`` must have one non-zero, finite ``embedding`` per ``vec_id``. ``large_groups`` lists
    the members of each large ``group`` with its ``count``. Each vector is assigned to its largest
    group, whose id is also the core id. The centroid is the mean direction of the assigned vectors.
    """
    largest_group = F.max(struct("count", "group"))["group"].alias("core")
    assignments = materialize(
        large_groups.groupBy("vec_id").agg(largest_group), "vector-crowds"
    )
    if assignments.isEmpty():
        return assignments
    df = vectors.join(broadcast_if_small(assignments), "vec_id")
    df = df.select("vec_id", "core", _l2_normalize(col("embedding")).alias("direction"))
    sums = df.select("core", posexplode("direction")).groupBy("core", "pos").sum("col")
    sum_vector = sort_array(collect_list(struct("pos", "sum(col)")))["sum(col)"]
    centroids = sums.groupBy("core").agg(sum_vector.alias("centre"))
    centroids = materialize(
        centroids.withColumn("centre", _l2_normalize(col("centre"))), "centres"
    )
    df = join_lookup(df, centroids, "core", 8 * size("centre"))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    is_in_core = (
        _dot(col("direction"), col("centre")) >= half_angle_cosine + ROUNDING_MARGIN
    )
    return materialize(df.where(is_in_core).select("vec_id", "core"), "vector-cores")


def build_core_edges(vectors: DataFrame, cores: DataFrame) -> DataFrame:
    """Link each member ``a`` to its core's minimum id ``b``; ``n`` sums the others' ``copies``."""
    df = vectors.select("vec_id", "copies").join(broadcast_if_small(cores), "vec_id")
    totals = df.groupBy("core").agg(
        F.min("vec_id").alias("b"), F.sum("copies").alias("n_all")
    )
    df = join_lookup(df, materialize(totals, "core-totals"), "core")
    return df.selectExpr("vec_id AS a", "b", "n_all - copies AS n")


def add_main_core_flag(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Add ``in_main_core``, which flags members of the most common core in each ``group``."""
    df = join_lookup(members, cores, "vec_id")
    sizes = df.where("core IS NOT NULL").groupBy("group", "core").count()
    main_cores = sizes.groupBy("group").agg(
        F.max(struct("count", "core"))["core"].alias("main")
    )
    df = join_lookup(df, materialize(main_cores, "main-cores"), "group")
    return df.select(
        *members.columns, expr("(core = main) IS TRUE").alias("in_main_core")
    )


def _l2_normalize(vector: Column) -> Column:
    """Return the unit vector, or nulls for a zero vector. Rescales first to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind(divisor, lambda d: transform(values, lambda x: try_divide(x, d)))

    values = vector.cast("array<double>")
    scaled = divide(values, greatest(array_max(values), -array_min(values)))
    return bind(scaled, lambda v: divide(v, sqrt(_dot(v, v))))


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
