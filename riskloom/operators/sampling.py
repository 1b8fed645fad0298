"""Splits, folds and samples of exact size that depend only on the seed, the ids and the labels.

Applicants are ordered by a seeded hash of their id (see :func:`lot`). A subset of a class is the
rows between two hash thresholds, found with two narrow scans. Membership is a column expression, so
the full rows are never sorted, shuffled or joined. Unlike ``randomSplit`` and ``sampleBy``, this
gives exact counts and is deterministic across file layouts and retries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from riskloom.functions.scalars import flag
from riskloom.runtime import collect_bounded
from riskloom.sources.schemas import APPLICANT, TARGET

SPLITS = TRAIN, VALIDATION, TEST = "train", "validation", "test"
DEFAULT_SEED = 42
MAX_CLASSES = 16
# Hashes are counted in ranges that share this many leading bits. Only a few ranges are ever sorted.
RANGE_BITS = 12

# Row count per class label.
Quotas = Mapping[int, int]


@dataclass(frozen=True)
class SplitPlan:
    """Holdout sizes as fractions of all rows, and whether to stratify by class."""

    test: float = 0.15
    validation: float = 0.15
    stratify: bool = True

    def __post_init__(self) -> None:
        if min(self.test, self.validation) < 0 or self.test + self.validation >= 1:
            raise ValueError(
                "Split fractions must not be negative and must leave rows to train on"
            )

    def sizes(self, n_rows: int) -> tuple[int, int]:
        """Return the test and validation row counts, rounded up. Test rows are allocated first."""
        test = Fraction(str(self.test))
        validation = Fraction(str(self.validation))
        n_test = math.ceil(n_rows * test)
        return n_test, math.ceil((n_rows - n_test) * validation / (1 - test))


def in_split(name: str) -> Column:
    """Check whether a row's ``split`` equals ``name``."""
    return col("split") == name


def lot(seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of the applicant id; different salts give independent hashes.

    The hash is one-to-one on 64-bit ids, so distinct applicants never collide.
    """
    return xxhash64(lit(f"{seed}:{salt}"), col(APPLICANT).cast("long"))


def allocate_quotas(n_rows: int, class_sizes: Quotas) -> dict[int, int]:
    """Allocate ``n_rows`` in proportion to class sizes, using the largest remainder method."""
    total = max(sum(class_sizes.values()), 1)
    quotas = {label: n_rows * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (-(n_rows * class_sizes[label] % total), label)
    )
    for label in by_remainder[: n_rows - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class RandomOrdering:
    """Orders the rows of each class by hash. Without stratification, all rows form one class."""

    def __init__(self, labelled_df: DataFrame, id_hash: Column, stratify: bool = True):
        if TARGET not in labelled_df.columns:
            raise ValueError(f"The applications have no '{TARGET}' column")
        self._lot = id_hash
        self._label = col(TARGET) if stratify else lit(0)
        self._rows = labelled_df.select(
            self._label.alias("label"),
            shiftright(id_hash, 64 - RANGE_BITS).alias("range"),
            id_hash.alias("lot"),
        )
        counts_df = self._rows.groupBy("label", "range").count()
        self._ranges = collect_bounded(
            counts_df, MAX_CLASSES << RANGE_BITS, "ranges of classes"
        )
        self.sizes: Counter[int] = Counter()
        for label, _, n_rows in self._ranges:
            self.sizes[label] += n_rows
        if None in self.sizes:
            raise ValueError(f"{self.sizes[None]:,} applications have no {TARGET}")
        self._ranges.sort()

    def among_first(self, quotas: Sequence[Quotas]) -> list[Column]:
        """Return a predicate per quota mapping, true for the first ``quota`` rows of each class."""
        cutoffs = {
            cutoff
            for class_quotas in quotas
            for cutoff in class_quotas.items()
            if 0 < cutoff[1] < self.sizes[cutoff[0]]
        }
        hash_thresholds = self._lots_at(cutoffs) if cutoffs else {}

        def is_within_quota(class_quotas: Quotas) -> Column:
            condition = self._label.isin(
                [
                    label
                    for label in class_quotas
                    if class_quotas[label] >= self.sizes[label]
                ]
            )
            for label, quota in sorted(cutoffs & class_quotas.items()):
                condition |= (self._label == label) & (
                    self._lot <= hash_thresholds[label, quota]
                )
            return condition

        return [is_within_quota(class_quotas) for class_quotas in quotas]

    def _lots_at(self, positions: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """Return the hash at each ``(label, position)``; positions are 1-based within a class."""
        positions_by_location = {
            self._locate(*position): position for position in positions
        }
        _, ranges, ranks = zip(*positions_by_location, strict=True)
        rank = row_number().over(Window.partitionBy("label", "range").orderBy("lot"))
        ranked_df = self._rows.where(col("range").isin(*ranges)).withColumn(
            "rank", rank
        )
        rows = ranked_df.where(col("rank").isin(*ranks)).collect()
        hashes = {(row.label, row.range, row.rank): row.lot for row in rows}
        return {
            position: hashes[location]
            for location, position in positions_by_location.items()
        }

    def _locate(self, label: int, position: int) -> tuple[int, int, int]:
        """Return the label, hash range and rank within that range for a position in a class."""
        for _, hash_range, n_rows in (row for row in self._ranges if row[0] == label):
            if position <= n_rows:
                return label, hash_range, position
            position -= n_rows
        raise IndexError(f"Class {label} has too few rows")


def split_column(
    labelled_df: DataFrame, plan: SplitPlan = SplitPlan(), seed: int = DEFAULT_SEED
) -> Column:
    """Return a column that assigns each row to 'train', 'validation' or 'test'."""
    ordering = RandomOrdering(labelled_df, lot(seed, "split"), plan.stratify)
    n_test, n_validation = plan.sizes(ordering.sizes.total())
    test_quotas = Counter(allocate_quotas(n_test, ordering.sizes))
    validation_quotas = Counter(
        allocate_quotas(n_validation, ordering.sizes - test_quotas)
    )
    is_test, is_held_out = ordering.among_first(
        [test_quotas, test_quotas + validation_quotas]
    )
    return when(is_test, TEST).when(is_held_out, VALIDATION).otherwise(TRAIN)


def fold_column(
    labelled_df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a column that assigns each row to a stratified fold, numbered from 0.

    Fold sizes match a round-robin assignment that continues from one class to the next, so they
    differ by at most one, both overall and within each class.
    """
    ordering, n_assigned = RandomOrdering(labelled_df, lot(seed, f"{n_folds} folds")), 0
    fold_sizes = {}
    for label, size in sorted(ordering.sizes.items()):
        fold_sizes[label] = [
            len(range((fold - n_assigned) % n_folds, size, n_folds))
            for fold in range(n_folds)
        ]
        n_assigned += size
    boundaries = [
        {label: sum(fold_sizes[label][:fold]) for label in fold_sizes}
        for fold in range(1, n_folds)
    ]
    return sum(
        (flag(~is_before) for is_before in ordering.among_first(boundaries)), lit(0)
    )


def sample_membership_flags(
    labelled_df: DataFrame,
    sample_sizes: Sequence[int],
    stratify: bool,
    seed: int = DEFAULT_SEED,
) -> list[Column]:
    """Return a boolean membership column per sample size. Sizes are capped at the row count."""
    ordering = RandomOrdering(labelled_df, lot(seed, "sample"), stratify)
    n_rows = ordering.sizes.total()
    return ordering.among_first(
        [allocate_quotas(min(size, n_rows), ordering.sizes) for size in sample_sizes]
    )


def assign_splits(
    labelled_df: DataFrame, plan: SplitPlan = SplitPlan(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each applicant's id, target and assigned ``split``."""
    return labelled_df.select(
        APPLICANT, TARGET, split_column(labelled_df, plan, seed).alias("split")
    )


def draw_samples(
    labelled_df: DataFrame,
    sample_sizes: Sequence[int],
    stratify: bool,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``sample_size``, id and target of the rows in each sample."""
    memberships = zip(
        sample_membership_flags(labelled_df, sample_sizes, stratify, seed),
        sample_sizes,
        strict=True,
    )
    sample_size = explode(
        array(*(when(is_member, size) for is_member, size in memberships))
    )
    samples_df = labelled_df.select(sample_size.alias("sample_size"), APPLICANT, TARGET)
    return samples_df.where(col("sample_size").isNotNull())


def validate_splits(splits_df: DataFrame, labelled_df: DataFrame) -> None:
    """Raise unless each labelled applicant is in exactly one split and no others are assigned."""
    combined_df = splits_df.select(APPLICANT, lit(True).alias("assigned")).union(
        labelled_df.select(APPLICANT, lit(False))
    )
    is_valid = (count("*") == 2) & (count_if("assigned") == 1)
    n_invalid = (
        combined_df.groupBy(APPLICANT).agg(is_valid.alias("ok")).where("NOT ok").count()
    )
    if n_invalid:
        raise ValueError(f"{n_invalid:,} applicants are not in exactly one split")


def summarize_splits(splits_df: DataFrame) -> tuple[dict[str, int], int]:
    """Return the size of each split and a checksum over all ids, targets and splits.

    Duplicate ids raise an error, since their rows would have the same hash.
    """
    n_applicants, checksum, *sizes = splits_df.agg(
        count_distinct(APPLICANT),
        bit_xor(xxhash64(APPLICANT, TARGET, "split")),
        *(count_if(in_split(name)) for name in SPLITS),
    ).first()
    if n_applicants != sum(sizes):
        raise ValueError(
            f"{APPLICANT} must be filled and unique in the labelled applications"
        )
    return dict(zip(SPLITS, sizes, strict=True)), checksum or 0
