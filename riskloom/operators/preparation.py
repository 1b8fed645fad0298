"""Preprocess applications into model inputs, fitting all parameters on training rows only.

Missing numeric values are imputed with the exact training median and get a 0/1 missing flag.
Categorical columns are one-hot encoded, with rare and unseen levels pooled. Numeric inputs are
standardised for the linear model.

The hundreds of feature columns are first packed into two arrays. This keeps query plans small, and
the plans for different cross-validation folds differ only in their literals.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    transform,
    var_pop,
    when,
)

from riskloom.functions.columns import numeric_columns, string_columns
from riskloom.functions.naming import make_unique_names
from riskloom.functions.sqltext import typed_array, typed_literal, identifier, text
from riskloom.operators.batches import BatchInput, by_position
from riskloom.operators.cleaning import add_ratios, clean_application_form
from riskloom.operators.quantiles import series_quantiles
from riskloom.operators.reshape import explode_with_position
from riskloom.runtime import checkpoint, run_in_parallel
from riskloom.sources.schemas import NON_FEATURE_COLUMNS

MISSING_LEVEL = "Missing"
# Minimum fraction of training rows a level needs to get its own one-hot indicator.
MIN_LEVEL_SHARE = Fraction(1, 100)
VALUE = "value"
MISSING = "missing"
LEVEL = "level"
INFREQUENT = "infrequent"
FLAG_PREFIX = "MISSING:"

Name = TypeVar("Name", bound=Hashable)


@dataclass(frozen=True)
class Packed:
    """A DataFrame with features packed into ``numbers`` and ``texts`` arrays, plus their names."""

    rows: DataFrame
    numeric: tuple[str, ...]
    text: tuple[str, ...]

    def number(self, feature: str) -> Column:
        return col("numbers")[self.numeric.index(feature)]

    def where(self, condition: Column) -> Packed:
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, column: Column) -> Packed:
        return replace(self, rows=self.rows.withColumn(name, column))

    def checkpointed(self) -> Packed:
        return replace(self, rows=checkpoint(self.rows))


def pack(
    frame: DataFrame, carry: Collection[str] = (), only: Collection[str] | None = None
) -> Packed:
    """Pack the numeric and string columns into arrays, restricted to ``only`` if provided.

    Id, target and ``carry`` columns pass through unpacked.
    """
    passthrough_cols = [
        name for name in frame.columns if name in NON_FEATURE_COLUMNS or name in carry
    ]
    excluded_cols = (
        set(passthrough_cols)
        if only is None
        else {*passthrough_cols, *(set(frame.columns) - set(only))}
    )
    numeric_cols = numeric_columns(frame, excluded_cols)
    string_cols = string_columns(frame, excluded_cols)
    unsupported_cols = set(frame.columns) - {
        *excluded_cols,
        *numeric_cols,
        *string_cols,
    }
    if unsupported_cols:
        raise TypeError(
            f"Cast or drop the columns {sorted(unsupported_cols)}: they aren't numbers or text"
        )
    numeric_exprs = (
        f"nanvl(double({identifier(name)}), NULL)" for name in numeric_cols
    )
    string_exprs = (
        f"coalesce({identifier(name)}, {text(MISSING_LEVEL)})" for name in string_cols
    )
    arrays = typed_array(numeric_exprs, "double").alias("numbers"), typed_array(
        string_exprs, "string"
    ).alias("texts")
    return Packed(
        frame.select(*passthrough_cols, *arrays),
        tuple(numeric_cols),
        tuple(string_cols),
    )


def pack_applications(
    applications: DataFrame,
    carry: Collection[str] = (),
    only: Collection[str] | None = None,
) -> Packed:
    """Clean raw applications, add ratio features, and :func:`pack` the result."""
    return pack(add_ratios(clean_application_form(applications)), carry, only)


@dataclass(frozen=True)
class ModelInput:
    """A single model input and the fitted parameters used to compute it from its ``feature``.

    ``levels`` holds the one level that a 'level' input matches, or all the levels that an
    'infrequent' input excludes.
    """

    name: str
    feature: str
    kind: str
    median: float | None = None
    center: float = 0.0
    scale: float = 1.0
    levels: tuple[str, ...] = ()

    @property
    def level(self) -> str:
        return self.levels[0] if self.kind == LEVEL else ""


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor. Inputs are ordered as values, missing flags, then one-hot indicators."""

    inputs: tuple[ModelInput, ...]

    @property
    def names(self) -> list[str]:
        return [item.name for item in self.inputs]

    def features(self, *kinds: str) -> list[str]:
        """Return the source columns for inputs of the given kinds, or for all inputs by default."""
        return list(
            dict.fromkeys(
                i.feature for i in self.inputs if i.kind in kinds or not kinds
            )
        )

    @property
    def categories(self) -> list[str]:
        return self.features(LEVEL, INFREQUENT)

    def numbered(self, *kinds: str) -> list[tuple[int, ModelInput]]:
        """Return inputs of the given kinds, each with its index in the ``inputs`` array."""
        return [
            (idx, item) for idx, item in enumerate(self.inputs) if item.kind in kinds
        ]

    def unscaled(self) -> Preparation:
        """Return a copy without standardisation, which tree models don't need."""
        return Preparation(
            tuple(replace(item, center=0.0, scale=1.0) for item in self.inputs)
        )

    def of_features(self, features: Collection[str]) -> Preparation:
        """Return a copy restricted to ``features``, as if fitted on only those columns."""
        return Preparation(
            tuple(item for item in self.inputs if item.feature in features)
        )

    def apply(self, packed: Packed) -> DataFrame:
        """Return the passthrough columns and ``inputs``, a fixed-length array with no nulls."""
        return self.add_inputs(packed).drop("numbers", "texts")

    def add_inputs(self, packed: Packed) -> DataFrame:
        """Add the ``inputs`` column as in :meth:`apply`, but keep the packed arrays."""
        numbers, texts = col("numbers"), col("texts")

        def standardize(value: Column, rule: Column) -> Column:
            return (value - rule["center"]) / rule["scale"]

        def impute_and_scale(rule: Column) -> Column:
            return standardize(coalesce(numbers[rule["at"]], rule["median"]), rule)

        def encode_missing_flag(rule: Column) -> Column:
            return standardize(
                when(numbers[rule["at"]].isNull(), 1.0).otherwise(0.0), rule
            )

        def one_hot_encode(rule: Column) -> Column:
            in_levels = array_contains(rule["levels"], texts[rule["at"]])
            return when(in_levels == (rule["kind"] == LEVEL), 1.0).otherwise(0.0)

        inputs = concat(
            transform(self._rules(packed.numeric, VALUE), impute_and_scale),
            transform(self._rules(packed.numeric, MISSING), encode_missing_flag),
            transform(self._rules(packed.text, LEVEL, INFREQUENT), one_hot_encode),
        )
        return packed.rows.withColumn("inputs", inputs)

    def feed(self, packed: Packed) -> BatchInput:
        """Return the batch equivalent of :meth:`apply` for models that already use Arrow batches.

        Tasks receive only the packed arrays and preprocess them with vectorised column operations.
        """
        numeric_inputs = self._placed(packed.numeric, VALUE) + self._placed(
            packed.numeric, MISSING
        )
        indicators = self._placed(packed.text, LEVEL, INFREQUENT)
        levels = list(
            dict.fromkeys(level for _, item in indicators for level in item.levels)
        )
        level_masks = [
            np.array([x in item.levels for x in levels] + [False])
            for _, item in indicators
        ]
        n_numbers = len(packed.numeric)
        n_texts = len(packed.text)

        def transform_batch(numbers: pa.Array, texts: pa.Array) -> np.ndarray:
            raw_values = by_position(numbers, n_numbers)
            inputs = np.empty((len(numeric_inputs) + len(indicators), len(numbers)))
            for i, (col_idx, item) in enumerate(numeric_inputs):
                is_missing = np.isnan(raw_values[col_idx])
                median = np.float64(item.median)
                inputs[i] = (
                    np.where(is_missing, median, raw_values[col_idx])
                    if item.kind == VALUE
                    else is_missing
                )
                if (item.center, item.scale) != (0, 1):
                    inputs[i] = (inputs[i] - item.center) / item.scale
            codes = pc.index_in(
                texts.flatten(), pa.array(levels, texts.type.value_type)
            )
            codes = codes.fill_null(len(levels)).to_numpy().reshape(len(texts), n_texts)
            for i, (col_idx, item) in enumerate(indicators):
                inputs[len(numeric_inputs) + i] = level_masks[i].take(
                    codes[:, col_idx]
                ) == (item.kind == LEVEL)
            return inputs

        return BatchInput(("numbers", "texts"), transform_batch)

    def to_json(self) -> list[dict]:
        return [asdict(item) for item in self.inputs]

    @classmethod
    def from_json(cls, records: Sequence[Mapping]) -> Preparation:
        inputs = (ModelInput(**fields) for fields in records)
        return cls(tuple(replace(item, levels=tuple(item.levels)) for item in inputs))

    def _placed(
        self, columns: Sequence[str], *kinds: str
    ) -> list[tuple[int, ModelInput]]:
        """Return inputs of the given kinds, each with its feature's index in the packed columns."""
        index_by_name = {name: col_idx for col_idx, name in enumerate(columns)}
        missing_cols = [
            feature for feature in self.features(*kinds) if feature not in index_by_name
        ]
        if missing_cols:
            raise ValueError(
                f"The columns {missing_cols} are absent, or have changed their type"
            )
        return [
            (index_by_name[item.feature], item)
            for item in self.inputs
            if item.kind in kinds
        ]

    def _rules(self, columns: Sequence[str], *kinds: str) -> Column:
        """Return inputs of the given kinds as an array literal; ``at`` is the packed feature index."""
        rules = [
            {"at": col_idx, **vars(item)}
            for col_idx, item in self._placed(columns, *kinds)
        ]
        fields = "at int, kind string, median double, center double, scale double"
        return typed_literal(rules, f"array<struct<{fields}, levels array<string>>>")


def fit_preparation(train_data: Packed, scale: bool = True) -> Preparation:
    """Fit a preprocessor on all rows of ``train_data``."""
    return fit_preparations(train_data, {"all": lit(True)}, scale)["all"]


def fit_preparations(
    packed: Packed, subsets: Mapping[Name, Column], scale: bool = True
) -> dict[Name, Preparation]:
    """Fit one preprocessor per row subset, sharing the same passes over the data.

    The data collected to the driver for each subset is bounded by the column count: one row per
    numeric column, and at most 100 levels per string column.
    """
    memberships = array(
        *(when(condition, i) for i, condition in enumerate(subsets.values()))
    )
    subsets_df = packed.rows.select(
        explode(memberships).alias("subset"), "numbers", "texts"
    )
    subsets_df = subsets_df.where(col("subset").isNotNull())
    subset_sizes = list(
        packed.rows.agg(
            *(count_if(condition) for condition in subsets.values())
        ).first()
    )
    values_df = subsets_df.select(
        "subset", explode_with_position("numbers", "at", "value")
    )

    def collect_by_key(summary: DataFrame) -> dict[tuple[int, int], Row]:
        return {(row.subset, row.at): row for row in summary.collect()}

    medians, moments, levels = run_in_parallel(
        subsets_df.sparkSession,
        lambda: (
            collect_by_key(_compute_medians(packed, list(subsets.values())))
            if packed.numeric
            else {}
        ),
        lambda: (
            collect_by_key(_compute_moments(values_df))
            if packed.numeric and scale
            else {}
        ),
        lambda: (
            collect_by_key(_common_levels(subsets_df, subset_sizes))
            if packed.text
            else {}
        ),
    )

    def build_preparation(subset: int) -> Preparation:
        values, flags, indicators = [], [], []
        for col_idx, feature in enumerate(packed.numeric):
            stats = medians.get((subset, col_idx))
            missing_rate = (
                (subset_sizes[subset] - stats.n_values) / subset_sizes[subset]
                if stats
                else 1.0
            )
            if stats:
                item = ModelInput(feature, feature, VALUE, stats.median)
                values.append(
                    _fit_scaling(item, moments[subset, col_idx], missing_rate)
                    if scale
                    else item
                )
            if missing_rate:
                flags.append(_missing_flag_input(feature, missing_rate))
        for col_idx, feature in enumerate(packed.text):
            if (subset, col_idx) in levels:
                indicators += _level_inputs(feature, levels[subset, col_idx])
        inputs = values + flags + indicators
        names = make_unique_names(item.name for item in inputs)
        fitted = Preparation(
            tuple(replace(i, name=n) for i, n in zip(inputs, names, strict=True))
        )
        return fitted if scale else fitted.unscaled()

    return {name: build_preparation(subset) for subset, name in enumerate(subsets)}


def is_common_level(n_level_rows: Column, n_training_rows: Column) -> Column:
    """Check whether a level's frequency reaches :data:`MIN_LEVEL_SHARE`, using exact arithmetic."""
    return (
        n_level_rows * MIN_LEVEL_SHARE.denominator
        >= n_training_rows * MIN_LEVEL_SHARE.numerator
    )


def _compute_medians(packed: Packed, subsets: Sequence[Column]) -> DataFrame:
    """Compute column medians per subset, reading each row once per pass even if subsets overlap."""
    n_columns = len(packed.numeric)
    memberships = (
        condition.eqNullSafe(True).alias(f"in_{i}")
        for i, condition in enumerate(subsets)
    )

    def iter_non_null_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        numbers = by_position(batch["numbers"], n_columns)
        for membership in batch.columns[1:]:
            row_indices = np.flatnonzero(membership.to_numpy(zero_copy_only=False))
            for column in numbers:
                values = column.take(row_indices)
                yield values.compress(~np.isnan(values))

    df = packed.rows.select("numbers", *memberships)
    medians = series_quantiles(df, iter_non_null_values, {"median": 0.5})
    index_exprs = f"at div {n_columns} AS subset", f"at % {n_columns} AS at"
    return medians.selectExpr(*index_exprs, "n_values", "median")


def _compute_moments(values_df: DataFrame) -> DataFrame:
    return (
        values_df.where(col("value").isNotNull())
        .groupBy("subset", "at")
        .agg(
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            (F.min("value") == F.max("value")).alias("is_constant"),
        )
    )


def _common_levels(subsets_df: DataFrame, subset_sizes: Sequence[int]) -> DataFrame:
    is_common = is_common_level(
        col("count"), typed_literal(subset_sizes, "array<bigint>")[col("subset")]
    )
    return (
        subsets_df.select("subset", explode_with_position("texts", "at", "level"))
        .groupBy("subset", "at", "level")
        .count()
        .groupBy("subset", "at")
        .agg(
            collect_list(when(is_common, col("level"))).alias("common"),
            bool_or(~is_common).alias("has_rare"),
        )
    )


def _fit_scaling(
    model_input: ModelInput, moments: Row, missing_rate: float
) -> ModelInput:
    """Derive the imputed column's mean and stddev from the moments of its non-null values."""
    if moments.is_constant:
        return replace(model_input, center=model_input.median)
    shift = model_input.median - moments.mean
    stddev = math.sqrt(
        (1 - missing_rate) * (moments.variance + missing_rate * shift * shift)
    )
    return replace(
        model_input, center=moments.mean + missing_rate * shift, scale=stddev or 1.0
    )


def _missing_flag_input(feature: str, missing_rate: float) -> ModelInput:
    stddev = math.sqrt(missing_rate * (1 - missing_rate)) or 1.0
    return ModelInput(
        FLAG_PREFIX + feature, feature, MISSING, center=missing_rate, scale=stddev
    )


def _level_inputs(feature: str, level_stats: Row) -> list[ModelInput]:
    common = tuple(sorted(level_stats.common))
    inputs = [
        ModelInput(f"{feature}_{level}", feature, LEVEL, levels=(level,))
        for level in common
    ]
    if level_stats.has_rare:
        inputs.append(
            ModelInput(f"{feature}_{INFREQUENT}", feature, INFREQUENT, levels=common)
        )
    return inputs
