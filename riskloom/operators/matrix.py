"""Build the feature matrix by joining cached per-applicant history features onto applications."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, count_distinct

from riskloom.functions.sqltext import typed_array, string_array_literal
from riskloom.operators.history import HISTORY_SOURCES, TableLookup, get_history_source
from riskloom.operators.joins import left_join_all, tasks_to_join
from riskloom.operators.preparation import (
    MISSING_LEVEL,
    Packed,
    pack,
    pack_applications,
)
from riskloom.operators.rollup import Levels
from riskloom.runtime import parallel_map
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.store import Store, StoredTable


class Aggregate(NamedTuple):
    """One source's per-applicant features and the category levels used for its rate columns.

    ``version`` identifies the input files and the feature definition (``recipe``) used.
    """

    features: DataFrame
    levels: Levels
    version: str
    from_cache: bool


class AggregateCache:
    """Caches each source's aggregate in the table ``agg_<source>`` to avoid rereading history."""

    def __init__(self, store: Store, enabled: bool = True):
        self._store = store
        self._enabled = enabled

    def get(
        self,
        name: str,
        tables: TableLookup,
        version: str = "",
        levels: Levels | None = None,
    ) -> Aggregate:
        """Return a source's aggregate, building it unless the cached version and levels match.

        Pass ``levels`` to pin the rate columns for scoring; otherwise they are inferred from the data.
        """
        source = get_history_source(name)
        table = self._table(name)
        version = f"recipe {source.recipe} of {version}"
        metadata = table.notes if self._enabled else {}
        if metadata.get("version") == version:
            if (
                metadata["levels_are_own"]
                if levels is None
                else metadata["levels"] == levels
            ):
                return Aggregate(
                    table.read(), metadata["levels"], version, from_cache=True
                )
        resolved_levels = source.find_levels(tables) if levels is None else levels
        features = source.aggregate(tables, resolved_levels)
        if self._enabled:
            metadata = {
                "version": version,
                "levels": resolved_levels,
                "levels_are_own": levels is None,
            }
            features = table.replace(features, metadata)
        return Aggregate(features, resolved_levels, version, from_cache=False)

    def get_current(
        self,
        names: Sequence[str],
        tables: Tables,
        levels: Mapping[str, Levels] | None = None,
    ) -> dict[str, Aggregate]:
        """Return the named sources' aggregates, rebuilding those whose input files have changed."""
        sources = {name: get_history_source(name) for name in names}

        def get_aggregate(name: str) -> Aggregate:
            version = " ".join(
                tables.locate(table).fingerprint() for table in sources[name].tables
            )
            return self.get(
                name, tables, version, None if levels is None else levels[name]
            )

        return dict(
            zip(
                sources, parallel_map(tables.spark, get_aggregate, sources), strict=True
            )
        )

    def clear(self) -> None:
        """Invalidate all cached aggregates so they are rebuilt on next use."""
        for name in HISTORY_SOURCES:
            self._table(name).invalidate()

    def _table(self, name: str) -> StoredTable:
        return self._store.table(f"agg_{name}")


def join_features(
    applications: DataFrame, feature_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Left-join per-applicant feature tables onto applications, leaving nulls where unmatched."""
    # Use a sort-merge join: each table scales with applicants and is far larger in memory than on disk.
    lookups = [df.hint("merge") for df in feature_dfs]
    return left_join_all(
        applications, lookups, APPLICANT, tasks_to_join(applications, lookups)
    )


def join_packed_features(
    applications: DataFrame,
    feature_dfs: Sequence[DataFrame],
    carry: Collection[str] = (),
) -> Packed:
    """Return the equivalent of :func:`join_features` followed by :func:`pack_applications`.

    Each side is packed first, so a join copies two arrays instead of hundreds of columns.
    """
    packed_apps = pack_applications(applications, carry)
    packed_features = list(map(pack, feature_dfs))
    lookups = []
    numeric_arrays = []
    string_arrays = []
    for i, packed in enumerate(packed_features):
        renames = {"numbers": f"_numbers_{i}", "texts": f"_texts_{i}"}
        lookups.append(packed.rows.withColumnsRenamed(renames).hint("merge"))
        null_array = typed_array(["NULL"] * len(packed.numeric), "double")
        numeric_arrays.append(coalesce(renames["numbers"], null_array))
        string_arrays.append(
            coalesce(
                renames["texts"],
                string_array_literal([MISSING_LEVEL] * len(packed.text)),
            )
        )
    joined_df = left_join_all(
        packed_apps.rows, lookups, APPLICANT, tasks_to_join(applications, feature_dfs)
    )
    # Derived application features go after the raw application and history columns.
    n_raw = len(set(packed_apps.numeric) & set(applications.columns))
    raw = F.slice("numbers", 1, n_raw)
    derived = F.slice("numbers", n_raw + 1, len(packed_apps.numeric))
    arrays = {
        "numbers": concat(raw, *numeric_arrays, derived),
        "texts": concat("texts", *string_arrays),
    }
    return Packed(
        joined_df.withColumns(arrays).select(packed_apps.rows.columns),
        sum((packed.numeric for packed in packed_features), packed_apps.numeric[:n_raw])
        + packed_apps.numeric[n_raw:],
        sum((packed.text for packed in packed_features), packed_apps.text),
    )


def write_feature_matrix(
    applications: DataFrame, feature_dfs: Iterable[DataFrame], table: StoredTable
) -> DataFrame:
    """Write the result of :func:`join_features`, provided each application appears exactly once."""

    def validate_row_counts(matrix: DataFrame) -> None:
        expected = applications.count()
        n_rows, n_applicants = matrix.agg(count("*"), count_distinct(APPLICANT)).first()
        if not n_rows == n_applicants == expected:
            raise ValueError(
                f"{expected:,} applications gave {n_rows:,} rows of {n_applicants:,} applicants; "
                f"{APPLICANT} must be filled and unique"
            )

    return table.replace(
        join_features(applications, feature_dfs), check=validate_row_counts
    )
