"""Tree model inherited from an earlier loan portfolio, loaded from the ``saved_model`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.columns import numeric_columns
from riskloom.functions.sqltext import typed_array, identifier
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.cleaning import (
    APPLICATION_RATIOS,
    add_ratios,
    clean_application_form,
)
from riskloom.operators.decisions import PROBABILITY, add_decision
from riskloom.operators.history import roll_up_credits, roll_up_payments
from riskloom.operators.joins import join_lookups
from riskloom.runtime import parallel_map
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, NON_FEATURE_COLUMNS
from riskloom.sources.store import Store

# Supported in addition to the numeric application columns: one ratio and two history features.
SUPPORTED_RATIOS = tuple(
    ratio for ratio in APPLICATION_RATIOS if ratio.name == "credit_term"
)
SUPPORTED_HISTORY_FEATURES = {
    "ins_late_mean": ("installments_payments", roll_up_payments),
    "buro_active_count": ("bureau", roll_up_credits),
}


@dataclass(frozen=True)
class InheritedModel:
    """A tree ensemble and an applicant-level table for each history feature that it uses.

    The trees handle missing values natively, so no fitted preprocessing is needed.
    """

    trees: TreeEnsemble
    history: Mapping[str, DataFrame]

    @classmethod
    def load(cls, tables: Tables) -> InheritedModel:
        trees = TreeEnsemble.from_table(tables["saved_model"])
        history = {
            feature: roll_up(tables[source]).select(APPLICANT, feature)
            for feature, (source, roll_up) in SUPPORTED_HISTORY_FEATURES.items()
            if feature in trees.names
        }
        return cls(trees, history)

    def with_stored_history(self, tables: Tables, store: Store) -> InheritedModel:
        """Return a copy using cached history features, rebuilt if their source files changed."""

        def load_or_rebuild(feature: str) -> DataFrame:
            table, (source, _) = (
                store.table(f"feature_{feature}"),
                SUPPORTED_HISTORY_FEATURES[feature],
            )
            metadata = {"version": tables.locate(source).fingerprint()}
            if table.notes == metadata:
                return table.read()
            return table.replace(self.history[feature], metadata)

        feature_dfs = parallel_map(store.spark, load_or_rebuild, self.history)
        return InheritedModel(
            self.trees, dict(zip(self.history, feature_dfs, strict=True))
        )

    @property
    def names(self) -> Sequence[str]:
        return self.trees.names

    def inputs(
        self, applications_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the ``inputs`` array; unavailable features are null."""
        available_features = {
            *numeric_columns(
                applications_df, exclude=(*NON_FEATURE_COLUMNS, *passthrough_cols)
            ),
            *(ratio.name for ratio in SUPPORTED_RATIOS),
            *self.history,
        }
        cleaned_df = add_ratios(
            clean_application_form(applications_df, flag_not_employed=False),
            SUPPORTED_RATIOS,
        )
        joined_df = join_lookups(cleaned_df, self.history.values(), APPLICANT)
        available_features &= set(joined_df.columns)
        input_exprs = (
            f"double({identifier(name) if name in available_features else 'NULL'})"
            for name in self.names
        )
        return joined_df.select(
            *passthrough_cols, typed_array(input_exprs, "double").alias("inputs")
        )

    def decide(
        self,
        applications_df: DataFrame,
        passthrough_cols: Sequence[str],
        threshold: float,
    ) -> DataFrame:
        """Return :meth:`inputs` with ``probability_default`` and ``decision`` columns added."""
        scored_df = self.trees.score(
            self.inputs(applications_df, passthrough_cols), PROBABILITY
        )
        return add_decision(scored_df, threshold)

    def explain(
        self, applications_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return :meth:`inputs` with ``attributions`` and ``base_value`` columns added."""
        return self.trees.attributions(self.inputs(applications_df, passthrough_cols))
