"""Aggregate each of the five credit history sources to one feature row per applicant."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import string_columns
from riskloom.operators.cleaning import (
    DATE_SENTINEL,
    Ratio,
    add_ratios,
    replace_sentinels_with_null,
)
from riskloom.operators.joins import skew_aware_join, tasks_to_join
from riskloom.operators.repayment import add_payment_behaviour
from riskloom.operators.rollup import (
    Levels,
    collect_top_levels,
    observed_levels,
    roll_up,
    top_levels,
)
from riskloom.runtime import run_in_parallel
from riskloom.sources.schemas import APPLICANT, CREDIT

# Categorical columns of the bureau table (credits at other lenders).
BUREAU_CATEGORIES = ("credit_active", "credit_currency", "credit_type")
# Previous application date columns that hold DATE_SENTINEL if the loan never reached that stage.
REQUEST_DATES = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
REQUEST_RATIO = Ratio("app_credit_ratio", "amt_application", "amt_credit")
LEVELS_PER_REQUEST_CATEGORY = 6
MONTHLY_STATUS = "status"
STATEMENT_STATUS = "name_contract_status"


class TableLookup(Protocol):
    """An object that looks up tables by name, such as a ``Tables`` catalog or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class HistorySource:
    """The feature definition for one history source.

    Category levels are found in a separate step because scoring must use the levels from training,
    even if the tables have changed since. Increment ``recipe`` when the feature definition changes
    to invalidate cached features.
    """

    tables: tuple[str, ...]
    count_column: str
    find_levels: Callable[[TableLookup], Levels]
    aggregate: Callable[[TableLookup, Levels], DataFrame]
    recipe: int = 1

    @property
    def prefix(self) -> str:
        """The prefix shared by this source's feature names."""
        return self.count_column.removesuffix("count")


def join_monthly_status_summary(
    bureau: DataFrame, bureau_balance: DataFrame, statuses: Iterable[str]
) -> DataFrame:
    """Left-join each credit's ``bb_*`` monthly status aggregates onto ``bureau``."""
    summary = roll_up(
        bureau_balance,
        CREDIT,
        "bb",
        statistics=("min", "max"),
        levels={MONTHLY_STATUS: list(statuses)},
        counts={"months_count": lit(True)},
    )
    return skew_aware_join(
        bureau, [summary], CREDIT, n_tasks=tasks_to_join(bureau, [summary])
    )


def roll_up_credits(credits: DataFrame, levels: Levels | None = None) -> DataFrame:
    """Aggregate credits at other lenders into per-applicant ``buro_*`` features."""
    counts = {"count": lit(True), "active_count": col("credit_active") == "Active"}
    return roll_up(credits, APPLICANT, "buro", levels=levels, counts=counts)


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Aggregate instalment payments into per-applicant ``ins_*`` features."""
    return roll_up(add_payment_behaviour(payments), APPLICANT, "ins")


def rank_request_levels(previous_df: DataFrame) -> DataFrame:
    """Return the top levels per previous application category; each gets a rate feature."""
    return top_levels(
        previous_df, APPLICANT, string_columns(previous_df), LEVELS_PER_REQUEST_CATEGORY
    )


def _drop_null_applicants(df: DataFrame) -> DataFrame:
    return df.where(col(APPLICANT).isNotNull())


def _bureau_levels(tables: TableLookup) -> Levels:
    categories, statuses = run_in_parallel(
        tables["bureau"].sparkSession,
        lambda: observed_levels(
            _drop_null_applicants(tables["bureau"]), BUREAU_CATEGORIES
        ),
        lambda: observed_levels(tables["bureau_balance"], [MONTHLY_STATUS]),
    )
    return categories | statuses


def _bureau_features(tables: TableLookup, levels: Levels) -> DataFrame:
    credits = join_monthly_status_summary(
        _drop_null_applicants(tables["bureau"]),
        tables["bureau_balance"],
        levels.get(MONTHLY_STATUS, ()),
    )
    return roll_up_credits(
        credits, {name: levels.get(name, ()) for name in BUREAU_CATEGORIES}
    )


def _request_levels(tables: TableLookup) -> Levels:
    previous_df = tables["previous_application"]
    return collect_top_levels(
        rank_request_levels(previous_df), string_columns(previous_df)
    )


def _request_features(tables: TableLookup, levels: Levels) -> DataFrame:
    cleaned_df = replace_sentinels_with_null(
        tables["previous_application"], dict.fromkeys(REQUEST_DATES, DATE_SENTINEL)
    )
    return roll_up(
        add_ratios(cleaned_df, [REQUEST_RATIO]), APPLICANT, "prev", levels=levels
    )


def _statement_source(
    table_name: str, prefix: str, statistics: tuple[str, ...]
) -> HistorySource:
    """Build a source for a monthly statement table with amounts, counts and one status column."""
    return HistorySource(
        (table_name,),
        f"{prefix}_count",
        lambda tables: observed_levels(
            _drop_null_applicants(tables[table_name]), [STATEMENT_STATUS]
        ),
        lambda tables, levels: roll_up(
            tables[table_name], APPLICANT, prefix, statistics, levels
        ),
    )


HISTORY_SOURCES = {
    "bureau": HistorySource(
        ("bureau", "bureau_balance"), "buro_count", _bureau_levels, _bureau_features
    ),
    "previous_application": HistorySource(
        ("previous_application",), "prev_count", _request_levels, _request_features
    ),
    "installments": HistorySource(
        ("installments_payments",),
        "ins_count",
        lambda tables: {},
        lambda tables, levels: roll_up_payments(tables["installments_payments"]),
    ),
    "pos_cash": _statement_source(
        "pos_cash_balance", "pos", ("min", "max", "mean", "sum", "std")
    ),
    "credit_card": _statement_source(
        "credit_card_balance", "cc", ("min", "max", "mean", "sum")
    ),
}
DEFAULT_HISTORY = ("bureau", "previous_application", "installments")


def get_history_source(name: str) -> HistorySource:
    """Look up ``name`` in :data:`HISTORY_SOURCES`, where new sources can be registered."""
    if name not in HISTORY_SOURCES:
        raise ValueError(
            f"Unknown history source '{name}'; choose from {list(HISTORY_SOURCES)}"
        )
    return HISTORY_SOURCES[name]
