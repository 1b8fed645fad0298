"""Repayment behaviour features derived from instalment payment history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from riskloom.functions.aggregates import fraction_where, sum_or_zero
from riskloom.functions.scalars import clip_lower, flag, safe_divide
from riskloom.operators.joins import prefilter_by_keys
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.store import Batch, StoredTable

RECENT_WINDOW_DAYS = (90, 365, 730)
LATE_SHARE_BANDS = 10


def payment_delay() -> Column:
    """Return the days from the due date to the payment date; negative for early payments."""
    return col("days_entry_payment").cast("long") - col("days_instalment")


def add_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Add the shortfall, payment ratio, days past and before due (``dpd``, ``dbd``) and ``late``.

    An unpaid instalment has no payment date, so its ``dpd`` is null and it doesn't count as late.
    """
    amount_due = col("amt_instalment")
    amount_paid = col("amt_payment")
    return payments.withColumns(
        {
            "payment_diff": amount_due - amount_paid,
            "payment_ratio": safe_divide(amount_paid, amount_due),
            "dpd": clip_lower(payment_delay(), 0),
            "dbd": clip_lower(-payment_delay(), 0),
            "late": flag(payment_delay() > 0),
        }
    )


def repayment_totals(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate payments into incrementally mergeable totals per applicant. Supports streaming."""
    valid_df = add_payment_behaviour(payments).where(col(APPLICANT).isNotNull())
    return valid_df.groupBy(APPLICANT, *by).agg(
        count("*").alias("n_installments"),
        F.sum("late").alias("n_late"),
        count("dpd").alias("n_dated"),
        sum_or_zero("dpd").alias("dpd_sum"),
        coalesce(var_pop("dpd") * count("dpd"), lit(0.0)).alias("dpd_scatter"),
        F.max("dpd").alias("dpd_max"),
        sum_or_zero("amt_payment").alias("amt_paid"),
    )


def repayment_features(
    totals_df: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Derive repayment features from the output of :func:`repayment_totals`."""
    n_dated = col("n_dated")
    return totals_df.select(
        APPLICANT,
        "n_installments",
        (col("n_late") / col("n_installments")).alias("late_share"),
        try_divide("dpd_sum", n_dated).alias("dpd_mean"),
        when(n_dated > 1, sqrt(col("dpd_scatter") / (n_dated - 1))).alias("dpd_std"),
        col("dpd_max").cast("int").alias("dpd_max"),
        "amt_paid",
        *extra_columns,
    )


def recent_repayment(
    payments: DataFrame, windows: Sequence[int] = RECENT_WINDOW_DAYS
) -> DataFrame:
    """Compute features per applicant and ``window_days``, over instalments due in that window."""
    due_day = col("days_instalment")
    windowed_df = (
        payments.where(due_day.between(-max(windows), 0))
        .withColumn("window_days", explode(lit(list(windows))))
        .where(due_day >= -col("window_days"))
    )
    return repayment_features(
        repayment_totals(windowed_df, ["window_days"]), ["window_days"]
    )


def default_rate_by_lateness(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the default rate by share of instalments paid late, in bands of 10%.

    Band 0 holds applicants who never paid late; band -1 holds those with no payment history.
    """
    joined_df = applications.join(repayment_totals(payments), APPLICANT, "left")
    band = expr(
        f"({LATE_SHARE_BANDS} * n_late + n_installments - 1) div n_installments"
    )
    defaulted = col(TARGET) == 1
    return joined_df.groupBy(coalesce(band, lit(-1)).cast("int").alias("band")).agg(
        count("*").alias("n_applicants"),
        count_if(defaulted).alias("n_default"),
        fraction_where(defaulted).alias("default_rate"),
        avg(col("n_late") / col("n_installments")).alias("mean_late_share"),
    )


class RepaymentTotalsStore:
    """Persisted repayment totals, updated incrementally without rereading earlier payments."""

    def __init__(self, table: StoredTable):
        self._table = table

    @property
    def files(self) -> Mapping[str, str]:
        """The fingerprint of each merged file, keyed by path."""
        return self._table.notes

    def merge(
        self,
        payments: DataFrame,
        delivery_id: str,
        files: Mapping[str, str] | None = None,
    ) -> bool:
        """Merge a delivery, upserting only its applicants. Return False if already applied."""
        batch = Batch(delivery_id)
        if self._table.has_applied(batch):
            return False
        lineage_columns = {
            "first_delivery": lit(delivery_id),
            "last_delivery": lit(delivery_id),
        }
        totals_df = repayment_totals(payments).withColumns(lineage_columns)
        if self._table.exists():
            totals_df = checkpoint(totals_df)
            (existing_df,) = prefilter_by_keys(
                [self._table.read()], totals_df, APPLICANT
            )
            totals_df = _merge_totals(totals_df, existing_df)
        self._table.upsert(totals_df, APPLICANT, batch, files)
        return True

    def features(self, latest_delivery_id: str) -> DataFrame:
        """Return all applicants' features, with the ``change`` type from the latest delivery."""
        change_type = (
            when(col("first_delivery") == latest_delivery_id, "inserted")
            .when(col("last_delivery") == latest_delivery_id, "updated")
            .otherwise("kept")
        )
        return repayment_features(self._table.read(), [change_type.alias("change")])


def _merge_totals(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Combine new and existing totals for the applicants in ``new_df``.

    ``dpd_scatter``, the sum of squared deviations, uses Chan et al.'s parallel variance algorithm.
    """

    def add_existing(name: str) -> Column:
        return col(f"new.{name}") + coalesce(col(f"old.{name}"), lit(0))

    n_new = col("new.n_dated")
    n_old = col("old.n_dated")
    mean_delta = try_divide("new.dpd_sum", n_new) - try_divide("old.dpd_sum", n_old)
    correction = coalesce(
        try_divide(mean_delta * mean_delta * n_new * n_old, n_new + n_old), lit(0.0)
    )
    return (
        new_df.alias("new")
        .join(existing_df.alias("old"), APPLICANT, "left")
        .select(
            APPLICANT,
            *(
                add_existing(c).alias(c)
                for c in ("n_installments", "n_late", "n_dated", "dpd_sum")
            ),
            (add_existing("dpd_scatter") + correction).alias("dpd_scatter"),
            greatest("new.dpd_max", "old.dpd_max").alias("dpd_max"),
            add_existing("amt_paid").alias("amt_paid"),
            coalesce("old.first_delivery", "new.first_delivery").alias(
                "first_delivery"
            ),
            "new.last_delivery",
        )
    )
