"""Counterfactual analysis: vary one categorical attribute while holding all others constant."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    inline,
    transform,
    when,
)

from riskloom.functions.sqltext import typed_literal
from riskloom.operators.decisions import PROBABILITY
from riskloom.operators.preparation import LEVEL, Packed, Preparation
from riskloom.sources.schemas import APPLICANT


def generate_counterfactuals(
    packed: Packed, preparation: Preparation, attributes: Sequence[str]
) -> Packed:
    """Expand each row into a baseline and one counterfactual per attribute level the model encodes.

    The baseline is unchanged and has a null ``attribute``. In each counterfactual, the attribute's
    original ``level`` is replaced with ``as_level``.
    """
    replacements = [
        {
            "attribute": item.feature,
            "as_level": item.level,
            "at": packed.text.index(item.feature),
        }
        for _, item in preparation.numbered(LEVEL)
        if item.feature in attributes
    ]
    schema = "array<struct<attribute string, as_level string, at int>>"
    exploded_df = packed.rows.select(
        "*", inline(typed_literal([{}, *replacements], schema))
    )
    texts = transform(
        "texts",
        lambda value, idx: when(idx == col("at"), col("as_level")).otherwise(value),
    )
    return replace(
        packed,
        rows=exploded_df.withColumns({"level": get("texts", "at"), "texts": texts}),
    )


def summarize_decision_shifts(scored_df: DataFrame) -> DataFrame:
    """Aggregate probability shifts and decision changes per level replacement.

    Expects the scored output of :func:`generate_counterfactuals` for distinct applicants.
    """
    probability = col(PROBABILITY)
    threshold = col("threshold")
    baseline = when(col("attribute").isNull(), probability)
    paired_df = scored_df.withColumn(
        "original", F.max(baseline).over(Window.partitionBy(APPLICANT))
    )
    original = col("original")
    was_flagged = original >= threshold
    is_flagged = probability >= threshold
    return (
        paired_df.dropna(subset="attribute")
        .groupBy("attribute", "level", "as_level")
        .agg(
            count("*").alias("n_rows"),
            count_if(was_flagged).alias("n_flagged"),
            avg(probability - original).alias("mean_shift"),
            F.max(F.abs(probability - original)).alias("max_abs_shift"),
            count_if(is_flagged & ~was_flagged).alias("n_newly_flagged"),
            count_if(was_flagged & ~is_flagged).alias("n_newly_approved"),
        )
    )
