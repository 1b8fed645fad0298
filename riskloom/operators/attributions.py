"""Feature attribution analysis: importance, direction of effect and feature descriptions.

The functions take a DataFrame with equal-length ``inputs`` and ``attributions`` array columns,
along with the corresponding feature names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from riskloom.functions.aggregates import pearson_correlation
from riskloom.functions.sqltext import typed_literal, string_array_literal
from riskloom.operators.preparation import FLAG_PREFIX
from riskloom.operators.reshape import feature_rank
from riskloom.runtime import create_small_df

NO_DESCRIPTION = "—"


def explode_attributions(
    attributions_df: DataFrame,
    feature_names: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one ``(*keep_cols, feature, value, attribution)`` row per input row and feature."""
    return _explode_with_position(attributions_df, keep_cols).select(
        *keep_cols, _feature_name(feature_names), "value", "attribution"
    )


def rank_features(
    attributions_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Rank features by mean absolute attribution and label their effect on risk 'up' or 'down'."""
    correlation = coalesce(
        pearson_correlation(col("value"), col("attribution")), lit(0.0)
    )
    return (
        _explode_with_position(attributions_df)
        .groupBy("at")
        .agg(avg(F.abs("attribution")).alias("mean_abs"), correlation.alias("dir_corr"))
        .select(_feature_name(feature_names), "mean_abs", "dir_corr")
        .withColumn("direction", when(col("dir_corr") >= 0, "up").otherwise("down"))
        .select(feature_rank("mean_abs").alias("rank"), "*")
    )


def add_gain_ranks(
    ranking_df: DataFrame, feature_names: Sequence[str], gains: Sequence[float]
) -> DataFrame:
    """Add each feature's share of training gain and its gain rank, to cross-check the ranking."""
    total_gain = sum(gains) or 1.0
    shares = (
        (name, gain / total_gain)
        for name, gain in zip(feature_names, gains, strict=True)
    )
    gains_df = create_small_df(
        ranking_df.sparkSession, shares, "feature string, gain_share double"
    )
    return ranking_df.join(gains_df, "feature").withColumn(
        "gain_rank", feature_rank("gain_share")
    )


def dependence_points(
    attributions_df: DataFrame,
    feature_names: Sequence[str],
    ranking_df: DataFrame,
    n_features: int,
    key_col: str,
) -> DataFrame:
    """Return each row's value and attribution for the ``n_features`` top-ranked features."""
    top_rows = ranking_df.select("rank", "feature").orderBy("rank").take(n_features)
    top_features = [
        {**row.asDict(), "at": feature_names.index(row.feature)} for row in top_rows
    ]
    exploded_features = inline(
        typed_literal(top_features, "array<struct<rank int, feature string, at int>>")
    )
    return attributions_df.select("*", exploded_features).select(
        key_col,
        "rank",
        "feature",
        expr("inputs[at]").alias("value"),
        expr("attributions[at]").alias("attribution"),
    )


def adverse_factors(
    attributions_df: DataFrame,
    feature_names: Sequence[str],
    n_factors: int,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return each row's top risk-increasing features, sorting within the row to avoid a shuffle.

    Attributions are compared to nine decimals so floating-point noise is never reported as a reason.
    """
    features = string_array_literal(feature_names)

    def build_factor(attribution: Column, idx: Column) -> Column:
        return struct(
            (-F.round(attribution, 9)).alias("order"),
            features[idx].alias("feature"),
            attribution.alias("attribution"),
        )

    adverse = F.filter(
        transform("attributions", build_factor), lambda item: item["order"] < 0
    )
    top_factors = posexplode(F.slice(sort_array(adverse), 1, n_factors)).alias(
        "at", "factor"
    )
    return attributions_df.select(*keep_cols, top_factors).select(
        *keep_cols,
        (col("at") + 1).alias("rank"),
        "factor.feature",
        "factor.attribution",
    )


def add_feature_descriptions(
    df: DataFrame, feature_names: Sequence[str], glossary_df: DataFrame
) -> DataFrame:
    """Add the glossary ``meaning`` of each row's ``feature``, which must be in ``feature_names``.

    An exact match takes precedence, followed by the longest matching prefix that ends in '_'.
    Enumerating each feature's candidate terms turns the lookup into an equi-join.
    """
    candidate_terms = [
        (name, name[:length])
        for name in feature_names
        for length in range(len(name) + 1)
        if length == len(name) or name[:length].endswith("_")
    ]
    feature = col("feature")
    source_feature = substr(feature, lit(len(FLAG_PREFIX) + 1))
    description = coalesce(
        when(
            feature.startswith(FLAG_PREFIX),
            format_string("Whether %s was missing", source_feature),
        ),
        max_by("meaning", when(col("meaning").isNotNull(), F.length("term"))),
        lit(NO_DESCRIPTION),
    )
    descriptions_df = (
        create_small_df(df.sparkSession, candidate_terms, "feature string, term string")
        .join(glossary_df, "term", "left")
        .groupBy(feature)
        .agg(description.alias("meaning"))
    )
    return df.join(broadcast(descriptions_df), "feature").select(*df.columns, "meaning")


def _explode_with_position(
    attributions_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`explode_attributions`, but with the feature index ``at`` for faster grouping."""
    pairs = posexplode(arrays_zip("inputs", "attributions")).alias("at", "pair")
    return attributions_df.select(*keep_cols, pairs).select(
        *keep_cols,
        "at",
        col("pair.inputs").alias("value"),
        col("pair.attributions").alias("attribution"),
    )


def _feature_name(feature_names: Sequence[str]) -> Column:
    return string_array_literal(feature_names)[col("at")].alias("feature")
