"""Aggregate to one row per key: a row count, numeric statistics and category rates.

All are computed in a single aggregation. Partial aggregation runs before the shuffle, so a hot key
costs no more to shuffle than any other. If the partial results would be larger than the input, the
rows are repartitioned instead, into enough partitions to keep per-task memory bounded. Only
high-cardinality categorical columns are counted separately, by key and level, to avoid comparing
every row with every level.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructField

from riskloom.functions.columns import numeric_columns
from riskloom.functions.naming import make_unique_names, slug
from riskloom.functions.sqltext import (
    typed_array,
    identifier,
    text,
    string_array_literal,
)
from riskloom.operators.joins import skew_aware_join, left_join_all, summarize_by_key
from riskloom.operators.reshape import explode_with_position, unpivot_categorical
from riskloom.runtime import checkpoint, collect_bounded
from riskloom.sources.schemas import ID_COLUMNS

# Maps each categorical column to the levels that get a rate column.
Levels = Mapping[str, Sequence[str]]

STATISTICS = {
    "min": "min({})",
    "max": "max({})",
    "mean": "try_divide(sum({}), count({}))",
    "sum": "coalesce(sum({}), 0)",
    "std": "stddev_samp({})",
}
# Every level becomes a column, so free text in a categorical column would make the table too wide.
# Above this limit, which the session config can override, the job fails rather than drop levels.
MAX_RATE_COLUMNS = 5_000
RATE_COLUMNS_SETTING = "spark.riskloom.maxRateColumns"
# Up to about this many levels, conditional aggregation is cheaper than another scan and a join.
MAX_INLINE_LEVELS = 100
# Approximate number of values in an aggregation buffer, such as a sum and a count.
CELLS_PER_AGGREGATE = 2
# Counting one (key, level) pair takes as much memory as this many numeric values.
CELLS_PER_LEVEL = 10


def roll_up(
    rows: DataFrame,
    key: str,
    prefix: str,
    statistics: Sequence[str] = tuple(STATISTICS),
    levels: Levels | None = None,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate to one row per non-null ``key`` with these columns:

    * ``<prefix>_<name>`` for each condition in ``counts``, by default just ``<prefix>_count``;
    * ``<prefix>_<column>_<statistic>`` for each numeric non-id column, skipping nulls;
    * ``<prefix>_<column>_<level>_rate``, the level's share of the key's non-null values.

    Levels whose names would collide are numbered. A column derived from a level stores the original
    level in its metadata, which :func:`unpivot_rollup` reads.
    """
    counts = counts or {"count": lit(True)}
    agg_exprs = [
        count_if(condition).alias(f"{prefix}_{name}")
        for name, condition in counts.items()
    ]
    for name in numeric_columns(rows, exclude=(key, *ID_COLUMNS)):
        agg_exprs += [
            _statistic(rows.schema[name], prefix, statistic) for statistic in statistics
        ]
    rows, rate_dfs, rate_names = rows.where(col(key).isNotNull()), [], []
    n_summaries = len(agg_exprs)
    for name, column_levels in (levels or {}).items():
        rate_names += _rate_names(prefix, name, column_levels)
        if len(column_levels) <= MAX_INLINE_LEVELS:
            agg_exprs += _inline_rates(prefix, name, column_levels)
        else:
            rate_dfs.append(_rates_from_counts(rows, key, prefix, name, column_levels))
    rollup_df = _aggregate(rows, key, agg_exprs)
    if not rate_dfs:
        return rollup_df
    output_columns = rollup_df.columns[: 1 + n_summaries] + rate_names
    return left_join_all(rollup_df, rate_dfs, key).select(
        *map(identifier, output_columns)
    )


def unpivot_rollup(rollup_df: DataFrame, key: str) -> DataFrame:
    """Unpivot a roll-up to ``(key, feature, level, value)``, a schema independent of the levels."""
    fields = [field for field in rollup_df.schema if field.name != key]
    values = typed_array(
        (f"double({identifier(field.name)})" for field in fields), "double"
    )
    features = string_array_literal(
        field.metadata.get("feature", field.name) for field in fields
    )
    levels = string_array_literal(field.metadata.get("level", "") for field in fields)
    position = col("position")
    return rollup_df.select(key, posexplode(values).alias("position", "value")).select(
        key,
        features[position].alias("feature"),
        levels[position].alias("level"),
        "value",
    )


def observed_levels(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect all non-null levels of categorical columns. For free text, use :func:`top_levels`."""
    levels_df = (
        unpivot_categorical(rows, columns).where(col("level").isNotNull()).distinct()
    )
    level_rows = _collect_levels(levels_df, columns)
    return {
        name: [row.level for row in level_rows if row.feature == name]
        for name in columns
    }


def top_levels(
    rows: DataFrame, key: str, columns: Sequence[str], n_levels: int
) -> DataFrame:
    """Return the top levels of each column as ``(column_name, rank, level, share_sum, n_rows)``.

    Levels are ranked by their share of each key's values, summed over all keys, so every key has
    equal weight regardless of its row count. Sums equal to six decimal places are ordered by level.
    """
    levels = typed_array(map(identifier, columns), "string")
    key_totals = typed_array(
        (f"sum(IF(position = {i}, count, 0))" for i in range(len(columns))), "bigint"
    )
    position = col("position")

    def count_levels(long_df: DataFrame) -> DataFrame:
        return long_df.dropna(subset="level").groupBy(long_df.columns).count()

    def count_with_join(df: DataFrame) -> DataFrame:
        counts_df = checkpoint(
            count_levels(
                df.select(key, explode_with_position(levels, "position", "level"))
            )
        )
        with_totals_df = skew_aware_join(
            counts_df, [counts_df.groupBy(key).agg(key_totals.alias("sizes"))], key
        )
        return with_totals_df.select(
            "position", "level", "count", col("sizes")[position].alias("size")
        )

    def count_with_window(partitioned_df: DataFrame) -> DataFrame:
        # Add per-key totals before exploding, so the exploded rows don't need grouping by key.
        non_null_counts = (
            count(identifier(name)).over(Window.partitionBy(key)) for name in columns
        )
        with_totals_df = partitioned_df.select(
            levels.alias("levels"), array(*non_null_counts).alias("sizes")
        )
        long_df = with_totals_df.select(
            "sizes", explode_with_position("levels", "position", "level")
        )
        return count_levels(
            long_df.select("position", "level", col("sizes")[position].alias("size"))
        )

    rows = rows.where(col(key).isNotNull())
    n_cells = rows.count() * len(columns) * CELLS_PER_LEVEL
    share = col("count") / col("size")
    totals_df = (
        summarize_by_key(rows, key, n_cells, count_with_join, count_with_window)
        .groupBy("position", "level")
        .agg(F.sum(share).alias("share_sum"), F.sum("count").alias("n_rows"))
    )
    rank_window = Window.partitionBy("position").orderBy(
        F.round("share_sum", 6).desc(), "level"
    )
    return (
        totals_df.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= n_levels)
        .withColumn("column_name", string_array_literal(columns)[position])
        .select("column_name", "rank", "level", "share_sum", "n_rows")
    )


def collect_top_levels(
    ranking_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the output of :func:`top_levels` into the mapping that :func:`roll_up` expects."""
    level_rows = _collect_levels(ranking_df, columns)
    return {
        name: [row.level for row in level_rows if row.column_name == name]
        for name in columns
    }


def _aggregate(rows: DataFrame, key: str, columns: Sequence[Column]) -> DataFrame:
    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(*columns)

    if rows.isStreaming:
        return aggregate_by_key(rows)
    n_rows, n_keys = rows.agg(count("*"), approx_count_distinct(key)).first()
    n_cells = n_keys * len(columns) * CELLS_PER_AGGREGATE
    if n_cells < n_rows * len(rows.columns):
        return aggregate_by_key(rows)
    # A task holds the partial and final aggregation buffers for its keys at the same time.
    return summarize_by_key(rows, key, 2 * n_cells, aggregate_by_key)


def _collect_levels(levels: DataFrame, columns: Sequence[str]) -> list[Row]:
    limit = int(
        levels.sparkSession.conf.get(RATE_COLUMNS_SETTING, str(MAX_RATE_COLUMNS))
    )
    description = (
        f"levels in {', '.join(columns)}; raise {RATE_COLUMNS_SETTING} to allow them"
    )
    return sorted(collect_bounded(levels, limit, description))


def _statistic(field: StructField, prefix: str, statistic: str) -> Column:
    value = expr(STATISTICS[statistic].replace("{}", identifier(field.name)))
    name = f"{prefix}_{field.name}_{statistic}"
    if "level" not in field.metadata:
        return value.alias(name)
    feature = f"{prefix}_{field.metadata['feature']}_{statistic}"
    return value.alias(
        name, metadata={"feature": feature, "level": field.metadata["level"]}
    )


def _inline_rates(prefix: str, column: str, levels: Sequence[str]) -> list[Column]:
    quoted = identifier(column)
    return _rates(
        prefix,
        column,
        levels,
        lambda x: f"count_if({quoted} = {x})",
        f"count({quoted})",
    )


def _rates_from_counts(
    rows: DataFrame, key: str, prefix: str, column: str, levels: Sequence[str]
) -> DataFrame:
    """Compute rate columns from counts grouped by key and level.

    Unlisted levels are counted together, so each key's map has at most ``len(levels)`` entries.
    """
    value = col(identifier(column))
    level = when(value.isin(*levels), value).alias("level")
    counts_df = (
        rows.where(value.isNotNull()).groupBy(key, level).agg(count("*").alias("n"))
    )
    entries = collect_list(when(col("level").isNotNull(), struct("level", "n")))
    agg_exprs = map_from_entries(entries).alias("tally"), F.sum("n").alias("n_all")
    rates = _rates(
        prefix, column, levels, lambda x: f"nvl(try_element_at(tally, {x}), 0)", "n_all"
    )
    return counts_df.groupBy(key).agg(*agg_exprs).select(key, *rates)


def _rates(
    prefix: str,
    column: str,
    levels: Sequence[str],
    build_count_sql: Callable[[str], str],
    total_sql: str,
) -> list[Column]:
    """Build one rate column per level, dividing the level's count by ``total_sql``.

    ``build_count_sql`` maps a level's SQL literal to the SQL expression for its count.
    """
    feature = f"{prefix}_{column}_rate"
    return [
        expr(f"try_divide({build_count_sql(text(level))}, {total_sql})").alias(
            name, metadata={"feature": feature, "level": level}
        )
        for level, name in zip(levels, _rate_names(prefix, column, levels), strict=True)
    ]


def _rate_names(prefix: str, column: str, levels: Sequence[str]) -> list[str]:
    return [
        f"{prefix}_{column}_{label}_rate"
        for label in make_unique_names(map(slug, levels))
    ]
