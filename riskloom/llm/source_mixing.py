"""Mix sources to target weights with hash-based sampling, using only built-in functions.

Each document gets a sampling hash (the ``lot`` column). A source is repeated for as many full
epochs as its target allows, and documents below a hash threshold fill the remaining word budget.
The threshold comes from a histogram of word counts by hash prefix. Only the boundary bucket is
refined, so documents are never sorted or shuffled. All budgets use the same hashes, so a smaller
mix is a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.sqltext import typed_literal, double_array_literal
from riskloom.llm.expressions import WORD_PATTERN, count_matches, text_or_empty
from riskloom.llm.tables import broadcast_if_small, join_lookup, materialize
from riskloom.operators.running import running_totals

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = typed_literal(
        {name: float(w) for name, w in weights.items()}, "map<string, double>"
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(asc_nulls_last("source"))
        indexed = ordered.withColumns(
            {"place": monotonically_increasing_id(), "n": lit(1)}
        )
        index = ((col("running_n") - 1) % len(weights)).cast("int")
        ranked = running_totals(indexed, [], col("place"), ["n"])
        return ranked.select(
            *sources.columns, double_array_literal(weights)[index].alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """Sampling hashes per document, and the full ``epochs`` and threshold per source and budget."""

    lots: DataFrame
    rules: DataFrame
    shares: Sequence[float]
    seed: int

    def report(self, share: float) -> DataFrame:
        """Return each row's size, its source's size and target, and the sampled words and copies."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        df = self._with_copies(self.lots, share)
        return df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame, share: float) -> DataFrame:
        """Sample and repeat rows as planned, keeping all columns and dropping unplanned sources."""
        df = docs.select(struct("*").alias("row"), _source_key(), _lot(self.seed))
        exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return (
            self._with_copies(df, share).select("row", exploded_copies).select("row.*")
        )

    def _with_copies(self, df: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(f"The plan has the shares {self.shares}, not {share}")
        df = join_lookup(df, self.rules.where(col("share") == share), "source_key")
        return df.withColumn("copies", expr("epochs + IF(lot < threshold, 1, 0)"))


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 42,
) -> MixPlan:
    """Plan mixes of (``doc_id``, ``text``, ``source``), sized as ``shares`` of the total word count.

    Each budget is allocated to sources by weight, capped at ``max_epochs`` times the source size.
    Any excess is redistributed to the other sources. Documents are never split, so a source misses
    its target by at most half the size of the boundary document.

    Null text has zero words, and a null source is treated as a regular source. Rows with the same
    id and text are all counted, and are sampled or dropped together. Other columns are ignored.
    """
    n_words = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    hashes = materialize(
        docs.select("doc_id", "source", _source_key(), _lot(seed), n_words), "lots"
    )
    sources = hashes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = weight_fn(materialize(sources, "source-sizes")).drop("source")
    sources = materialize(
        sources.withColumn("cap", max_epochs * col("source_size")), "sources"
    )
    budgets = reduce(
        DataFrame.unionByName,
        (_allocate_word_budgets(sources, share) for share in set(shares)),
    )
    budgets = budgets.withColumns(
        {
            "epochs": expr("floor(target) div greatest(source_size, 1)"),
            "rest": expr("target % greatest(source_size, 1)"),
        }
    )
    thresholds = _find_sampling_thresholds(
        hashes.where("size > 0"), budgets.where("rest > 0")
    )
    rules = budgets.join(thresholds, ["source_key", "share"], "left").fillna(
        {"threshold": 0}
    )
    return MixPlan(hashes, materialize(rules, "mix-rules"), tuple(shares), seed)


def _source_key() -> Column:
    """Hash the source into a compact, null-safe join key."""
    return xxhash64("source").alias("source_key")


def _lot(seed: int) -> Column:
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(sample_hash, 64 - SAMPLE_HASH_BITS).alias("lot")


def _allocate_word_budgets(sources: DataFrame, share: float) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until no new source is capped."""
    cap, weight = col("cap"), col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(cap.cast("double"), level * weight)
            return sources.withColumns({"share": lit(float(share)), "target": target})
        level = next_level


def _find_sampling_thresholds(hashes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples closest to ``rest`` words for each source and share."""
    searches = budgets.select("source_key", "share", "rest", lit(0).alias("prefix"))
    bucket_window = Window.partitionBy("source_key", "share").orderBy("bucket")
    resolved = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        hashes = hashes.select(
            "source_key", "lot", "size", shiftright("lot", shift).alias("bucket")
        )
        histogram = hashes.groupBy("source_key", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
        histogram = histogram.withColumn("prefix", shiftright("bucket", BUCKET_BITS))
        remaining = col("rest") - F.sum("words").over(bucket_window) + col("words")
        buckets = histogram.join(searches, ["source_key", "prefix"]).withColumn(
            "rest", remaining
        )
        boundary = materialize(
            buckets.where("rest >= 0 AND rest < words"), "boundary-buckets"
        )
        threshold = expr("low + IF(2 * rest > words, 1, 0)").alias("threshold")
        resolved.append(
            boundary.where("low = high").select("source_key", "share", threshold)
        )
        unresolved = boundary.where("low < high")
        if unresolved.isEmpty():
            break
        searches = unresolved.select(
            "source_key", "share", "rest", col("bucket").alias("prefix")
        )
        bucket_keys = broadcast_if_small(unresolved.select("source_key", "bucket"))
        hashes = materialize(
            hashes.join(bucket_keys, bucket_keys.columns, "left_semi"), "boundary-lots"
        )
    return reduce(DataFrame.unionByName, resolved)
