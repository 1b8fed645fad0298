"""A quality classifier built from a small set of weighted rules over text statistics.

Every path from the root of a shallow tree is a conjunctive rule, and lasso logistic regression
selects the useful ones (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The
fitted model is a single column expression, so scoring needs neither Python UDFs nor Spark ML.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    length,
    lit,
    log1p,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    xxhash64,
)

from riskloom.functions.sqltext import typed_array, identifier, number
from riskloom.llm.expressions import (
    count_matches,
    expand_struct_once,
    select_doc_text,
    split_words,
)
from riskloom.llm.tables import materialize
from riskloom.runtime import cached, new_shared_path
from riskloom.sources.store import Store

FIT_PARTITIONS = 4
SAMPLE_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class RuleSettings:
    """Training hyperparameters. ``max_fit_rows`` caps the hash-based sample of labelled rows."""

    n_trees: int = 20
    max_depth: int = 3
    min_leaf_rows: int = 3
    penalty: float = 0.002
    max_iterations: int = 50
    max_fit_rows: int = 100_000
    seed: int = 42


@dataclass(frozen=True)
class RuleModel:
    """Models the log odds of good quality as an intercept plus the weights of matched SQL rules."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the score as an expression over the columns of :func:`compute_text_statistics`."""
        terms = [
            f"IF({rule}, {number(weight)}, 0D)" for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(" + ".join([number(self.intercept), *terms]))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each batch or streaming row, without a shuffle."""
        return compute_text_statistics(docs).select(
            "doc_id", self.probability().alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the rules as a new version in ``folder``, in human-readable JSON."""
        content = {"intercept": self.intercept, "rules": list(self.weights.items())}
        Store(spark, folder).document("quality_rules").write(content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RuleModel:
        """Load the latest model saved in ``folder``."""
        content = Store(spark, folder).document("quality_rules").read()
        if content is None:
            raise FileNotFoundError(f"No quality rules are saved in {folder}")
        return cls(content["intercept"], dict(content["rules"]))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text statistics for each row. Statistics are never null or NaN.

    Null text is treated as empty, and division by zero yields 0. Other columns are ignored.
    """
    text = col("text")
    parts = struct(
        split_words(text).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        length(text).alias("n_chars"),
        # Strip spaces and lowercase letters, the bulk of most text, so later counts scan less.
        regexp_replace(text, "[a-z ]+", "").alias("rest"),
    )
    n_words = size("words")
    n_lines = size("lines")
    n_chars = col("n_chars")

    def ratio(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def count_chars(pattern: str) -> Column:
        return count_matches(col("rest"), pattern)

    n_distinct = size(array_distinct("words"))
    statistics = {
        "log_words": log1p(n_words),
        "chars_per_word": ratio(n_chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        # Unlike the plain type-token ratio, this barely decreases with length for good text.
        "word_variety": ratio(log1p(n_distinct), log1p(n_words)),
        "repeated_line_share": ratio(n_lines - size(array_distinct("lines")), n_lines),
        "capital_share": ratio(count_chars(r"\p{Lu}"), n_chars),
        "digit_share": ratio(count_chars("[0-9]"), n_chars),
        "symbol_share": ratio(count_chars(r"[\p{S}#*%&@_{}\\]"), n_chars),
        "stops_per_word": ratio(count_chars("[.。]"), n_words),
        "commas_per_word": ratio(count_chars("[,;、，]"), n_words),
        "exclamations_per_word": ratio(count_chars("[!?]"), n_words),
    }
    stat_cols = [value.alias(name) for name, value in statistics.items()]
    return (
        select_doc_text(docs)
        .select("doc_id", expand_struct_once(parts))
        .select("doc_id", *stat_cols)
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Fit a model on ``labels`` (doc_id, quality) and return ``doc_id`` and ``score`` for each row.

    The text is scanned once. Labels other than 0 and 1, and labels with no matching document, are
    ignored. Duplicate rows are deduplicated for training, but all of them are scored.
    """
    statistics = materialize(compute_text_statistics(docs), "text-statistics")
    model = fit_rules(statistics, labels, settings)
    return statistics.select("doc_id", model.probability().alias("score"))


def fit_rules(
    statistics: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> RuleModel:
    """Fit rules on all columns except ``doc_id``. The score is constant if a class is missing."""
    feature_names = [name for name in statistics.columns if name != "doc_id"]
    with cached(_sample_training_rows(statistics, labels, settings)) as train_df:
        n_positive, n_total = train_df.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        rules = (
            _extract_tree_rules(train_df, feature_names, settings)
            if 0 < n_positive < n_total
            else []
        )
        if not rules:
            return RuleModel(
                math.log((n_positive + 1) / (n_total - n_positive + 1)), {}
            )
        # Many rows match the same rules, so the solver only needs one weighted row per pattern.
        patterns = train_df.groupBy(
            "label", typed_array(rules, "double").alias("fired")
        ).count()
        patterns = materialize(patterns, "rule-patterns").coalesce(FIT_PARTITIONS)
    lasso = LogisticRegression(
        regParam=settings.penalty,
        elasticNetParam=1.0,
        maxIter=settings.max_iterations,
        weightCol="count",
    )
    model = lasso.fit(patterns.withColumn("features", array_to_vector("fired")))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleModel(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _sample_training_rows(
    statistics: DataFrame, labels: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Sample the labelled rows with the lowest hashes, in an order independent of file layout."""
    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    labelled = statistics.distinct().join(valid_labels.distinct(), "doc_id")
    labelled = materialize(labelled, "labelled-statistics")
    sample_hash = pmod(xxhash64(lit(settings.seed), "doc_id"), lit(SAMPLE_HASH_RANGE))
    candidates = labelled.where(
        sample_hash
        < 2 * SAMPLE_HASH_RANGE * (settings.max_fit_rows / max(1, labelled.count()))
    )
    sampled = candidates.orderBy(sample_hash, *labelled.columns).limit(
        settings.max_fit_rows
    )
    return sampled.repartition(FIT_PARTITIONS)


def _extract_tree_rules(
    train_df: DataFrame, feature_names: Sequence[str], settings: RuleSettings
) -> list[str]:
    features = array_to_vector(array(*feature_names)).alias("features")
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    ).fit(train_df.select("label", features))
    model_path = new_shared_path(train_df.sparkSession, "rule-trees")
    forest.save(model_path)
    trees: dict[int, dict[int, Row]] = {}
    for row in train_df.sparkSession.read.parquet(f"{model_path}/data").collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    paths = (
        path for nodes in trees.values() for path in _paths(nodes, feature_names, 0, ())
    )
    return sorted({" AND ".join(sorted(path)) for path in paths})


def _paths(
    nodes: Mapping[int, Row],
    feature_names: Sequence[str],
    node_id: int,
    conditions: tuple[str, ...],
) -> Iterator[tuple[str, ...]]:
    """Yield the split conditions on the path to each descendant of ``node_id``."""
    node = nodes[node_id]
    if node.leftChild < 0:
        return
    name = feature_names[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    for child_id, comparison in ((node.leftChild, "<="), (node.rightChild, ">")):
        path = (*conditions, f"{identifier(name)} {comparison} {number(threshold)}")
        yield path
        yield from _paths(nodes, feature_names, child_id, path)
