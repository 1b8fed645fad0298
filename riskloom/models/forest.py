"""Class-balanced random forest, trained and scored with Spark ML."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.models.base import TrainingData
from riskloom.models.linear import to_ml_vectors
from riskloom.models.trees import MAX_LEAVES, SplitCondition, Leaf, TreeEnsemble
from riskloom.runtime import collect_bounded, new_shared_path, parallel_map
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.store import Store

PARTITION_CELLS = 16_000_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``inputs_per_split`` is 'sqrt' or a fraction of the inputs."""

    n_trees: int = 200
    max_depth: int = 12
    min_leaf_rows: int = 30
    inputs_per_split: str | float = "sqrt"


@dataclass(frozen=True)
class ForestModel:
    """A fitted Spark ML random forest and its feature names."""

    names: Sequence[str]
    forest: RandomForestClassificationModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        predictions_df = self.forest.transform(
            df.withColumn("features", array_to_vector("inputs"))
        )
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def attributions(self, df: DataFrame) -> DataFrame:
        """Compute Shapley values in probability space, since a forest averages probabilities."""
        return self._as_ensemble(df.sparkSession).attributions(df)

    def gains(self) -> list[float]:
        return self.forest.featureImportances.toArray().tolist()

    def save(self, store: Store) -> None:
        self.forest.save(store.path("forest"))
        store.document("inputs").write(self.names)

    @classmethod
    def load(cls, store: Store) -> ForestModel:
        forest = RandomForestClassificationModel.load(store.path("forest"))
        return cls(store.document("inputs").read(), forest)

    def _as_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Convert the forest to a ``TreeEnsemble`` by saving it and reading back its node table."""
        path = new_shared_path(spark, "forest")
        self.forest.save(path)
        trees: dict[int, dict[int, Row]] = {}
        for row in collect_bounded(
            spark.read.parquet(f"{path}/data"), 2 * MAX_LEAVES, "nodes"
        ):
            trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
        leaves = [
            Leaf(tree_no, default_rate / len(trees), conditions)
            for tree_no in sorted(trees)
            for default_rate, conditions in self._paths(trees[tree_no], 0, ())
        ]
        return TreeEnsemble(self.names, leaves)

    def _paths(
        self,
        nodes: Mapping[int, Row],
        node_id: int,
        conditions: tuple[SplitCondition, ...],
    ) -> Iterator[tuple[float, tuple[SplitCondition, ...]]]:
        node = nodes[node_id]
        weight = sum(node.impurityStats)
        if node.leftChild < 0:
            yield node.impurityStats[1] / weight, conditions
            return
        feature = self.names[node.split.featureIndex]
        # Spark ML goes left when x <= threshold, which is equivalent to x < the next larger double.
        threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        for child_id, is_left in ((node.leftChild, True), (node.rightChild, False)):
            condition = SplitCondition(
                feature,
                threshold,
                is_left,
                not is_left,
                sum(nodes[child_id].impurityStats) / weight,
            )
            yield from self._paths(nodes, child_id, (*conditions, condition))


def fit_forest(
    examples: TrainingData, candidates: Sequence[ForestSettings], seed: int
) -> list[ForestModel]:
    """Fit one forest per candidate, in parallel because each fit often waits on straggler tasks.

    Spark ML draws bootstrap samples by row position, so rows are sorted deterministically first. A
    given seed then produces the same forest regardless of file layout or executor loss.
    """
    n_partitions = max(MIN_PARTITIONS, examples.tasks_of(PARTITION_CELLS))
    partitioned_df = examples.balanced().repartition(n_partitions, APPLICANT)
    vectors_df = to_ml_vectors(partitioned_df.sortWithinPartitions(APPLICANT))
    estimators = (
        RandomForestClassifier(
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(settings.inputs_per_split),
            weightCol="weight",
            # Cache each row's node ids to avoid traversing every tree again at each level.
            cacheNodeIds=True,
            seed=seed,
        )
        for settings in candidates
    )
    forests = parallel_map(
        vectors_df.sparkSession, lambda estimator: estimator.fit(vectors_df), estimators
    )
    return [ForestModel(examples.names, forest) for forest in forests]
