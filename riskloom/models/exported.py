"""Load exported model bundles from the table format used to share them between loan portfolios.

Each row has a ``bundle_id``, a ``threshold``, and arrays of the model's ``inputs``, the ``nodes``
of its boosted trees and the ``knots`` of its isotonic calibration.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from riskloom.functions.naming import make_unique_names, slug
from riskloom.models.bundle import Bundle, BundleFolder, Recipe
from riskloom.models.calibration import Calibration, IsotonicCalibrator
from riskloom.models.families import BOOSTED
from riskloom.models.training import Scorer
from riskloom.models.trees import SplitCondition, Leaf, TreeEnsemble
from riskloom.operators.history import HISTORY_SOURCES
from riskloom.operators.preparation import (
    FLAG_PREFIX,
    INFREQUENT,
    LEVEL,
    MISSING,
    VALUE,
    ModelInput,
    Preparation,
)
from riskloom.operators.rollup import Levels
from riskloom.operators.sampling import DEFAULT_SEED, SplitPlan
from riskloom.sources.catalog import Tables, read_table
from riskloom.sources.store import Store

# Matches a history category rate, or an aggregate of the credits' monthly status rates.
_RATE_FEATURE_PATTERN = re.compile(
    r"(?P<stem>[a-z]+_(bb_)?(?P<category>\w+))(?P<ending>_rate(?(2)_[a-z]+))"
)
_INPUT_KINDS = (VALUE, MISSING, LEVEL, INFREQUENT)


def find_bundle(tables: Tables, out_dir: str | None, bundle_path: str | None) -> Bundle:
    """Load a bundle from ``bundle_path``, ``out_dir`` or ``trained_bundle``, in priority order."""
    if bundle_path:
        return read_bundle(read_table(tables.spark, bundle_path))
    if out_dir:
        return BundleFolder(Store(tables.spark, out_dir)).load()
    return read_bundle(tables["trained_bundle"])


def read_bundle(bundles_df: DataFrame) -> Bundle:
    """Parse the bundle with the highest id. Exported bundles don't identify their training rows."""
    row = bundles_df.orderBy(desc("bundle_id")).first()
    if row is None:
        raise ValueError("The table of bundles is empty")
    input_specs = sorted(
        row.inputs, key=lambda spec: (_INPUT_KINDS.index(spec.kind), spec.input_no)
    )
    levels, rate_columns = _parse_history_levels(input_specs)
    inputs = [
        _parse_model_input(spec, input_specs, rate_columns) for spec in input_specs
    ]
    names = make_unique_names(model_input.name for model_input in inputs)
    trees = _parse_trees(
        row.nodes,
        dict(zip((spec.input_no for spec in input_specs), names, strict=True)),
    )
    calibration = None
    if row.knots:
        calibrator = IsotonicCalibrator(
            [k.score for k in row.knots], [k.probability for k in row.knots]
        )
        calibration = Calibration(
            {calibrator.method: calibrator}, {calibrator.method: 0.0}
        )
    return Bundle(
        f"exported-{row.bundle_id}",
        Scorer(BOOSTED, {}, Preparation(tuple(inputs)), trees, default_weight=1.0),
        Recipe(levels, SplitPlan(), DEFAULT_SEED, sizes={}, digest=0),
        calibration,
        {} if row.threshold is None else {"threshold": row.threshold},
    )


def _parse_history_levels(
    input_specs: Sequence[Row],
) -> tuple[dict[str, Levels], dict[tuple[str, str], str]]:
    """Return the rate features' levels for each source in use, and their column names."""
    levels_by_source, rate_columns = {}, {}
    for name, source in HISTORY_SOURCES.items():
        source_specs = [
            spec for spec in input_specs if spec.feature.startswith(source.prefix)
        ]
        rate_matches = [
            (match, spec.level)
            for spec in source_specs
            if (match := _RATE_FEATURE_PATTERN.fullmatch(spec.feature))
        ]
        levels_by_category = defaultdict(list)
        for category, level in sorted(
            {(match["category"], level) for match, level in rate_matches}
        ):
            levels_by_category[category].append(level)
        for match, level in rate_matches:
            category_levels = levels_by_category[match["category"]]
            label = make_unique_names(map(slug, category_levels))[
                category_levels.index(level)
            ]
            rate_columns[match.string, level] = (
                f"{match['stem']}_{label}{match['ending']}"
            )
        if source_specs:
            levels_by_source[name] = dict(levels_by_category)
    return levels_by_source, rate_columns


def _parse_model_input(
    spec: Row, input_specs: Sequence[Row], rate_columns: Mapping
) -> ModelInput:
    feature = rate_columns.get((spec.feature, spec.level), spec.feature)
    if spec.kind == VALUE:
        return ModelInput(feature, feature, VALUE, spec.fill)
    if spec.kind == MISSING:
        return ModelInput(FLAG_PREFIX + feature, feature, MISSING)
    if spec.kind == LEVEL:
        return ModelInput(
            f"{feature}_{spec.level}", feature, LEVEL, levels=(spec.level,)
        )
    frequent_levels = tuple(
        s.level for s in input_specs if s.kind == LEVEL and s.feature == feature
    )
    return ModelInput(
        f"{feature}_{INFREQUENT}", feature, INFREQUENT, levels=frequent_levels
    )


def _parse_trees(nodes: Sequence[Row], input_names: Mapping[int, str]) -> TreeEnsemble:
    """Build an ensemble from node rows. Node k routes to 2k if input < cut, otherwise to 2k + 1."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    leaves = []
    gains = dict.fromkeys(input_names, 0.0)
    for (tree_no, node_no), node in sorted(nodes_by_id.items()):
        if node.input_no is not None:
            gains[node.input_no] += node.gain or 0.0
            continue
        conditions = []
        while node_no > 1:
            parent = nodes_by_id[tree_no, node_no // 2]
            is_left = node_no % 2 == 0
            cover_fraction = (
                nodes_by_id[tree_no, node_no].cover / parent.cover
                if parent.cover
                else 0.5
            )
            conditions.append(
                SplitCondition(
                    input_names[parent.input_no],
                    parent.cut,
                    is_left,
                    not is_left,
                    cover_fraction,
                )
            )
            node_no //= 2
        leaves.append(Leaf(tree_no, node.leaf_value, tuple(reversed(conditions))))
    return TreeEnsemble(list(input_names.values()), leaves, list(gains.values()))
