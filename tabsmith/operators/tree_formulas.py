"""Compile trained decision trees and random forests to SQL to score rows without feature vectors."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)

from tabsmith.functions import sql

# All nodes are repeated for each class, and larger expressions make query planning slow.
_MAX_NODES = 10_000
# Each tree adds one level of nesting to the sum expression.
_MAX_TREES = 100
# The lambda makes Spark's codegen split the projection into small methods. A single method would
# be too large for the JVM to JIT-compile and would run several times slower.
_NON_FOLDABLE_ZERO = "transform(array(0D), x -> x)[0]"


def can_inline_model(model: Model) -> bool:
    """Check whether the model is a small tree or forest classifier without custom thresholds."""
    if not isinstance(
        model, (DecisionTreeClassificationModel, RandomForestClassificationModel)
    ):
        return False
    node_counts = [tree.numNodes for tree in _get_trees(model)]
    return (
        not model.isDefined("thresholds")
        and len(node_counts) <= _MAX_TREES
        and sum(node_counts) * model.numClasses <= _MAX_NODES
    )


def raw_prediction_sql(model: Model, feature_columns: Sequence[str]) -> str:
    """Build SQL for the model's exact raw prediction as an array, given one column per feature slot.

    All classes share the same leaf index expression for a tree, so Spark's subexpression
    elimination evaluates it only once.
    """
    tree_votes = []
    for tree in _get_trees(model):
        leaves: list[list[float]] = []
        leaf_index = _build_leaf_index_sql(
            tree._java_obj.rootNode(), feature_columns, leaves
        )
        if tree is not model:
            leaves = [
                [count / (sum(counts) or 1) for count in counts] for counts in leaves
            ]
        tree_votes.append(
            [
                f"get({sql.double_array_literal(scores)}, {leaf_index})"
                for scores in zip(*leaves)
            ]
        )
    return sql.array(
        " + ".join([_NON_FOLDABLE_ZERO, *class_votes])
        for class_votes in zip(*tree_votes)
    )


def _get_trees(model: Model) -> list[DecisionTreeClassificationModel]:
    return (
        model.trees if isinstance(model, RandomForestClassificationModel) else [model]
    )


def _build_leaf_index_sql(
    node: Any, feature_columns: Sequence[str], leaves: list[list[float]]
) -> str:
    """Build SQL for a row's leaf index, appending the subtree's per-leaf class counts to ``leaves``."""
    if node.numDescendants() == 0:
        leaves.append(list(node.impurityStats().stats()))
        return str(len(leaves) - 1)
    split = node.split()
    feature = feature_columns[split.featureIndex()]
    if split.getClass().getSimpleName() == "ContinuousSplit":
        left_condition = f"{feature} <= {sql.number(split.threshold())}"
    else:
        left_condition = (
            f"{feature} IN ({', '.join(map(sql.number, split.leftCategories()))})"
        )
    left_expr = _build_leaf_index_sql(node.leftChild(), feature_columns, leaves)
    return f"IF({left_condition}, {left_expr}, {_build_leaf_index_sql(node.rightChild(), feature_columns, leaves)})"
