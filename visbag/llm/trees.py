"""Spark ML decision trees as plain data and as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tree is its leaf value, or (feature, threshold, tree if <= threshold, tree if above).
Tree = float | tuple


def read_trees(model) -> list[Tree]:
    """The trees of a fitted Spark ML tree ensemble."""

    def walk(node) -> Tree:
        if node.getClass().getSimpleName().startswith("Leaf"):
            return float(node.prediction())
        split = node.split()
        return (split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild()))

    return [walk(tree._call_java("rootNode")) for tree in model.trees]


def tree_value(tree: Tree, feature: Callable[[int], Column]) -> Column:
    """The leaf value that a row of features reaches."""
    if not isinstance(tree, tuple):
        return F.lit(tree)
    index, threshold, low, high = tree
    return F.when(feature(index) <= threshold, tree_value(low, feature)).otherwise(tree_value(high, feature))


def tree_paths(tree: Tree, path: tuple = ()) -> list[tuple]:
    """Every path from the root to a later node, as a conjunction of
    ``(feature, threshold, above)``."""
    if not isinstance(tree, tuple):
        return []
    index, threshold, low, high = tree
    found = []
    for above, child in ((False, low), (True, high)):
        step = (*path, (index, threshold, above))
        found += [step, *tree_paths(child, step)]
    return found


def path_holds(path: tuple, feature: Callable[[int], Column]) -> Column:
    """Whether a row of features meets all conditions of a path."""
    holds = F.lit(True)
    for index, threshold, above in path:
        holds = holds & (feature(index) > threshold if above else feature(index) <= threshold)
    return holds
