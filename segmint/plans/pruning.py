"""Cost-complexity pruning of a fitted classification tree."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A node with its train rows of either class, and for a split its feature, threshold and branches."""

    negatives: float
    positives: float
    feature: int | None = None
    threshold: float | None = None
    low: Node | None = None
    high: Node | None = None

    @property
    def wrong(self) -> int:
        return round(min(self.negatives, self.positives))


def fitted_tree(model: DecisionTreeClassificationModel) -> Node:
    """The nodes of a tree fitted on two classes and numeric features."""
    def read(node) -> Node:
        counts = [*node.impurityStats().stats(), 0.0][:2]
        if node.subtreeDepth() == 0:
            return Node(*counts)
        split = node.split()
        return Node(*counts, split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild()))

    return read(model._java_obj.rootNode())


def best_subtree(root: Node, complexity: float = 0.001) -> Node:
    """The subtree from the root with the smallest share of errors plus ``complexity`` for each split.

    Errors count relative to those of the root alone. Ties go to fewer splits.
    Costs add up over branches, so each node keeps its split only if the best
    forms of both branches and the split cost less than a leaf.
    """
    price = Fraction(str(complexity)) * root.wrong

    def best(node: Node) -> tuple[Fraction, int, Node]:
        leaf = (Fraction(node.wrong), 0, Node(node.negatives, node.positives))
        if node.low is None:
            return leaf
        low, high = best(node.low), best(node.high)
        split = (low[0] + high[0] + price, low[1] + high[1] + 1, Node(node.negatives, node.positives, node.feature, node.threshold, low[2], high[2]))
        return min(leaf, split, key=lambda form: form[:2])

    return best(root)[2]


def class1_share(node: Node, features: list[str]) -> Column:
    """Share of class 1 among the train rows of the leaf that a row falls into."""
    if node.low is None:
        return F.lit(node.positives / max(node.negatives + node.positives, 1.0))
    return F.when(F.col(features[node.feature]) <= node.threshold, class1_share(node.low, features)).otherwise(class1_share(node.high, features))


def score_with_tree(tree: Node, rows: DataFrame, features: list[str], id_column: str, label: str) -> DataFrame:
    """Id, label, score and prediction (1 when the score is above one half)."""
    scored = rows.select(id_column, F.col(label).cast("int").alias(label), class1_share(tree, features).alias("score"))
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
