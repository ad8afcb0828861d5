"""Node structure of fitted decision trees, expressed in the original feature values and labels."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from classmill.models.trees import TreeClassifier
from classmill.runtime.scratch import scratch_path


@dataclass(frozen=True)
class Node:
    """A decision tree node. The root is number 1, and node ``k`` has children ``2k`` (left) and ``2k + 1`` (right).

    An internal node sends a row left if the feature at index ``slot`` is at or below ``threshold`` or, for a
    categorical feature, in ``left_values``. ``label_counts`` counts the tree's training rows that reached the node.
    """

    number: int
    label_counts: dict[int, float]
    predicted_label: int
    slot: int | None = None
    threshold: float | None = None
    left_values: list[float] | None = None

    @property
    def depth(self) -> int:
        """Number of splits above the node."""
        return self.number.bit_length() - 1

    @property
    def n_rows(self) -> float:
        """Number of training rows that reached the node."""
        return sum(self.label_counts.values())

    def shares(self, n_labels: int) -> list[float]:
        """Return the label distribution. If a tiny bootstrap sample is empty, the predicted label gets all the weight."""
        counts = self.label_counts if self.n_rows else {self.predicted_label: 1.0}
        return [
            counts.get(label, 0.0) / sum(counts.values()) for label in range(n_labels)
        ]


@dataclass(frozen=True)
class Tree:
    """A decision tree, with nodes keyed by number and stored in pre-order."""

    nodes: dict[int, Node]

    @property
    def depth(self) -> int:
        """Depth of the deepest leaf."""
        return max(node.depth for node in self.nodes.values())

    @property
    def leaves(self) -> list[Node]:
        """Leaf nodes from left to right, matching MLlib's leaf index order."""
        return [node for node in self.nodes.values() if node.slot is None]

    def ancestor(self, node: Node, max_depth: int) -> Node:
        """Return the ancestor of ``node`` at ``max_depth``, or the node itself if it is no deeper than that."""
        return self.nodes[node.number >> max(node.depth - max_depth, 0)]


def export_trees(spark: SparkSession, classifier: TreeClassifier) -> list[Tree]:
    """Extract a classifier's trees by saving and reading the model, as MLlib does not expose its nodes to Python."""
    path = scratch_path(spark, "trees")
    classifier.model.save(path)
    nodes = spark.read.parquet(f"{path}/data")
    nodes = (
        nodes.select("treeID", "nodeData.*")
        if "treeID" in nodes.columns
        else nodes.withColumn("treeID", F.lit(0))
    )
    records = defaultdict(dict)
    for record in nodes.collect():
        records[record.treeID][record.id] = record

    labels = classifier.labels
    category_maps = classifier.category_maps

    def traverse(tree: dict[int, Row], record: Row, number: int) -> Iterator[Node]:
        counts = dict(zip(labels, record.impurityStats))
        predicted = labels[int(record.prediction)]
        if record.leftChild < 0:
            yield Node(number, counts, predicted)
            return
        feature = record.split.featureIndex
        split_values = record.split.leftCategoriesOrThreshold
        if record.split.numCategories < 0:
            yield Node(number, counts, predicted, feature, threshold=split_values[0])
        else:
            left_values = sorted(
                value
                for value, index in category_maps[feature].items()
                if index in split_values
            )
            yield Node(number, counts, predicted, feature, left_values=left_values)
        yield from traverse(tree, tree[record.leftChild], 2 * number)
        yield from traverse(tree, tree[record.rightChild], 2 * number + 1)

    return [
        Tree({node.number: node for node in traverse(tree, tree[0], 1)})
        for _, tree in sorted(records.items())
    ]
