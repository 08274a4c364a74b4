"""Node tables of fitted MLlib decision trees, to check them for overfitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NODE_SCHEMA = (
    "node_id int, depth int, parent_id int, is_leaf boolean, feature string, "
    "threshold double, prediction int, impurity double, n_rows bigint"
)


def _rows_reaching(node) -> int:
    stats = node.impurityStats()
    try:
        return int(stats.rawCount())
    except Exception:
        return int(round(stats.count()))


def tree_nodes(spark: SparkSession, tree_model, feature_names: list[str]) -> DataFrame:
    """One row per node of a fitted tree, numbered in pre-order from the root (0).

    ``threshold`` sends rows with feature value <= threshold to the left child.
    A tree has at most 2^(depth+1) - 1 nodes, so walking it on the driver
    touches model-sized data only.
    """
    rows = []

    def walk(node, depth: int, parent: int | None) -> None:
        node_id = len(rows)
        is_leaf = node.getClass().getSimpleName() == "LeafNode"
        feature = threshold = None
        if not is_leaf:
            split = node.split()
            feature = feature_names[int(split.featureIndex())]
            threshold = float(split.threshold())
        rows.append(
            [node_id, depth, parent, is_leaf, feature, threshold, int(node.prediction()), float(node.impurity()), _rows_reaching(node)]
        )
        if not is_leaf:
            walk(node.leftChild(), depth + 1, node_id)
            walk(node.rightChild(), depth + 1, node_id)

    walk(tree_model._java_obj.rootNode(), 0, None)
    return spark.createDataFrame([tuple(r) for r in rows], NODE_SCHEMA)
