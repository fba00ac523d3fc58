"""Regression trees stored as a DataFrame of nodes, for forests too large to fit in the memory of one process.

The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. The few splits of very large nodes form
a tree's trunk, which is broadcast. Every other node belongs to a branch: a subtree of bounded size, identified by
its root node.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rint, sequence, when

from shelfrank.models.datasets import INPUT_VECTOR_COL, PREDICTION_COL
from shelfrank.operators.joins import join_lookup
from shelfrank.runtime import ship_package

ROOT_NODE = 1
TRUNK_BRANCH = 0
NO_FEATURE = -1
BRANCH_KEY = ("tree", "branch")

Batches = Iterable[pa.RecordBatch]

_FIXED_POINT_BASE = 2.0**30

# ``weight`` is a node's sample count, ``value`` its mean label, and ``fall`` its split gain (squared error reduction).
NODES_SCHEMA = "tree bigint, branch bigint, node bigint, input bigint, threshold double, weight double, value double, fall double"


class NodeTableModel(Model, MLReadable, MLWritable):
    """An ensemble that averages ``tree_count`` trees. It can be used, saved and loaded as a pipeline stage."""

    def __init__(self, nodes: DataFrame, tree_count: int, input_count: int) -> None:
        super().__init__()
        self.nodes = nodes
        self.tree_count = tree_count
        self.input_count = input_count

    def importances(self) -> list[float]:
        """Return each feature's share of a tree's total gain, averaged over the trees with at least one split."""
        splits_df = self.nodes.filter(col("input") != NO_FEATURE)
        gains = np.zeros((self.tree_count, self.input_count))
        for tree, index, gain in (
            splits_df.groupBy("tree", "input").agg(_deterministic_sum("fall")).collect()
        ):
            gains[tree, index] = gain
        gains = gains[gains.any(axis=1)]
        return (
            (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gains), 1)
        ).tolist()

    def cut(self, tree_count: int, min_samples_split: int) -> "NodeTableModel":
        """Return the first ``tree_count`` trees, pruned as if they had been trained with ``min_samples_split``."""
        is_small = col("weight") < min_samples_split
        pruned_cols = {
            "input": when(is_small, NO_FEATURE).otherwise(col("input")),
            "branch": when(
                is_small & (col("branch") == TRUNK_BRANCH), col("node")
            ).otherwise(col("branch")),
        }
        nodes_df = self.nodes.filter(col("tree") < tree_count).withColumns(pruned_cols)
        return NodeTableModel(nodes_df, tree_count, self.input_count)

    def write(self) -> MLWriter:
        return _NodeTableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _NodeTableModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Route each distinct feature vector to its branch in every tree, then join the mean leaf value to the rows."""
        ship_package(dataset.sparkSession)
        feature_cols = [
            f"{INPUT_VECTOR_COL}_{index}" for index in range(self.input_count)
        ]
        df = dataset.withColumns(
            {
                name: vector_to_array(col(INPUT_VECTOR_COL))[i]
                for i, name in enumerate(feature_cols)
            }
        )
        trunk = self.nodes.filter(col("branch") == TRUNK_BRANCH).toArrow()
        distinct_df = dealt(df.select(*feature_cols).distinct(), *feature_cols)
        routed_df = assign_branches(
            replicate_per_tree(distinct_df, self.tree_count), trunk, feature_cols
        )

        def predict_branch(samples: pa.Table, nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("node")
            leaf_ids = _SplitIndex(nodes).descend(
                samples, feature_cols, samples["branch"].to_numpy()
            )
            values = nodes["value"].take(
                np.searchsorted(nodes["node"].to_numpy(), leaf_ids)
            )
            return samples.select(feature_cols).append_column("value", values)

        cogroup_sides = routed_df, self.nodes.drop("weight", "fall")
        grouped_samples, grouped_nodes = (
            dealt(side, *BRANCH_KEY).groupBy(*BRANCH_KEY) for side in cogroup_sides
        )
        schema = ", ".join(f"{name} double" for name in (*feature_cols, "value"))
        leaves_df = grouped_samples.cogroup(grouped_nodes).applyInArrow(
            predict_branch, schema
        )
        predictions_df = leaves_df.groupBy(*feature_cols).agg(
            (_deterministic_sum("value") / self.tree_count).alias(PREDICTION_COL)
        )
        return join_lookup(df, predictions_df, feature_cols).select(
            *dataset.columns, PREDICTION_COL
        )


def replicate_per_tree(df: DataFrame, tree_count: int) -> DataFrame:
    """Replicate each row once per tree, adding a 0-based ``tree`` column."""
    return df.withColumn(
        "tree", explode(sequence(lit(0).cast("bigint"), lit(tree_count - 1)))
    )


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise process in only a few tasks."""
    spark = df.sparkSession
    return df.repartition(2 * spark.sparkContext.defaultParallelism, *keys)


def assign_branches(df: DataFrame, trunk: pa.Table, inputs: Sequence[str]) -> DataFrame:
    """Add a ``branch`` column by routing each row through the trunk of its ``tree``."""
    if not len(trunk):
        return df.withColumn("branch", lit(ROOT_NODE).cast("bigint"))
    find_branches = make_branch_finder(df.sparkSession, trunk, inputs)

    def add_branch_column(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column("branch", pa.array(find_branches(batch)))

    return df.mapInArrow(
        add_branch_column, ", ".join(map(" ".join, [*df.dtypes, ("branch", "bigint")]))
    )


def make_branch_finder(
    spark: SparkSession, trunk: pa.Table, inputs: Sequence[str]
) -> Callable[..., np.ndarray]:
    """Return an executor-side function that finds the branch of each row in an Arrow table or batch."""
    broadcast_splits = spark.sparkContext.broadcast(_SplitIndex(trunk))
    return lambda rows: broadcast_splits.value.descend(rows, inputs, ROOT_NODE)


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a 2D NumPy array."""
    return np.column_stack([rows[name].to_numpy() for name in columns])


class _SplitIndex:
    """An index of split nodes and their children, for vectorized traversal of many trees at once."""

    def __init__(self, nodes: pa.Table) -> None:
        splits = nodes.filter(pc.not_equal(nodes["input"], NO_FEATURE))
        tree_ids = splits["tree"].to_numpy()
        node_ids = splits["node"].to_numpy()
        self.keys, order = np.unique(tree_ids << 32 | node_ids, return_index=True)
        self.inputs, self.thresholds = (
            splits[name].to_numpy()[order] for name in ("input", "threshold")
        )
        self.children = (2 * node_ids[order, None] + [0, 1]).ravel()
        self.links = self._places(tree_ids[order].repeat(2), self.children)

    def descend(
        self,
        rows: pa.Table | pa.RecordBatch,
        inputs: Sequence[str],
        start_node: np.ndarray | int,
    ) -> np.ndarray:
        """Traverse each row's ``tree`` from ``start_node`` and return the first node that is not an indexed split."""
        features = to_matrix(rows, inputs).ravel()
        node_ids = np.full(len(rows), start_node)
        split_idx = self._places(rows["tree"].to_numpy(), node_ids)
        active_rows = np.arange(len(rows))
        while len(active_rows := active_rows[split_idx >= 0]):
            split_idx = split_idx[split_idx >= 0]
            child_idx = 2 * split_idx + (
                features[active_rows * len(inputs) + self.inputs[split_idx]]
                > self.thresholds[split_idx]
            )
            node_ids[active_rows], split_idx = (
                self.children[child_idx],
                self.links[child_idx],
            )
        return node_ids

    def _places(self, tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return each node's index among the splits, or -1 if it is not one of them."""
        keys = tree_ids << 32 | node_ids
        indices = np.searchsorted(self.keys, keys)
        return np.where(np.append(self.keys, -1)[indices] == keys, indices, -1)


def _deterministic_sum(column: str) -> Column:
    """Sum a column independently of row order, unlike a regular floating-point sum.

    Each value is split into an integer part and three 30-bit fixed-point digits, which are summed exactly as integers.
    """
    total = F.sum(rint(column).cast("bigint"))
    for digit_index in range(3):
        shifted = col(column) * _FIXED_POINT_BASE**digit_index
        digit = rint(shifted * _FIXED_POINT_BASE) - rint(shifted) * _FIXED_POINT_BASE
        total += F.sum(digit.cast("bigint")) / _FIXED_POINT_BASE ** (digit_index + 1)
    return total


class _NodeTableModelWriter(MLWriter):
    def __init__(self, model: NodeTableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        sizes = {
            "tree_count": self.model.tree_count,
            "input_count": self.model.input_count,
        }
        self.model.nodes.write.parquet(f"{path}/nodes")
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"sizes": sizes}
        )


class _NodeTableModelReader(MLReader):
    def load(self, path: str) -> NodeTableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return NodeTableModel(
            self.sparkSession.read.parquet(f"{path}/nodes"), **metadata["sizes"]
        )
