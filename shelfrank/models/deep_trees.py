"""Train deep regression trees in time proportional to the number of rows.

MLlib shuffles a histogram of all thresholds for every node, however few rows it has, and keeps all nodes in a single
process. Here, only large nodes are split using histograms, one level at a time. The rows of each smaller node are then
shuffled to a single task, which builds the entire branch (subtree) below it (Panda et al., 2009).

Within a tree, rows that fall in the same bin for every feature always reach the same nodes, so they are pre-aggregated
into one cell that holds their ``weight`` and weighted label sum (``total``).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, ceil, col, lit, xxhash64

from shelfrank.models.datasets import LABEL_COL, SEED, Dataset
from shelfrank.models.node_table import (
    BRANCH_KEY,
    NO_FEATURE,
    NODES_SCHEMA,
    ROOT_NODE,
    TRUNK_BRANCH,
    Batches,
    NodeTableModel,
    make_branch_finder,
    dealt,
    to_matrix,
    replicate_per_tree,
    assign_branches,
)
from shelfrank.operators.ranking import with_row_number
from shelfrank.runtime import (
    materialize,
    run_concurrently,
    ship_package,
    create_local_df,
)

CELLS_PER_BRANCH = 50_000

_BINS_SCHEMA = "tree bigint, branch bigint, threshold double, weight double, total double, cells bigint, input bigint"
_MAX_BUFFERED_BATCHES = 32

# Relative tolerances for rounding error, when comparing the gains of two splits and the labels on either side of one.
_GAIN_TOLERANCE = 1e-9
_LABEL_TOLERANCE = 1e-12

# Poisson(1) CDF: the probability that a row appears in a bootstrap sample at most 0, 1, 2... times.
_POISSON_CDF = tuple(accumulate(1 / (math.e * math.factorial(k)) for k in range(17)))


@dataclass(frozen=True)
class DeepTrees:
    """Regression tree estimator. ``cells_per_branch`` limits the data held per task and doesn't affect any split."""

    max_depth: int
    max_bins: int
    max_features: int
    min_samples_leaf: int = 1
    tree_count: int = 1
    bootstrap: bool = False
    cells_per_branch: int = CELLS_PER_BRANCH

    def fit(self, data: Dataset) -> NodeTableModel:
        """Fit the trees by maximizing gain (reduction in squared error). Sampling is independent of partitioning."""
        spark = data.rows.sparkSession
        inputs = data.inputs
        ship_package(spark)
        cells_df = self._cells(data)
        large_nodes = create_local_df(spark, [], NODES_SCHEMA).toArrow()
        trunk = large_nodes
        branch_sizes = (
            cells_df.groupBy("tree", lit(ROOT_NODE).cast("bigint").alias("branch"))
            .count()
            .toArrow()
        )
        while len(
            oversized_branches := branch_sizes.filter(
                pc.field("count") > self.cells_per_branch
            )
        ):
            level = self._split_large(
                _compute_histograms(cells_df, trunk, oversized_branches, inputs),
                len(inputs),
            ).toArrow()
            large_nodes = pa.concat_tables(
                [large_nodes, level.select(large_nodes.column_names)]
            ).combine_chunks()
            trunk = large_nodes.filter(pc.field("branch") == TRUNK_BRANCH)
            branch_sizes = _get_child_branches(level)
        large_nodes_df = spark.createDataFrame(large_nodes, NODES_SCHEMA)
        assigned_df = assign_branches(cells_df, trunk, inputs).join(
            broadcast(large_nodes_df.select(*BRANCH_KEY)), list(BRANCH_KEY), "left_anti"
        )

        def build_branch(cells: pa.Table) -> pa.Table:
            return self._grow_branch(cells, inputs)

        branch_nodes_df = (
            dealt(assigned_df, *BRANCH_KEY)
            .groupBy(*BRANCH_KEY)
            .applyInArrow(build_branch, NODES_SCHEMA)
        )
        return NodeTableModel(
            materialize(branch_nodes_df.unionByName(large_nodes_df)),
            self.tree_count,
            len(inputs),
        )

    def _cells(self, data: Dataset) -> DataFrame:
        """Aggregate each tree's sample into cells, binning every feature by rounding up to its next threshold."""
        inputs = data.inputs
        df = data.rows.select(xxhash64(data.key).alias("row"), LABEL_COL, *data.inputs)
        feature_thresholds = run_concurrently(
            df.sparkSession,
            partial(_compute_split_thresholds, data, self.max_bins),
            inputs,
        )
        bin_edges = [np.append(thresholds, np.inf) for thresholds in feature_thresholds]

        def bin_features(batches: Batches) -> Batches:
            for batch in batches:
                binned_columns = (
                    edges[np.searchsorted(edges, batch[name])]
                    for name, edges in zip(inputs, bin_edges, strict=True)
                )
                yield pa.record_batch(
                    [batch["row"], batch[LABEL_COL], *binned_columns],
                    names=batch.schema.names,
                )

        schema = ", ".join(
            ["row bigint", *(f"{name} double" for name in (LABEL_COL, *inputs))]
        )
        # Co-locate each cell's rows before replicating them per tree, and sort them for a deterministic summation order.
        df = dealt(df.mapInArrow(bin_features, schema), *inputs).sortWithinPartitions(
            *inputs, "row"
        )
        sampled_df = replicate_per_tree(df, self.tree_count).withColumn(
            "weight", _bootstrap_count() if self.bootstrap else lit(1.0)
        )
        agg_exprs = F.sum("weight").alias("weight"), F.sum(
            col("weight") * col(LABEL_COL)
        ).alias("total")
        return materialize(
            sampled_df.groupBy("tree", *inputs).agg(*agg_exprs).filter("weight > 0")
        )

    def _split_large(self, histograms_df: DataFrame, num_features: int) -> DataFrame:
        """Return each branch's root node with its left and right cell counts. Nodes that split move to the trunk."""

        def split_node(bins: pa.Table) -> pa.Table:
            bins, columns = bins.sort_by("threshold"), (
                "branch",
                "threshold",
                "weight",
                "total",
            )
            histograms = (
                bins.filter(pc.equal(bins["input"], index))
                for index in range(num_features)
            )
            node = self._nodes(
                bins["tree"][0].as_py(),
                [
                    [histogram[name].to_numpy() for name in columns]
                    for histogram in histograms
                ],
            )
            cell_counts = bins["cells"].to_numpy() * (
                bins["input"].to_numpy() == node["input"]
            )
            right_count = cell_counts[
                bins["threshold"].to_numpy() > node["threshold"]
            ].sum()
            branch = np.where(node["input"] == NO_FEATURE, node["node"], TRUNK_BRANCH)
            return pa.table(
                {
                    **node,
                    "branch": branch,
                    "left_cells": [cell_counts.sum() - right_count],
                    "right_cells": [right_count],
                }
            )

        return histograms_df.groupBy(*BRANCH_KEY).applyInArrow(
            split_node, f"{NODES_SCHEMA}, left_cells bigint, right_cells bigint"
        )

    def _grow_branch(self, cells: pa.Table, inputs: Sequence[str]) -> pa.Table:
        """Build a branch in memory. Cells are presorted per feature, then stably partitioned at each level."""
        cells = cells.take(np.lexsort(to_matrix(cells, inputs).T[::-1]))
        tree, branch = (cells[name][0].as_py() for name in BRANCH_KEY)
        weights, totals = (cells[name].to_numpy() for name in ("weight", "total"))
        features, node_ids, levels = (
            to_matrix(cells, inputs).T.copy(),
            np.full(len(cells), branch),
            [],
        )
        sort_orders = list(np.argsort(features, kind="stable"))
        goes_right = np.empty(len(cells), bool)
        while len(node_ids):
            feature_stats = [
                (node_ids, values[order], weights[order], totals[order])
                for values, order in zip(features, sort_orders, strict=True)
            ]
            level = self._nodes(tree, feature_stats)
            levels.append(
                pa.table({**level, "branch": np.full(len(level["node"]), branch)})
            )
            node_sizes = np.diff(_group_start_indices(node_ids), append=len(node_ids))
            is_split = level["input"] != NO_FEATURE
            is_active, parent_indices = is_split.repeat(node_sizes), np.flatnonzero(
                is_split
            ).repeat(node_sizes[is_split])
            sort_orders = [order[is_active] for order in sort_orders]
            goes_right[sort_orders[0]] = (
                features[level["input"][parent_indices], sort_orders[0]]
                > level["threshold"][parent_indices]
            )
            # Use the smallest dtype, since NumPy radix-sorts integers of up to 16 bits.
            left_child_keys = (2 * parent_indices).astype(
                np.min_scalar_type(2 * len(node_sizes))
            )
            sort_orders = [
                order[np.argsort(left_child_keys + goes_right[order], kind="stable")]
                for order in sort_orders
            ]
            node_ids = 2 * node_ids[is_active] + goes_right[sort_orders[0]]
        return pa.concat_tables(levels).combine_chunks()

    def _nodes(
        self, tree: int, feature_stats: Sequence[Sequence[np.ndarray]]
    ) -> dict[str, np.ndarray]:
        """Return each node with its best split among its sampled features. The sampling order breaks ties."""
        feature_splits = [
            _find_best_splits(*stats, self.min_samples_leaf) for stats in feature_stats
        ]
        node_ids, weights, values, thresholds, gains = map(
            np.stack, zip(*feature_splits, strict=True)
        )
        node_indices = np.arange(node_ids.shape[1])
        sampled_features = _permute_features(tree, node_ids[0], len(feature_stats))[
            : self.max_features
        ]
        best_gains = gains[sampled_features, node_indices].max(axis=0)
        best_features = sampled_features[
            (
                gains[sampled_features, node_indices]
                >= best_gains * (1 - _GAIN_TOLERANCE)
            ).argmax(axis=0),
            node_indices,
        ]
        is_split = (best_gains > 0) & (node_ids[0] < 1 << self.max_depth)
        return {
            "tree": np.full(len(node_indices), tree),
            "node": node_ids[0],
            "input": np.where(is_split, best_features, NO_FEATURE),
            "threshold": np.where(
                is_split, thresholds[best_features, node_indices], 0.0
            ),
            "weight": weights[0],
            "value": values[0],
            "fall": np.where(is_split, best_gains, 0.0),
        }


def _compute_histograms(
    cells_df: DataFrame,
    trunk: pa.Table,
    oversized_branches: pa.Table,
    inputs: Sequence[str],
) -> DataFrame:
    """Aggregate each oversized branch by feature and threshold. Tasks route cells and pre-aggregate them map-side."""
    find_branches = make_branch_finder(cells_df.sparkSession, trunk, inputs)
    oversized_keys = (
        oversized_branches["tree"].to_numpy() << 32
        | oversized_branches["branch"].to_numpy()
    )
    partial_aggs = [("weight", "sum"), ("total", "sum"), ("total", "count")]
    column_mapping = {
        "weight_sum": "weight",
        "total_sum": "total",
        "total_count": "cells",
    }

    def build_partial_histograms(batches: Batches) -> Batches:
        while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            cells = pa.Table.from_batches(buffered_batches)
            branches = find_branches(cells)
            is_oversized = np.isin(
                cells["tree"].to_numpy() << 32 | branches, oversized_keys
            )
            cells = cells.append_column("branch", pa.array(branches)).filter(
                is_oversized
            )
            for index, name in enumerate(inputs):
                bins = cells.group_by([*BRANCH_KEY, name], use_threads=False).aggregate(
                    partial_aggs
                )
                bins = bins.select([*BRANCH_KEY, name, *column_mapping]).rename_columns(
                    [*BRANCH_KEY, "threshold", *column_mapping.values()]
                )
                yield from bins.append_column(
                    "input", pa.array(np.full(len(bins), index))
                ).to_batches()

    agg_exprs = (F.sum(name).alias(name) for name in column_mapping.values())
    return (
        cells_df.mapInArrow(build_partial_histograms, _BINS_SCHEMA)
        .groupBy(*BRANCH_KEY, "input", "threshold")
        .agg(*agg_exprs)
    )


def _get_child_branches(level: pa.Table) -> pa.Table:
    """Return the child branches of a level of large nodes, each with its cell ``count``."""
    children = (
        {
            "tree": level["tree"],
            "branch": 2 * level["node"].to_numpy() + side,
            "count": level[name],
        }
        for side, name in enumerate(("left_cells", "right_cells"))
    )
    return pa.concat_tables(map(pa.table, children))


def _compute_split_thresholds(data: Dataset, max_bins: int, name: str) -> np.ndarray:
    """Return a feature's candidate thresholds: midpoints of adjacent distinct values, or quantiles if too many."""
    values_df = data.rows.select(col(name).alias("value"), data.key)
    distinct_values = np.sort(
        values_df.select("value").distinct().limit(max_bins + 1).toArrow()["value"]
    )
    if len(distinct_values) <= max_bins:
        return (distinct_values[:-1] + distinct_values[1:]) / 2
    quantile = ceil((avg("place") - 0.5) * max_bins / data.count) - 1
    distinct_df = (
        with_row_number(values_df, ["value", data.key], name="place")
        .groupBy("value")
        .agg(quantile.alias("passed"))
    )
    ranked_df = materialize(with_row_number(distinct_df, ["value"], name="rank"))
    quantile_bins, min_ranks = np.array(
        sorted(ranked_df.groupBy("passed").agg(F.min("rank")).collect())
    ).T
    # When several quantiles fall on one frequent value, shift them to the following values so that no bins are wasted.
    quantile_indices = np.arange(1, quantile_bins[-1] + 1)
    upper_ranks = quantile_indices + np.maximum.accumulate(
        np.maximum(
            min_ranks[np.searchsorted(quantile_bins, quantile_indices)]
            - quantile_indices,
            1,
        )
    )
    boundary_ranks_df = create_local_df(
        values_df.sparkSession,
        np.union1d(upper_ranks - 1, upper_ranks)[:, None].tolist(),
        "rank bigint",
    )
    value_by_rank = dict(
        ranked_df.join(broadcast(boundary_ranks_df), "rank")
        .select("rank", "value")
        .collect()
    )
    return np.array(
        [
            (value_by_rank[rank - 1] + value_by_rank[rank]) / 2
            for rank in upper_ranks
            if rank in value_by_rank
        ]
    )


def _bootstrap_count() -> Column:
    """Return the number of times a ``row`` appears in the bootstrap sample of a ``tree``, drawn from Poisson(1)."""
    uniform = xxhash64(lit(SEED), "tree", "row") / 2.0**64 + 0.5
    cases = (
        (uniform < cumulative_prob, float(k))
        for k, cumulative_prob in enumerate(_POISSON_CDF)
    )
    return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise(
        float(len(_POISSON_CDF))
    )


def _permute_features(tree: int, node_ids: np.ndarray, num_features: int) -> np.ndarray:
    """Return one column of permuted feature indices per node, determined only by the tree and node (SplitMix64)."""
    hashes = np.random.SeedSequence([SEED, tree]).generate_state(
        num_features, np.uint64
    )[:, None]
    hashes = hashes + node_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return np.argsort(hashes, axis=0)


def _find_best_splits(
    node_ids: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    min_weight: int,
) -> tuple[np.ndarray, ...]:
    """Return the distinct node IDs with each node's weight, mean label, and best threshold and gain for one feature.

    The arrays must be sorted by node, then by threshold, in ascending order.
    """
    group_starts = _group_start_indices(node_ids)
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(node_ids))
    )
    node_weights = np.add.reduceat(weights, group_starts)
    node_totals = np.add.reduceat(totals, group_starts)

    def cumsum_per_node(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[1:] - prefix_sums[group_starts][group_ids]

    # Residuals from the node mean sum to zero, so large labels in one node don't reduce precision in the next.
    left_weights = cumsum_per_node(weights)
    left_residuals = cumsum_per_node(
        totals - weights * (node_totals / node_weights)[group_ids]
    )
    right_weights = node_weights[group_ids] - left_weights
    is_valid_split = np.append(thresholds[:-1] != thresholds[1:], False) & (
        np.minimum(left_weights, right_weights) >= min_weight
    )
    has_gain = is_valid_split & (
        np.abs(left_residuals) > _LABEL_TOLERANCE * np.abs(node_totals)[group_ids]
    )
    gains = np.divide(
        left_residuals**2 * node_weights[group_ids],
        left_weights * right_weights,
        out=np.zeros(len(node_ids)),
        where=has_gain,
    )
    best_gains = np.maximum.reduceat(gains, group_starts)
    best_indices = np.flatnonzero(
        gains >= best_gains[group_ids] * (1 - _GAIN_TOLERANCE)
    )
    return (
        node_ids[group_starts],
        node_weights,
        node_totals / node_weights,
        thresholds[best_indices[_group_start_indices(group_ids[best_indices])]],
        best_gains,
    )


def _group_start_indices(sorted_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_ids, prepend=-1))
