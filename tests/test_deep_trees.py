"""Tests for decision trees and random forests on datasets above the row limit for training with MLlib."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import col, raise_error

from shelfrank.models.datasets import (
    INPUT_VECTOR_COL,
    LABEL_COL,
    prepare_trainable_dataset,
)
from shelfrank.models.deep_trees import DeepTrees
from shelfrank.models.importance import importances
from shelfrank.models.metrics import evaluate
from shelfrank.models.node_table import (
    ROOT_NODE,
    TRUNK_BRANCH,
    NodeTableModel,
    _SplitIndex,
)
from shelfrank.models.regressors import Boosting, Forest, Tree
from shelfrank.models.saved import build_pipeline_model
from tests.helpers import reference_r2, scans_during
from tests.test_models import (
    INPUT_COLUMNS,
    make_features,
    collect_predictions,
    features_to_pandas,
)


@pytest.fixture(scope="module")
def features(spark):
    """Build features where purchases are a linear function of the wishlist count plus noise."""
    rng = np.random.default_rng(5)
    clicks = rng.zipf(1.4, 3200) % 900
    wishlist = rng.integers(1, 60, 3200)
    cart = rng.integers(1, 4, 3200)
    purchases = 1000 * wishlist + rng.integers(0, 5000, 3200)
    return make_features(
        spark,
        dict(enumerate(np.column_stack([clicks, wishlist, cart, purchases]).tolist())),
    )


@pytest.fixture(scope="module")
def split(features):
    return prepare_trainable_dataset(features).train_test()


@pytest.fixture(scope="module")
def forest(split):
    return Forest(tree_count=4).fit(split.train)


def collect_splits(model):
    return sorted(
        model.nodes.where("input >= 0")
        .select("tree", "node", "input", "threshold", "weight")
        .collect()
    )


def test_large_forest_uses_node_table_and_averages_tree_predictions(forest, split):
    nodes, test_pdf = {
        (row.tree, row.node): row for row in forest.nodes.collect()
    }, features_to_pandas(split.test)
    test_pdf = test_pdf.sort_values("product_id")

    def predict_tree(node, sample):
        while node.input >= 0:
            node = nodes[
                node.tree, 2 * node.node + (sample[node.input] > node.threshold)
            ]
        return node.value

    roots = [nodes[tree, ROOT_NODE] for tree in range(4)]
    expected = [
        np.mean([predict_tree(root, sample) for root in roots])
        for sample in test_pdf[INPUT_COLUMNS].to_numpy()
    ]
    assert collect_predictions(forest, split.test) == pytest.approx(expected)
    assert reference_r2(test_pdf[LABEL_COL], np.array(expected)) > 0.95
    assert len({root.weight for root in roots}) > 1
    assert [root.weight for root in roots] == pytest.approx(
        [split.train.count] * 4, rel=0.1
    )


@pytest.mark.parametrize(
    ("depth", "bins", "leaf"), [(30, 4096, 1), (5, 4096, 7), (30, 16, 1)]
)
def test_node_table_tree_matches_mllib_predictions(split, depth, bins, leaf):
    mllib_regressor = DecisionTreeRegressor(
        featuresCol=INPUT_VECTOR_COL,
        maxDepth=depth,
        maxBins=bins,
        minInstancesPerNode=leaf,
    )
    model = DeepTrees(depth, bins, 3, leaf).fit(split.train)
    # Compare deep trees on training data: several features can give the same split, so tie-breaking only affects unseen rows.
    eval_dataset = split.train if depth == 30 else split.test
    assert collect_predictions(model, eval_dataset) == pytest.approx(
        collect_predictions(mllib_regressor.fit(split.train.rows), eval_dataset)
    )


def test_forest_is_independent_of_branch_size_and_partitioning(split):
    estimator = DeepTrees(30, 4096, 1, tree_count=3, bootstrap=True)
    baseline_model = estimator.fit(split.train)
    partitioned_model = replace(estimator, cells_per_branch=300).fit(
        replace(split.train, rows=split.train.rows.repartition(5))
    )
    assert partitioned_model.nodes.where(f"branch = {TRUNK_BRANCH}").count() > 3
    assert collect_splits(partitioned_model) == collect_splits(baseline_model)
    assert collect_predictions(partitioned_model, split.test) == pytest.approx(
        collect_predictions(baseline_model, split.test)
    )
    pruned_predictions = [
        collect_predictions(model.cut(2, 1500), split.test)
        for model in (partitioned_model, baseline_model)
    ]
    assert pruned_predictions[0] == pytest.approx(pruned_predictions[1])


def test_trunk_takes_one_scan_per_level_and_stops_at_branch_size_limit(spark, split):
    with scans_during(spark) as scans:
        model = DeepTrees(30, 4096, 3, cells_per_branch=300).fit(split.train)
    trunk_nodes = {
        row.node: row for row in model.nodes.where(f"branch = {TRUNK_BRANCH}").collect()
    }
    assert len(scans) == max(trunk_nodes).bit_length() + 2

    cells_by_node = {
        ROOT_NODE: features_to_pandas(split.train)[INPUT_COLUMNS]
        .drop_duplicates()
        .to_numpy()
    }
    for node_id, node in sorted(trunk_nodes.items()):
        right_mask = cells_by_node[node_id][:, node.input] > node.threshold
        cells_by_node[2 * node_id], cells_by_node[2 * node_id + 1] = (
            cells_by_node[node_id][~right_mask],
            cells_by_node[node_id][right_mask],
        )
    assert {
        node_id for node_id, cells in cells_by_node.items() if len(cells) > 300
    } == set(trunk_nodes)


def test_importances_equal_mean_normalized_gain_per_tree(spark, forest):
    nodes = {(row.tree, row.node): row for row in forest.nodes.collect()}
    gains = np.zeros((4, 3))
    for node in (node for node in nodes.values() if node.input >= 0):
        children = (nodes[node.tree, 2 * node.node + side] for side in (0, 1))
        gains[node.tree, node.input] += sum(
            child.weight * (child.value - node.value) ** 2 for child in children
        )
    actual = importances(spark, forest)
    assert actual == pytest.approx(
        (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    )
    assert actual[1] > 0.5
    assert importances(spark, forest.cut(4, 10**6)) == [0, 0, 0]


def test_large_forest_metrics_include_duplicate_rows(forest, split):
    model = forest.cut(3, 2)
    duplicated_dataset = replace(
        split.test, rows=split.test.rows.union(split.test.rows)
    )
    count, *metrics = evaluate(model, split.test)
    assert count == split.test.count
    assert evaluate(model, duplicated_dataset) == pytest.approx((2 * count, *metrics))


def test_large_forest_save_and_load_preserves_nodes_and_predictions(
    forest, split, tmp_path
):
    build_pipeline_model(forest, INPUT_COLUMNS).save(f"{tmp_path}/model")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    assert all(
        f"{tmp_path}/model" in file
        for file in loaded_model.stages[-1].nodes.inputFiles()
    )
    unassembled_dataset = replace(
        split.test, rows=split.test.rows.drop(INPUT_VECTOR_COL)
    )
    assert (
        collect_predictions(loaded_model, unassembled_dataset).tolist()
        == collect_predictions(forest, split.test).tolist()
    )


def test_large_single_tree_uses_node_table_and_leaf_weights_sum_to_row_count(split):
    leaves = Tree(max_depth=4).fit(split.train).nodes.where("input < 0").collect()
    assert (len(leaves), sum(leaf.weight for leaf in leaves)) == (16, split.train.count)


def test_boosting_adds_partitions_only_when_data_size_exceeds_histogram_overhead(
    split, monkeypatch
):
    monkeypatch.setattr(GBTRegressor, "fit", lambda _, df: df.rdd.getNumPartitions())
    assert [
        Boosting().fit(replace(split.train, count=count))
        for count in (40_000, 250_000, 5_000_000)
    ] == [1, 2, 10]


def test_prediction_does_not_read_node_training_statistics(forest, split):
    error_col = raise_error(col("node").cast("string")).cast("double")
    model = NodeTableModel(
        forest.nodes.withColumns({"weight": error_col, "fall": error_col}), 4, 3
    )
    assert (
        collect_predictions(model, split.test).tolist()
        == collect_predictions(forest, split.test).tolist()
    )


@pytest.mark.parametrize("unit", [1e-9, 1e13])
def test_importances_are_independent_of_node_order_and_gain_scale(forest, unit):
    scaled_nodes_df = forest.nodes.withColumn("fall", col("fall") * unit)
    actual = NodeTableModel(scaled_nodes_df, 4, 3).importances()
    assert NodeTableModel(scaled_nodes_df.repartition(7), 4, 3).importances() == actual
    assert actual == pytest.approx(forest.importances(), rel=1e-12)


def test_grow_branch_sorts_cells_only_once(monkeypatch):
    rng = np.random.default_rng(2)
    sort_calls = []
    original_lexsort = np.lexsort
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_calls.append(keys) or original_lexsort(keys)
    )
    random_columns = {name: rng.random(500) for name in (*INPUT_COLUMNS, "total")}
    cells = pa.table(
        {
            "tree": [0] * 500,
            "branch": [ROOT_NODE] * 500,
            "weight": [1.0] * 500,
            **random_columns,
        }
    )
    nodes_pdf = DeepTrees(30, 4096, 3)._grow_branch(cells, INPUT_COLUMNS).to_pandas()
    leaves_pdf = nodes_pdf[nodes_pdf.input < 0]
    assert len(leaves_pdf) > 100 and leaves_pdf.weight.sum() == 500
    assert leaves_pdf.weight @ leaves_pdf.value == pytest.approx(
        random_columns["total"].sum()
    )
    assert len(sort_calls) == 1


def test_traversal_is_vectorized_across_trees_with_one_binary_search(monkeypatch):
    # Tree t is a right-skewed chain of t splits, with thresholds 0, 1, 2 and so on.
    tree_ids, depths = np.tril_indices(31, -1)
    split_index = _SplitIndex(
        pa.table(
            {
                "tree": tree_ids,
                "node": (2 << depths) - 1,
                "input": 0 * tree_ids,
                "threshold": depths / 1,
            }
        )
    )
    search_calls = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *args: search_calls.append(args) or original_searchsorted(*args),
    )
    rows = [
        {"tree": tree, "clicks": clicks} for tree in range(31) for clicks in range(35)
    ]
    expected = [
        (2 << tree) - 1 if clicks >= tree else (4 << clicks) - 2
        for tree, clicks in map(dict.values, rows)
    ]
    assert (
        split_index.descend(pa.Table.from_pylist(rows), ["clicks"], ROOT_NODE).tolist()
        == expected
    )
    assert len(search_calls) == 1
