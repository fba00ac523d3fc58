"""Inspect and prune MLlib tree ensembles through their saved Parquet node tables."""

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, regexp_replace, when

from shelfrank.runtime import new_scratch_path

# MLlib fits every tree after the first to the gradient of the squared loss, which is twice the residual.
GRADIENT_FACTOR = 2.0


def compute_split_statistics(
    spark: SparkSession, model: GBTRegressionModel
) -> list[tuple[int, float]]:
    """Return each feature's split count and mean gain (reduction in total squared error), or zeros if it is unused."""
    splits_df = (
        _nodes(spark, _save_to_scratch_dir(spark, model))
        .select("treeID", "nodeData.*")
        .filter(col("leftChild") >= 0)
    )
    node_weight = col("impurityStats")[0]
    gain = (
        col("gain")
        * node_weight
        / when(col("treeID") == 0, 1.0).otherwise(GRADIENT_FACTOR**2)
    )
    stats_rows = (
        splits_df.groupBy("split.featureIndex").agg(F.count("*"), avg(gain)).collect()
    )
    stats_by_feature = {
        index: (count, mean_gain) for index, count, mean_gain in stats_rows
    }
    return [stats_by_feature.get(index, (0, 0.0)) for index in range(model.numFeatures)]


class SavedForest:
    """A fitted forest saved to a scratch directory, from which smaller forests are derived by pruning."""

    def __init__(self, spark: SparkSession, model: RandomForestRegressionModel) -> None:
        self.spark = spark
        self.folder = _save_to_scratch_dir(spark, model)

    def cut(
        self, tree_count: int, min_samples_split: int
    ) -> RandomForestRegressionModel:
        """Return the first ``tree_count`` trees, pruned as if they had been trained with ``min_samples_split``.

        MLlib has no such parameter, but trees are built top-down, so turning smaller nodes into leaves is equivalent.
        """
        reader = self.spark.read
        output_dir = new_scratch_path(self.spark, "cut-forest")
        node = col("nodeData")
        leaf_node = node.withField("leftChild", lit(-1)).withField(
            "rightChild", lit(-1)
        )
        pruned_node = when(node["rawCount"] < min_samples_split, leaf_node).otherwise(
            node
        )
        tables = {
            "data": _nodes(self.spark, self.folder).withColumn("nodeData", pruned_node),
            "treesMetadata": reader.parquet(f"{self.folder}/treesMetadata"),
        }
        for name, df in tables.items():
            df.filter(df[0] < tree_count).write.parquet(f"{output_dir}/{name}")
        updated_metadata = regexp_replace(
            "value", r'"numTrees":\d+', f'"numTrees":{tree_count}'
        )
        reader.text(f"{self.folder}/metadata").select(updated_metadata).write.text(
            f"{output_dir}/metadata"
        )
        return RandomForestRegressionModel.load(output_dir)


def _save_to_scratch_dir(
    spark: SparkSession, model: GBTRegressionModel | RandomForestRegressionModel
) -> str:
    model_dir = new_scratch_path(spark, "trees")
    model.save(model_dir)
    return model_dir


def _nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(f"{model_dir}/data")
