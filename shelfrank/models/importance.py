"""Feature importances of fitted models. Values are in the same order as the dataset's inputs."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import SparkSession

from shelfrank.errors import TrainingError
from shelfrank.models.huber import HuberModel
from shelfrank.models.node_table import NodeTableModel
from shelfrank.models.trees import compute_split_statistics


def importances(spark: SparkSession, model: Model) -> list[float]:
    """Return signed coefficients (linear models), mean gain per split (boosting) or impurity decrease (forests)."""
    if isinstance(model, LinearRegressionModel | HuberModel):
        return model.coefficients.toArray().tolist()
    if isinstance(model, GBTRegressionModel):
        return [mean_gain for _, mean_gain in compute_split_statistics(spark, model)]
    if isinstance(model, NodeTableModel):
        return model.importances()
    return model.featureImportances.toArray().tolist()


def get_split_counts(spark: SparkSession, model: GBTRegressionModel) -> list[int]:
    """Return the number of splits on each feature in a gradient-boosted model."""
    return [count for count, _ in compute_split_statistics(spark, model)]


def normalize_importances(values: Sequence[float]) -> list[float | None]:
    """Divide each value by the signed total, without clamping. Return None for every value if the total is 0."""
    total = sum(values)
    return [value / total if total else None for value in values]


def positions(names: Sequence[str], values: Sequence[float | None]) -> list[int]:
    """Return each name's 1-based rank by descending value, with None last and ties broken by name."""
    sorted_pairs = sorted(
        zip(names, values, strict=True),
        key=lambda pair: (pair[1] is None, -(pair[1] or 0), pair[0]),
    )
    rank_by_name = {name: rank for rank, (name, _) in enumerate(sorted_pairs, start=1)}
    return [rank_by_name[name] for name in names]


def validate_importances(values: Sequence[float], model_name: str) -> Sequence[float]:
    """Return the importances, or raise ``TrainingError`` if they sum to 0 and cannot be normalized into weights."""
    if sum(values) == 0:
        raise TrainingError(
            f"the {model_name} model made no split or its importances sum to 0: {list(values)}"
        )
    return values
