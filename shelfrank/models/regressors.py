"""Regressors, each an immutable set of hyperparameters with a ``fit`` method."""

from dataclasses import asdict, dataclass, field, fields, replace

from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql.functions import avg, count, lit, stddev_pop

from shelfrank.models.datasets import (
    INPUT_VECTOR_COL,
    LABEL_COL,
    SEED,
    Dataset,
    repartition_deterministically,
)
from shelfrank.models.deep_trees import DeepTrees
from shelfrank.models.huber import HuberFit, HuberModel, fit_huber_models
from shelfrank.models.node_table import NodeTableModel
from shelfrank.models.trees import GRADIENT_FACTOR, SavedForest

UNLIMITED_DEPTH = 0
_MAX_TREE_DEPTH = 30

# A feature with up to this many distinct values can be split between any two of them. Above that, MLlib picks this
# many thresholds by quantile. Training time increases with the number of thresholds.
MAX_BINS = 4096

# MLlib's training time for a deep tree scales with nodes times thresholds, and both grow with the row count. Above
# this many rows, forests and single trees are trained as node tables, which use the same split rules but different
# random sampling and tie-breaking.
MAX_MLLIB_ROWS = 2000

# In every boosting pass, each partition builds and shuffles a histogram of all thresholds for each node.
_BOOSTING_PARTITION_COST = 50_000

_COLUMN_PARAMS = {"featuresCol": INPUT_VECTOR_COL, "labelCol": LABEL_COL}


@dataclass(frozen=True)
class Regressor:
    """Base class for regressor hyperparameters. The fitted model adds a ``prediction`` column to any dataset."""

    def fit(self, data: Dataset) -> Model:
        """Fit a model that predicts the label of ``data`` from its features."""
        raise NotImplementedError

    @property
    def parameters(self) -> dict[str, int | float]:
        """The tunable hyperparameters, in declaration order."""
        return {
            param.name: param.type(getattr(self, param.name))
            for param in fields(self)
            if not param.kw_only
        }

    @property
    def family(self) -> "Regressor":
        """A grouping key shared by all regressors whose models can be derived from a single fit."""
        return self

    def describe(self) -> str:
        """Format the hyperparameters for reports."""
        return ", ".join(f"{name}={value}" for name, value in self.parameters.items())


@dataclass(frozen=True)
class _TreeRegressorBase(Regressor):
    max_bins: int = field(default=MAX_BINS, kw_only=True)

    @property
    def _settings(self) -> dict:
        return {**_COLUMN_PARAMS, "maxBins": self.max_bins, "seed": SEED}


@dataclass(frozen=True)
class Forest(_TreeRegressorBase):
    """A random forest trained on bootstrap samples. Depth is capped at 30, even with ``UNLIMITED_DEPTH``."""

    max_depth: int = UNLIMITED_DEPTH
    max_features: int = 3
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    tree_count: int = 100

    @property
    def family(self) -> "Forest":
        depth = min(self.max_depth or _MAX_TREE_DEPTH, _MAX_TREE_DEPTH)
        return replace(self, max_depth=depth, min_samples_split=2, tree_count=0)

    @property
    def cut(self) -> tuple[int, int]:
        """The tree count and effective ``min_samples_split`` for pruning the family's model to this forest."""
        return self.tree_count, max(self.min_samples_split, 2 * self.min_samples_leaf)

    def fit(self, data: Dataset) -> RandomForestRegressionModel | NodeTableModel:
        if data.count > MAX_MLLIB_ROWS:
            tree_params = (
                self.family.max_depth,
                self.max_bins,
                self.max_features,
                self.min_samples_leaf,
            )
            return (
                DeepTrees(*tree_params, self.tree_count, bootstrap=True)
                .fit(data)
                .cut(*self.cut)
            )
        model = RandomForestRegressor(
            **self._settings,
            numTrees=self.tree_count,
            maxDepth=self.family.max_depth,
            featureSubsetStrategy=str(self.max_features),
            minInstancesPerNode=self.min_samples_leaf,
            cacheNodeIds=True,
        ).fit(data.rows)
        if self.min_samples_split > 2 * self.min_samples_leaf:
            return SavedForest(data.rows.sparkSession, model).cut(*self.cut)
        return model


@dataclass(frozen=True)
class Boosting(_TreeRegressorBase):
    """Gradient-boosted trees with squared loss. The learning rate applies to every tree except the first."""

    max_depth: int = 6
    learning_rate: float = 0.3
    rounds: int = 100
    feature_fraction: float = 1.0

    @property
    def family(self) -> "Boosting":
        return replace(self, rounds=0)

    def fit(self, data: Dataset) -> GBTRegressionModel:
        # Rows with identical features always share a leaf, so under squared loss their count and mean label replace
        # them exactly. Most rows in long-tailed data are such duplicates, so this speeds up the hundreds of passes.
        # Casting to single precision stops the summation order from breaking ties between equally good splits.
        weighted_df = data.rows.groupBy(INPUT_VECTOR_COL).agg(
            avg(LABEL_COL).cast("float").alias(LABEL_COL), count("*").alias("rows")
        )
        return GBTRegressor(
            **self._settings,
            weightCol="rows",
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / GRADIENT_FACTOR,
            featureSubsetStrategy=str(
                max(1, int(self.feature_fraction * len(data.inputs)))
            ),
        ).fit(
            repartition_deterministically(
                weighted_df, INPUT_VECTOR_COL, data.count, _BOOSTING_PARTITION_COST
            )
        )


@dataclass(frozen=True)
class Tree(_TreeRegressorBase):
    """A single regression tree."""

    max_depth: int = _MAX_TREE_DEPTH

    def fit(self, data: Dataset) -> DecisionTreeRegressionModel | NodeTableModel:
        if data.count > MAX_MLLIB_ROWS:
            return DeepTrees(self.max_depth, self.max_bins, len(data.inputs)).fit(data)
        return DecisionTreeRegressor(**self._settings, maxDepth=self.max_depth).fit(
            data.rows
        )


@dataclass(frozen=True)
class Huber(Regressor):
    """Linear regression that is robust to outliers. With the default settings it runs to convergence."""

    alpha: float = 0.0001
    epsilon: float = 1.35
    max_iter: int = 100
    tol: float = 1e-8

    def fit(self, data: Dataset) -> HuberModel:
        train_df = data.rows.withColumns({"repeat_no": lit(1), "fold_no": lit(1)})
        return HuberModel(
            *fit_huber_models(train_df, data.inputs, [HuberFit(**asdict(self))])
        )


@dataclass(frozen=True)
class Ridge(Regressor):
    """Ridge regression: minimizes the sum of squared residuals plus ``alpha`` times the sum of squared coefficients."""

    alpha: float = 1.0

    def fit(self, data: Dataset) -> LinearRegressionModel:
        # MLlib averages the residuals and divides its penalty by the label's standard deviation.
        penalty = (
            self.alpha
            and self.alpha
            * data.rows.agg(stddev_pop(LABEL_COL)).first()[0]
            / data.count
        )
        return LinearRegression(
            **_COLUMN_PARAMS, solver="normal", standardization=False, regParam=penalty
        ).fit(data.rows)


@dataclass(frozen=True)
class ElasticNet(Regressor):
    """Least squares with L1 and L2 penalties on standardized features and label. An ``l1_ratio`` of 1 is the lasso."""

    alpha: float = 0.01
    l1_ratio: float = 0.5

    def fit(self, data: Dataset) -> LinearRegressionModel:
        penalty = self.alpha * data.rows.agg(stddev_pop(LABEL_COL)).first()[0]
        regression = LinearRegression(
            **_COLUMN_PARAMS,
            solver="normal",
            regParam=penalty,
            elasticNetParam=self.l1_ratio,
        )
        return regression.fit(data.rows)
