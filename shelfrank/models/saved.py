"""Model persistence, for scoring new data without access to the training data."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelfrank.errors import SavedModelError
from shelfrank.models.datasets import INPUT_VECTOR_COL, build_assembler
from shelfrank.models.importance import importances, validate_importances
from shelfrank.operators.features import FeatureTable
from shelfrank.operators.modes import SignalColumns
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    ScoreWeights,
    adaptive_weights,
    compute_importance_shares,
    popularity_score,
)
from shelfrank.sources import files
from shelfrank.sources.tables import Snapshot


def build_pipeline_model(model: Model, inputs: Sequence[str]) -> PipelineModel:
    """Wrap the model in a pipeline that assembles its feature vector from the scaled input columns."""
    return PipelineModel([build_assembler(inputs), model])


@dataclass(frozen=True)
class ScoringModel:
    """A fitted pipeline with the min-max bounds (``extremes``) of its five ``signals`` and its score ``weights``."""

    pipeline: PipelineModel
    signals: SignalColumns
    extremes: Mapping[str, Sequence[float]]
    weights: Mapping[str, float]

    @classmethod
    def of(cls, name: str, model: Model, features: FeatureTable) -> "ScoringModel":
        """Build a scoring model from a model fitted on ``features``."""
        spark = features.raw.sparkSession
        signals = features.mode.signals
        bounds_df = features.raw.agg(
            *(array(F.min(signal), F.max(signal)).alias(signal) for signal in signals)
        )
        weights = adaptive_weights(
            compute_importance_shares(
                validate_importances(importances(spark, model), name)
            )
        )
        weights_row = (
            spark.range(1, numPartitions=1)
            .select(*weights)
            .toDF(*ScoreWeights._fields)
            .first()
        )
        return cls(
            build_pipeline_model(model, signals.inputs),
            signals,
            bounds_df.first().asDict(),
            weights_row.asDict(),
        )

    @classmethod
    def load(cls, store: Snapshot) -> "ScoringModel":
        """Load the model most recently committed by :meth:`save`."""
        try:
            model_dir = store.folder()
            metadata = json.loads(
                files.first_line(store.spark, f"{model_dir}/card.json") or ""
            )
            pipeline = PipelineModel.load(f"{model_dir}/pipeline")
        except (
            FileNotFoundError,
            json.JSONDecodeError,
            Py4JJavaError,
            PySparkException,
        ) as error:
            raise SavedModelError(f"there is no whole model at {store.path}") from error
        return cls(
            pipeline,
            SignalColumns(*metadata["signals"]),
            metadata["extremes"],
            metadata["weights"],
        )

    def save(self, store: Snapshot) -> None:
        """Atomically replace the model in ``store``. The previous model stays active until the write completes."""

        def write(model_dir: str) -> None:
            self.pipeline.save(f"{model_dir}/pipeline")
            metadata = {
                "signals": self.signals,
                "extremes": self.extremes,
                "weights": self.weights,
            }
            files.create_text_file_atomic(
                store.spark, f"{model_dir}/card.json", json.dumps(metadata)
            )

        store.replace_with(write)

    def score(self, totals_df: DataFrame) -> DataFrame:
        """Scale raw signals by the training bounds, without clamping, and add the prediction, weights and score."""
        bounds = {signal: self.extremes[signal] for signal in self.signals.scored}
        scaled_cols = {
            signal: (col(signal) - low) / (high - low)
            for signal, (low, high) in bounds.items()
        }
        weights = ScoreWeights(
            **{name: lit(value) for name, value in self.weights.items()}
        )
        predictions_df = self.pipeline.transform(
            totals_df.withColumns(scaled_cols)
        ).drop(INPUT_VECTOR_COL)
        return predictions_df.withColumns(
            {
                **weights._asdict(),
                SCORE_COLUMN: popularity_score(self.signals.scored, weights),
            }
        )
