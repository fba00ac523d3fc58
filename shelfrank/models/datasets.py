"""Training datasets, 70/30 train/test splits and cross-validation folds.

Rows are ordered by a hash of their key and given a row number. Splits and folds are derived from that number, so their
sizes are exact and they are independent of input order and cluster size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from shelfrank.errors import SettingError, TrainingError
from shelfrank.operators.features import FeatureTable
from shelfrank.operators.ranking import SortOrder, with_row_number
from shelfrank.runtime import checkpoint_frame

SEED = 123
TEST_FRACTION = Fraction(3, 10)
MIN_TRAINING_ROWS = 8

LABEL_COL = "label"
PREDICTION_COL = "prediction"
SHUFFLE_POSITION_COL = "place"
INPUT_VECTOR_COL = "input_vector"

_MAX_ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class Dataset:
    """MLlib-ready rows: ``key``, scaled ``inputs``, feature vector, label and shuffle position (``place``)."""

    rows: DataFrame
    key: str
    inputs: tuple[str, ...]
    count: int

    def train_test(self) -> "Split":
        """Hold out the last 30% of rows by shuffle position, rounded up, as the test set."""
        test_count = math.ceil(self.count * TEST_FRACTION)
        return self.split(
            col(SHUFFLE_POSITION_COL) > self.count - test_count, test_count
        )

    def split(self, is_test: Column, test_count: int) -> "Split":
        """Hold out the ``test_count`` rows that match ``is_test``."""
        return Split(
            train=replace(
                self, rows=self.rows.filter(~is_test), count=self.count - test_count
            ),
            test=replace(self, rows=self.rows.filter(is_test), count=test_count),
            rows=self.rows.withColumn("is_test", is_test),
        )


@dataclass(frozen=True)
class Split:
    """A train/test split. ``rows`` contains both sets, distinguished by the ``is_test`` column."""

    train: Dataset
    test: Dataset
    rows: DataFrame


@dataclass(frozen=True)
class Folds:
    """Repeated k-fold assignments: ``count`` folds, ``repeats`` times. Each row appears once per ``repeat_no``."""

    dealt: Dataset
    count: int
    repeats: int

    @property
    def numbers(self) -> list[tuple[int, int]]:
        """All ``(repeat_no, fold_no)`` pairs, in order."""
        return list(product(range(1, self.repeats + 1), range(1, self.count + 1)))

    def split(self, repeat_no: int, fold_no: int) -> Split:
        """Return the split that tests on the given fold and trains on the other folds of the same repeat."""
        repeat_dataset = replace(
            self.dealt, rows=self.dealt.rows.filter(col("repeat_no") == repeat_no)
        )
        return repeat_dataset.split(
            col("fold_no") == fold_no,
            len(range(fold_no, repeat_dataset.count + 1, self.count)),
        )


def build_training_table(features: FeatureTable) -> DataFrame:
    """Select the key, three scaled inputs and scaled label. A constant signal scales to null, dropping all rows."""
    signals = features.mode.signals
    return features.scaled.select(
        features.key, *signals.inputs, col(signals.label).alias(LABEL_COL)
    ).dropna()


def prepare_dataset(features: FeatureTable, seed: int = SEED) -> Dataset:
    """Build a dataset from the training table, without enforcing a minimum row count."""
    training_df = build_training_table(features)
    key = features.key
    inputs = features.mode.signals.inputs
    numbered_df = with_row_number(
        training_df, _shuffle_order(key, seed, lit(1)), name=SHUFFLE_POSITION_COL
    )
    row_count = training_df.count()
    return Dataset(
        repartition_deterministically(
            build_assembler(inputs).transform(numbered_df), key, row_count
        ),
        key,
        inputs,
        row_count,
    )


def build_assembler(inputs: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles the input columns into the feature vector used by every model."""
    return VectorAssembler(inputCols=list(inputs), outputCol=INPUT_VECTOR_COL)


def prepare_trainable_dataset(features: FeatureTable, seed: int = SEED) -> Dataset:
    """Like :func:`prepare_dataset`, but raise if too few rows or a constant signal make training impossible."""
    dataset = prepare_dataset(features, seed)
    if dataset.count < MIN_TRAINING_ROWS:
        require_scorable(features)
    return dataset


def split_for_scoring(features: FeatureTable) -> Split:
    """Return the train/test split used for scoring, which requires all five signals to be non-constant."""
    require_scorable(features)
    return prepare_dataset(features).train_test()


def require_scorable(features: FeatureTable) -> None:
    """Raise a descriptive ``TrainingError`` if the feature table has too few rows or a constant signal."""
    signals = features.mode.signals
    row_count, *variance_flags = features.raw.agg(
        F.count("*"), *(F.max(name) > F.min(name) for name in signals)
    ).first()
    error_prefix = f"can't learn {features.mode.name} weights by {features.key}"
    if row_count < MIN_TRAINING_ROWS:
        raise TrainingError(
            f"{error_prefix}: only {row_count} occur in all four feeds, and {MIN_TRAINING_ROWS} are needed"
        )
    constant_signals = [
        name
        for name, has_variance in zip(signals, variance_flags, strict=True)
        if not has_variance
    ]
    if constant_signals:
        raise TrainingError(
            f"{error_prefix}: constant signal {', '.join(constant_signals)}"
        )


def assign_folds(
    dataset: Dataset, folds: int, repeats: int = 1, seed: int = SEED
) -> Folds:
    """Assign a full dataset or its training set to balanced folds, using fewer if any would have under two rows."""
    if folds < 2 or repeats < 1:
        raise SettingError(
            f"cross-validation needs two folds and one repeat at least, not {folds} and {repeats}"
        )
    num_folds = max(1, min(folds, dataset.count // 2))
    df = with_repeat_numbers(dataset.rows, repeats)
    # The existing shuffle positions are those of repeat 1, so a single repeat needs no renumbering.
    if repeats > 1:
        df = with_row_number(
            df.drop(SHUFFLE_POSITION_COL),
            _shuffle_order(dataset.key, seed, col("repeat_no")),
            ["repeat_no"],
            SHUFFLE_POSITION_COL,
        )
        df = repartition_deterministically(df, dataset.key, dataset.count * repeats)
    folds_df = df.withColumn(
        "fold_no", ((col(SHUFFLE_POSITION_COL) - 1) % num_folds + 1).cast("int")
    )
    return Folds(replace(dataset, rows=folds_df), num_folds, repeats)


def with_repeat_numbers(df: DataFrame, repeats: int) -> DataFrame:
    """Replicate each row once per ``repeat_no``, from 1 to ``repeats``."""
    return df.withColumn("repeat_no", explode(sequence(lit(1), lit(repeats))))


def repartition_deterministically(
    df: DataFrame, key: str, row_count: int, partition_cost: int = 1000
) -> DataFrame:
    """Checkpoint about ``row_count`` rows with a deterministic layout, since MLlib seeds its sampling per partition.

    Fitting makes hundreds of passes, each with a fixed overhead per partition, so partition count and size grow
    together until the size limit is reached. ``partition_cost`` is that overhead, as an equivalent number of rows.
    """
    num_partitions = max(
        math.isqrt(row_count // partition_cost),
        math.ceil(row_count / _MAX_ROWS_PER_PARTITION),
        1,
    )
    return checkpoint_frame(
        df.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def _shuffle_order(key: str, seed: int, repeat_no: Column) -> SortOrder:
    return [xxhash64(lit(seed), repeat_no, key), key]
