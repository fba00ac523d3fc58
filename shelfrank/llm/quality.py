"""Document quality filtering with two heuristic rules and gradient-boosted trees trained on text statistics.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.errors import SettingError
from shelfrank.llm.batches import (
    byte_lengths,
    distinct,
    sizes_to_parent_indices,
    find_run_starts,
    add_text_columns,
)
from shelfrank.llm.monotone_trees import FlatTrees, MonotoneBoosting
from shelfrank.llm.sampling import sample_labelled_texts
from shelfrank.llm.saved_arrays import load_arrays, save_arrays
from shelfrank.llm.words import TokenizedTexts, tokenize_whitespace, to_utf8_bytes

MAX_TRAINING_DOCUMENTS = 50_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints on the score: 1 non-decreasing, -1 non-increasing, 0 unconstrained.
FEATURES = {
    "word_count": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "sentence_ends_per_word": 0,
    "lower_case_share": 1,
    "upper_case_share": -1,
    "digit_share": -1,
    "symbol_share": -1,
    "top_word_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
}

_WINDOW_WORDS = 8
_SHORT_WORD_LENGTH = 3
_CHARACTER_CLASSES = (
    "#*$%&|<>",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A document quality classifier: a tree ensemble and the names of its input features."""

    features: tuple[str, ...]
    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        features: Mapping[str, int] = FEATURES,
        boosting: MonotoneBoosting | None = None,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> "QualityModel":
        """Train on up to ``max_documents`` sampled texts to predict ``labels.quality`` (1 = good, keyed by ``doc_id``).

        Features are computed on the executors, so only a few numbers per text are collected to the driver.
        ``features`` maps the features to use to their monotonic constraints. With no labels, the trees reject nothing.
        """
        if (
            not features
            or features.keys() - FEATURES.keys()
            or set(features.values()) - {-1, 0, 1}
        ):
            raise SettingError(
                f"features must map some of {', '.join(FEATURES)} to -1, 0 or 1"
            )
        sample = sample_labelled_texts(documents, labels, "quality", max_documents)
        table = (
            add_text_columns(
                sample, _compute_text_stats, dict.fromkeys(features, "double")
            )
            .drop("text")
            .toArrow()
        )
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        feature_matrix = np.stack([table[name].to_numpy() for name in features], axis=1)
        trees = (boosting or MonotoneBoosting()).fit(
            feature_matrix, table["label"].to_numpy(), list(features.values())
        )
        return cls(tuple(features), trees)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, f"{folder}/quality.npz")
        return cls(tuple(arrays.pop("features").tolist()), FlatTrees(**arrays))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        save_arrays(
            spark, f"{folder}/quality.npz", features=self.features, **vars(self.trees)
        )

    def judge(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add count columns, the predicted probability ``quality_score``, and the ``base_failed`` and ``kept`` flags.

        The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``#*$%&|<>``),
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
        repeated 8-gram). A text fails the base rules if it has fewer than 20 words, which includes null texts, or more
        than 30% repeated words. A document is kept if it passes both rules and scores at least ``min_score``.
        """
        scored_df = add_text_columns(
            documents,
            self._scored,
            {**dict.fromkeys(COUNT_COLUMNS, "bigint"), "quality_score": "double"},
        )
        n_words = col("n_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
        )
        return scored_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (col("quality_score") >= min_score),
            }
        )

    def _scored(self, texts: pa.Array) -> dict[str, np.ndarray]:
        statistics = _compute_text_stats(texts)
        feature_matrix = np.stack([statistics[name] for name in self.features], axis=1)
        return {**statistics, "quality_score": self.trees.probabilities(feature_matrix)}


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = tokenize_whitespace(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_chars = words.sum_per_text(word_lengths)
    symbols, lower_case, upper_case, digits, sentence_ends = _count_character_classes(
        texts
    )
    lines, distinct_lines = _count_lines(texts)
    distinct_words, top_word_count = _compute_word_diversity(words)
    repeated_words = _count_repeated_words(words)
    per_word, per_char, per_line = (
        1 / np.maximum(count, 1) for count in (words.counts, word_chars, lines)
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": lines - distinct_lines,
        "n_repeat_words": repeated_words,
        "word_count": words.counts.astype(float),
        "mean_word_length": word_chars * per_word,
        "words_per_line": words.counts * per_line,
        "short_word_share": words.sum_per_text(word_lengths <= _SHORT_WORD_LENGTH)
        * per_word,
        "distinct_word_share": distinct_words * per_word,
        "sentence_ends_per_word": sentence_ends * per_word,
        "lower_case_share": lower_case * per_char,
        "upper_case_share": upper_case * per_char,
        "digit_share": digits * per_char,
        "symbol_share": symbols * per_char,
        "top_word_share": top_word_count * per_word,
        "duplicate_line_share": (lines - distinct_lines) * per_line,
        "repeated_word_share": repeated_words * per_word,
    }


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    data, offsets = to_utf8_bytes(texts)
    num_classes = len(_CHARACTER_CLASSES) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    flat_indices += _BYTE_TO_CLASS.astype(np.uint8)[data]
    return (
        np.bincount(flat_indices, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T[1:]
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    row_line_keys = (
        sizes_to_parent_indices(np.diff(line_lists.offsets)) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )[is_non_blank]
    return np.bincount(row_line_keys >> 32, minlength=len(texts)), np.bincount(
        distinct(row_line_keys) >> 32, minlength=len(texts)
    )


def _compute_word_diversity(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the count of the most frequent word for each text."""
    row_word_keys = np.sort(words.rows << 32 | words.codes)
    run_starts = find_run_starts(row_word_keys)
    rows = row_word_keys[run_starts] >> 32
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, rows, np.diff(run_starts, append=len(row_word_keys)))
    return np.bincount(rows, minlength=len(max_counts)), max_counts


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text.

    Uses prefix doubling: equal n-grams within a text share a label, and the labels of two adjacent n-grams determine
    the label of their 2n-gram. The result is exact. Unique n-grams are labelled -1 and skipped in later iterations.
    """
    rows = words.rows
    labels = _label_duplicates(rows << 32 | words.codes)
    for ngram_size in 2 ** np.arange(_WINDOW_WORDS.bit_length() - 1):
        starts = np.flatnonzero(
            (labels[:-ngram_size] >= 0)
            & (labels[ngram_size:] >= 0)
            & (rows[:-ngram_size] == rows[ngram_size:])
        )
        merged_labels = _label_duplicates(
            labels[starts] << 32 | labels[starts + ngram_size]
        )
        labels = np.full(len(rows), -1)
        labels[starts] = merged_labels
    is_covered = np.zeros(len(rows), bool)
    is_covered[np.flatnonzero(labels >= 0)[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(rows[is_covered], minlength=len(words.counts))


def _label_duplicates(keys: np.ndarray) -> np.ndarray:
    labels = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return np.where(np.bincount(labels)[labels] > 1, labels, -1)
