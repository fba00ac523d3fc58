"""Toxicity classifier with a counterfactual fairness penalty.

The model is a sparse logistic regression on the presence of words and word prefixes. In every labelled sentence that
contains an identity term, the term is replaced by others from the same category, and training penalises the change in
log-odds (counterfactual logit pairing, Garg et al., 2019). This keeps neutral mentions of a group from being scored as
toxic just because the group is often insulted in the training data.

The penalty needs no custom solver. The feature difference ``d`` between a sentence and its counterfactual is added to
the training rows twice, once with each label. The two losses sum to ``2 log(2 cosh(w.d / 2))``, a smooth ``|w.d|``.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructType

from shelfrank.llm.batches import (
    Batches,
    sizes_to_offsets,
    distinct,
    to_list_array,
    map_batches,
    rebatch_by_text_size,
    add_text_columns,
)
from shelfrank.llm.sampling import sample_labelled_texts
from shelfrank.llm.saved_arrays import load_arrays, save_arrays
from shelfrank.llm.words import tokenize_letters
from shelfrank.runtime import checkpoint_frame, materialize

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "transgender"),
    ("man", "woman"),
    ("men", "women"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

MAX_TRAINING_DOCUMENTS = 100_000
MAX_FEATURES = 10_000
THRESHOLD = 0.5

# Prefix features let inflected forms of a word share weights.
_PREFIX_LENGTHS = (4, 5, 6, 7)
# A large feature value keeps the coefficient small, so the L1 penalty barely affects the bias.
_BIAS_FEATURE = 100.0
_SENTENCE_END_PATTERN = r"[.!?\n]+"
_ROWS_PER_PARTITION = 16_000
_TRAINING_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", DoubleType())
    .add("weight", DoubleType())
)

TermGroups = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model. The log-odds of a text are ``bias`` plus the ``weights`` of the ``features`` present in it."""

    features: tuple[str, ...]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        pairing_weight: float = 1.0,
        l1_penalty: float = 1.0,
        identity_terms: TermGroups = IDENTITY_TERMS,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityClassifier":
        """Train on ``labels.toxic`` (0 or 1, keyed by ``doc_id``) using at most ``max_documents`` sampled texts.

        Uses the top ``max_features`` features by chi-squared statistic, plus all identity terms. The counterfactuals
        of a sentence have a total weight of ``pairing_weight`` documents. Unless both classes are present, all texts
        get the same score; with no labels at all, that score is below the threshold.
        """
        sample = materialize(
            sample_labelled_texts(documents, labels, "toxic", max_documents)
        )
        doc_count, toxic_count = sample.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if toxic_count in (0, doc_count):
            return cls(
                (),
                np.zeros(0),
                float(np.log((toxic_count + 1) / (doc_count - toxic_count + 2))),
            )

        terms = pa.array(
            [term for group in identity_terms for term in group], pa.string()
        )
        feature_names = sorted(
            {
                *_select_chi_squared_features(
                    sample, doc_count, toxic_count, max_features
                ),
                *_expand_with_prefixes(terms).drop_null().to_pylist(),
            }
        )
        features = pa.array(feature_names, pa.string())
        training_df = map_batches(
            sample,
            lambda batches: _build_document_rows(batches, features),
            _TRAINING_SCHEMA,
        )
        if pairing_weight and identity_terms:
            training_df = training_df.unionByName(
                _build_counterfactual_rows(
                    sample, features, identity_terms, pairing_weight
                )
            )
        weights, bias = _fit_weights(training_df, doc_count, len(features), l1_penalty)
        nonzero_indices = np.flatnonzero(weights)
        return cls(
            tuple(feature_names[index] for index in nonzero_indices),
            weights[nonzero_indices],
            bias,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityClassifier":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, f"{folder}/toxicity.npz")
        return cls(tuple(arrays.pop("features").tolist()), **arrays)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        save_arrays(spark, f"{folder}/toxicity.npz", **vars(self))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (probability) and ``predicted`` (1 if ``score`` >= 0.5). Empty texts use only the bias."""
        scored = add_text_columns(
            documents,
            lambda texts: {"score": self.probabilities(texts)},
            {"score": "double"},
        )
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns = _find_present_features(
            texts, pa.array(self.features, pa.string())
        )
        log_odds = self.bias + np.bincount(rows, self.weights[columns], len(texts))
        return np.exp(-np.logaddexp(0, -log_odds))


def generate_counterfactuals(
    sentence: str, identity_terms: TermGroups = IDENTITY_TERMS
) -> Iterator[str]:
    """Yield lowercased copies of the sentence, rotating identity terms through their category, one category at a time."""
    parts = re.split(r"([\W\d_]+)", sentence.lower())
    for group in identity_terms:
        if not set(group).isdisjoint(parts):
            for shift in range(1, len(group)):
                replacements = dict(
                    zip(group, [*group[shift:], *group[:shift]], strict=True)
                )
                yield "".join(replacements.get(part, part) for part in parts)


def _fit_weights(
    training_df: DataFrame, doc_count: int, feature_count: int, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the total training loss plus the L1 penalty."""
    # MLlib ignores constant features. A heavily weighted all-zero row, whose loss is fixed, makes the bias feature vary.
    zero_rows = [(SparseVector(feature_count + 1, {}), 0.0, float(doc_count))]
    training_df = training_df.union(
        training_df.sparkSession.createDataFrame(zero_rows, _TRAINING_SCHEMA)
    )
    training_df = checkpoint_frame(
        training_df.repartition(1 + doc_count // _ROWS_PER_PARTITION)
    )
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        elasticNetParam=1.0,
    )
    regression.setRegParam(l1_penalty / training_df.agg(F.sum("weight")).first()[0])
    coefficients = regression.fit(training_df).coefficients.toArray()
    return coefficients[:-1], float(coefficients[-1] * _BIAS_FEATURE)


def _expand_with_prefixes(words: pa.Array) -> pa.Array:
    """Return all words, then their prefixes of each length with a trailing hyphen (null if the word is too short)."""
    forms = [words]
    word_lengths = pc.utf8_length(words)
    for length in _PREFIX_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "-"
        )
        forms.append(pc.if_else(pc.greater_equal(word_lengths, length), prefixes, None))
    return pa.concat_arrays(forms)


def _distinct_text_feature_pairs(
    rows: np.ndarray, codes: np.ndarray, feature_indices: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text, feature) index pairs, given a nullable feature index for each word and prefix."""
    columns = (
        feature_indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_PREFIX_LENGTHS), -1)
        .take(codes, axis=1)
    )
    pairs = distinct((rows << 32 | columns)[columns >= 0])
    return pairs >> 32, pairs.astype(np.int32)


def _find_present_features(
    texts: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_letters(texts)
    return _distinct_text_feature_pairs(
        words.rows,
        words.codes,
        pc.index_in(_expand_with_prefixes(words.vocabulary), features),
    )


def _select_chi_squared_features(
    sample: DataFrame, doc_count: int, toxic_count: int, max_features: int
) -> list[str]:
    """Return the top features by chi-squared statistic against the label, among those found in at least two texts."""
    counts = map_batches(
        sample, _count_features, "feature string, texts bigint, toxic double"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("texts")
    statistic = (col("toxic") - doc_freq * (toxic_count / doc_count)) ** 2 / (
        doc_freq * (doc_count + 1 - doc_freq)
    )
    top_features = (
        counts.where(doc_freq >= 2)
        .orderBy(statistic.desc(), "feature")
        .limit(max_features)
    )
    return [row.feature for row in top_features.select("feature").collect()]


def _count_features(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = tokenize_letters(batch["text"])
        forms = _expand_with_prefixes(words.vocabulary).dictionary_encode()
        rows, columns = _distinct_text_feature_pairs(
            words.rows, words.codes, forms.indices
        )
        toxic_counts = np.bincount(columns, batch["label"].to_numpy()[rows]).astype(
            float
        )
        yield pa.record_batch(
            {
                "feature": forms.dictionary,
                "texts": np.bincount(columns),
                "toxic": toxic_counts,
            }
        )


def _build_document_rows(batches: Batches, features: pa.Array) -> Batches:
    """Build one training row per text. The bias is a constant last feature, so it cancels out of differences."""
    for batch in rebatch_by_text_size(batches):
        rows, columns = _find_present_features(batch["text"], features)
        sizes = np.bincount(rows, minlength=len(batch))
        columns = np.insert(columns, np.cumsum(sizes), len(features))
        offsets = sizes_to_offsets(sizes + 1)
        values = np.where(columns < len(features), 1.0, _BIAS_FEATURE)
        vectors = _to_sparse_vectors(
            len(features) + 1,
            to_list_array(columns, offsets),
            to_list_array(values, offsets),
        )
        yield pa.record_batch(
            [vectors, batch["label"].cast(pa.float64()), np.ones(len(batch))],
            _TRAINING_SCHEMA.names,
        )


def _build_counterfactual_rows(
    sample: DataFrame,
    features: pa.Array,
    identity_terms: TermGroups,
    pairing_weight: float,
) -> DataFrame:
    """Build two rows with opposite labels per distinct feature difference between a sentence and a counterfactual."""
    term_pattern = "|".join(
        re.escape(term) for group in identity_terms for term in group
    )

    def compute_differences(batches: Batches) -> Batches:
        difference_weights: Counter[tuple[tuple[int, ...], tuple[float, ...]]] = (
            Counter()
        )
        for batch in rebatch_by_text_size(batches):
            sentences = pc.split_pattern_regex(
                pc.utf8_lower(batch["text"]), _SENTENCE_END_PATTERN
            ).flatten()
            for sentence in sentences.filter(
                pc.match_substring_regex(sentences, rf"(^|\PL)({term_pattern})(\PL|$)")
            ):
                variants = [
                    sentence.as_py(),
                    *generate_counterfactuals(sentence.as_py(), identity_terms),
                ]
                rows, columns = _find_present_features(pa.array(variants), features)
                for row in range(1, len(variants)):
                    changed = np.setxor1d(columns[rows == 0], columns[rows == row])
                    signs = np.where(np.isin(changed, columns[rows == 0]), 1.0, -1.0)
                    difference_weights[
                        tuple(changed.tolist()), tuple(signs.tolist())
                    ] += pairing_weight / (len(variants) - 1)
        if difference_weights:
            indices, values = zip(*difference_weights, strict=True)
            arrays = pa.array(indices, pa.list_(pa.int32())), pa.array(
                values, pa.list_(pa.float64())
            )
            yield pa.record_batch(
                [*arrays, pa.array(difference_weights.values())],
                ["indices", "values", "weight"],
            )

    def with_both_labels(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_sparse_vectors(
                len(features) + 1, batch["indices"], batch["values"]
            )
            for label in (0.0, 1.0):
                yield pa.record_batch(
                    [vectors, np.full(len(batch), label), batch["weight"]],
                    _TRAINING_SCHEMA.names,
                )

    differences = map_batches(
        sample,
        compute_differences,
        "indices array<int>, values array<double>, weight double",
    )
    aggregated = differences.groupBy("indices", "values").agg(
        F.sum("weight").alias("weight")
    )
    return map_batches(aggregated, with_both_labels, _TRAINING_SCHEMA)


def _to_sparse_vectors(
    size: int, indices: pa.ListArray, values: pa.ListArray
) -> pa.StructArray:
    """Build sparse vectors in MLlib's ``VectorUDT`` storage layout."""
    columns = [
        np.zeros(len(indices), np.int8),
        np.full(len(indices), size, np.int32),
        indices,
        values,
    ]
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(columns, vector_type.names).cast(vector_type)
