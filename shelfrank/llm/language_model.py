"""Score documents by their likelihood under language models trained on the corpus.

Both models lowercase ASCII letters first. A context-mixing model provides the score and bits per byte. A unigram model
with add-one smoothing provides a baseline; it splits each text on ASCII whitespace and appends one end token.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from shelfrank.llm import context_mixing as mixing
from shelfrank.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    release_memory,
    rebatch_by_text_size,
)
from shelfrank.llm.context_counts import (
    MAX_BROADCAST_ENTRIES,
    ContextCounts,
    TextsWithPredictors,
)
from shelfrank.llm.saved_arrays import load_arrays, save_arrays
from shelfrank.operators.joins import MAX_BROADCAST_BYTES, salted_join
from shelfrank.runtime import materialize

MAX_FREQUENT_WORDS = 2_000_000

_END_TOKEN = ""
_MAX_FREQUENT_WORD_LENGTH = 24
# A word that occurs at most this many times in every batch is too infrequent to skew the token join.
_LOW_BATCH_FREQUENCY = 32
_BYTES_PER_HASHED_TOKEN = 96
_BATCH_BYTES = 9 << 20
_WARM_UP_RATES = (0.008, 0.008, 0.004, 0.004, 0.002)

_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_bytes bigint, bits double, n_tokens bigint, n_known bigint, log_counts double, "
    "rare array<string>, repeating array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model: context counts, the mixer's initial weights and each token's count (``uses``)."""

    contexts: ContextCounts
    weights: np.ndarray
    tokens: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, *, frequent_entries: int = MAX_BROADCAST_ENTRIES
    ) -> "LanguageModel":
        """Fit the model by counting the tokens and contexts of all documents. See :meth:`score` for ``frequent_entries``.

        The mixer learns online during scoring. The 160 initial weights it starts each text with are fitted here,
        also on all documents. With an empty corpus, every bit has probability 0.5.
        """
        texts = documents.select("text")
        tokens = map_batches(texts, _count_tokens, "token string, uses bigint")
        tokens = materialize(tokens.groupBy("token").agg(F.sum("uses").alias("uses")))

        text_bytes = (
            tokens.agg(F.sum(col("uses") * (octet_length("token") + 1))).first()[0] or 0
        )
        contexts = ContextCounts.count(texts, text_bytes)
        return cls(
            contexts, _warm_up_weights(contexts, texts, frequent_entries), tokens
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, f"{path}/weights.npz")
        contexts = ContextCounts(
            spark.read.parquet(f"{path}/contexts"), arrays["stripes"]
        )
        return cls(contexts, arrays["weights"], spark.read.parquet(f"{path}/tokens"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The weights are written last, so a partial save can't be loaded."""
        self.tokens.write.parquet(f"{path}/tokens")
        self.contexts.table.write.parquet(f"{path}/contexts")
        save_arrays(
            spark,
            f"{path}/weights.npz",
            weights=self.weights,
            stripes=self.contexts.stripes,
        )

    def score(
        self,
        documents: DataFrame,
        frequent_words: int = MAX_FREQUENT_WORDS,
        frequent_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Return one row per document with each model's log10 probability of the full text and its end marker.

        Context mixing produces ``score`` and ``bits_per_byte``, counting the end marker as one byte. The unigram model
        produces ``base_score``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

        Short words with a relative frequency of at least ``1 / frequent_words`` are broadcast, so at most
        ``frequent_words`` qualify. Only the remaining words are joined to their counts, which keeps frequent words from
        skewing the join. Similarly, ``frequent_entries`` limits the context broadcast. Neither limit affects scores.
        """
        sc = documents.sparkSession.sparkContext
        token_stats = self.tokens.agg(
            F.sum("uses"), count("*"), F.sum(octet_length("token"))
        ).first()
        total_tokens, vocab_size, token_bytes = (value or 0 for value in token_stats)
        is_frequent = (col("uses") >= total_tokens / frequent_words) & (
            octet_length("token") <= _MAX_FREQUENT_WORD_LENGTH
        )
        frequent = (
            self.tokens.filter(is_frequent | (col("token") == _END_TOKEN))
            .toArrow()
            .combine_chunks()
        )
        frequent = sc.broadcast(frequent)

        texts = documents.select(
            col("doc_id").cast("bigint"), "text", lit(0).alias("lot")
        )
        with_predictors = self.contexts.predicting(
            texts, frequent_entries=frequent_entries
        )
        scored = with_predictors.map(
            partial(_score_batch, weights=self.weights, frequent=frequent),
            _PARTIAL_SCORES_SCHEMA,
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        with_predictors.release()
        rare_counts = self._with_uses(
            scored, token_bytes + vocab_size * _BYTES_PER_HASHED_TOKEN
        )
        rare_counts = rare_counts.groupBy("row").agg(
            count("*").alias("known"), F.sum(log10(col("uses") + 1)).alias("logs")
        )
        log_normalizer = col("n_tokens") * float(
            np.log10(total_tokens + vocab_size + 1)
        )
        return scored.join(rare_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
            lit(total_tokens).cast("bigint").alias("train_tokens"),
            (col("log_counts") + coalesce("logs", lit(0)) - log_normalizer).alias(
                "base_score"
            ),
            (col("bits") * -float(np.log10(2))).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )

    def _with_uses(self, scored: DataFrame, hash_table_bytes: int) -> DataFrame:
        """Join each word in ``rare`` to its count (``uses``), dropping out-of-vocabulary words.

        Uses a shuffle hash join, falling back to sort-merge if the vocabulary is too large to hash.
        """
        rare_words, hot_words = (
            scored.select("row", explode(name).alias("token"))
            for name in ("rare", "repeating")
        )
        fits_in_memory = hash_table_bytes <= MAX_BROADCAST_BYTES * int(
            scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        return salted_join(
            rare_words, self.tokens, ["token"], repeating=hot_words, strategy=strategy
        )


def _count_tokens(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        tokens, counts = (
            pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            .flatten()
            .value_counts()
            .flatten()
        )
        yield pa.record_batch({"token": tokens, "uses": counts}).filter(
            pc.not_equal(tokens, "")
        )
        yield pa.record_batch({"token": [_END_TOKEN], "uses": [len(batch)]})


def _warm_up_weights(
    contexts: ContextCounts, texts: DataFrame, frequent_entries: int
) -> np.ndarray:
    """Fit the mixer's initial weights by parameter averaging over successive folds (the ``lot`` column).

    The mixer adapts to each text in a fold, and the mean of the final weights initializes the next fold. Texts are
    assigned to folds by hash, so the result doesn't depend on how the corpus is partitioned.
    """
    with_folds = texts.withColumn(
        "lot", pmod(xxhash64("text"), lit(len(_WARM_UP_RATES)))
    )
    with_predictors = contexts.predicting(
        with_folds, left_out=1, frequent_entries=frequent_entries
    )
    weights = mixing.initial_weights()
    for fold, learning_rate in enumerate(_WARM_UP_RATES):
        weights = _mean_final_weights(with_predictors, fold, weights, learning_rate)
    with_predictors.release()
    return weights


def _mean_final_weights(
    texts: TextsWithPredictors, fold: int, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    def train_batch(
        batch: pa.RecordBatch, predictors: mixing.Predictors
    ) -> pa.RecordBatch:
        weight_sums = mixing.Mixer(predictors, weights, learning_rate).final_weights(
            pc.ascii_lower(batch["text"])
        )
        return pa.record_batch({"texts": [len(batch)], "sums": [weight_sums.ravel()]})

    partial_sums = texts.map(
        train_batch, "texts bigint, sums array<double>", fold
    ).select("texts", posexplode("sums"))
    means = sorted(
        partial_sums.groupBy("pos").agg(F.sum("col") / F.sum("texts")).collect()
    )
    if not means:
        return weights
    return np.array([mean for _, mean in means], np.float32).reshape(weights.shape)


def _score_batch(
    batch: pa.RecordBatch,
    predictors: mixing.Predictors,
    weights: np.ndarray,
    frequent: Broadcast,
) -> pa.RecordBatch:
    texts = pc.ascii_lower(batch["text"])
    bits = mixing.Mixer(predictors, weights).bits(texts)
    release_memory()
    n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    unigram_stats = _compute_unigram_stats(texts, frequent.value)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "bits": bits, **unigram_stats}
    )


def _compute_unigram_stats(
    texts: pa.Array, frequent: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's token count, its totals over the ``frequent`` tokens, and its remaining ``rare`` words.

    ``repeating`` lists the rare words that occur often enough in this batch to be potential hot keys in the join.
    """
    vocabulary = frequent["token"].combine_chunks()
    counts = np.append(frequent["uses"].to_numpy(), 0)
    end_count = counts[vocabulary.index(_END_TOKEN).as_py()]

    # Every text splits into at least one token. Empty tokens, e.g. from leading or trailing whitespace, are not words.
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    vocab_idx = np.where(
        is_word, pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy(), -1
    )
    rare_idx = np.flatnonzero(is_word & (vocab_idx < 0))
    rare_words = tokens.take(rare_idx)
    rare_offsets = np.searchsorted(rare_idx, offsets)
    codes = rare_words.dictionary_encode().indices.to_numpy()
    hot_idx = rare_idx[np.bincount(codes)[codes] > _LOW_BATCH_FREQUENCY]
    word_counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))
    return {
        "n_tokens": word_counts + 1,
        "n_known": word_counts - np.diff(rare_offsets) + (end_count > 0),
        "log_counts": np.add.reduceat(
            np.log10(counts + 1).take(vocab_idx), offsets[:-1]
        )
        + np.log10(end_count + 1),
        "rare": to_list_array(rare_words, rare_offsets),
        "repeating": to_list_array(
            tokens.take(hot_idx), np.searchsorted(hot_idx, offsets)
        ),
    }
