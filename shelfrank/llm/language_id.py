"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean log frequency of its longest n-grams seen in any language. A language that lacks a known word or n-gram is assigned
a fixed floor frequency for it. The prediction is the language with the highest total over a text's words (Jauhiainen
et al., 2016).

Features are never pruned. The most frequent are broadcast. Any others stay in a DataFrame, where each batch of texts
looks up its missing features in a single pass.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    log,
    log2,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from shelfrank.errors import SettingError, TrainingError
from shelfrank.llm.batches import (
    Batches,
    sizes_to_offsets,
    distinct,
    first_id_of_task,
    to_list_array,
    map_batches,
    sizes_to_parent_indices,
    serialize_batch,
    concat_ranges,
    find_run_starts,
    rebatch_by_text_size,
    deserialize_batch,
    unique_column_name,
    add_text_columns,
)
from shelfrank.llm.saved_arrays import load_arrays, save_arrays
from shelfrank.llm.tiers import select_tiers_within_limit
from shelfrank.llm.words import (
    TokenizedTexts,
    tokenize_letters,
    tokenize_whitespace,
    to_utf8_bytes,
)
from shelfrank.operators.joins import join_lookup
from shelfrank.runtime import materialize, create_local_df

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MODEL_SIZE = 2_000_000
MIN_CONFIDENCE = 0.5
MAX_LANGUAGES = 1000

_WORD_NGRAM_ORDER = 0
_FLOOR_PER_TABLE = 5e-8
_COUNT_BATCH_BYTES = 16 << 20
_SCORES_PER_BATCH = 1 << 22
_HASH_BASE = 0x9E3779B97F4A7C15
_TABLE_ARRAYS = ("keys", "bounds", "languages", "gains")
_BYTES_PER_STRIPE = 4 << 20
_BYTES_PER_FEATURE = 14

_STRIPE_KEY = ("order", "stripe")
_ENTRIES_SCHEMA = "keys array<bigint>, languages array<smallint>, gains array<float>"
_REQUESTS_SCHEMA = "parcel bigint, order bigint, stripe bigint, keys array<bigint>"


class _NgramHasher:
    """Polynomial rolling hash over space-padded words. Hashes any substring in constant time."""

    def __init__(self, words: pa.Array) -> None:
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        code_points = np.frombuffer(
            to_utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.sizes = pc.utf8_length(padded).to_numpy()
        self._starts = sizes_to_offsets(self.sizes)[:-1]
        powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(code_points), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.cumulative_sum(code_points * powers, include_initial=True)

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash keys of whole words (order 0) or their n-grams, and each key's index into ``word_ids``."""
        starts = self._starts[word_ids]
        sizes = self.sizes[word_ids]
        if order == _WORD_NGRAM_ORDER:
            return self._keys(starts, sizes), np.arange(len(word_ids))
        if order == 1:
            starts, sizes = starts + 1, sizes - 2
        counts = np.maximum(sizes - order + 1, 0)
        return self._keys(
            concat_ranges(starts, counts), order
        ), sizes_to_parent_indices(counts)

    def _keys(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (
            (self._sums[starts + sizes] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)


@dataclass(frozen=True)
class _Frequencies:
    """Feature table for one n-gram order, in compressed sparse row (CSR) layout.

    ``bounds`` holds each key's offsets into ``languages`` and ``gains``. A gain is a log frequency relative to the floor.
    """

    keys: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_features(cls, rows: pa.Table | pa.RecordBatch) -> "_Frequencies":
        """Build a table from one row per ``key``, each with a list of ``entries``."""
        entries = pc.list_flatten(rows["entries"])
        return cls(
            keys=rows["key"].to_numpy(),
            bounds=sizes_to_offsets(pc.list_value_length(rows["entries"]).to_numpy()),
            languages=pc.struct_field(entries, "language").to_numpy().astype(np.int16),
            gains=pc.struct_field(entries, "gain").to_numpy(),
        )

    @classmethod
    def of_entries(cls, rows: pa.Table) -> "_Frequencies":
        """Build a table from parallel list columns in which each key appears once per language."""
        keys, languages, gains = (
            pc.list_flatten(rows[name]).to_numpy()
            for name in ("keys", "languages", "gains")
        )
        sort_idx = np.argsort(keys)
        run_starts = find_run_starts(keys[sort_idx])
        return cls(
            keys[sort_idx[run_starts]],
            np.append(run_starts, len(keys)),
            languages[sort_idx],
            gains[sort_idx],
        )

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.keys)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matched ``keys``, the entry count of each, and the indices of those entries."""
        positions = self.index.get_indexer(keys)
        matched = np.flatnonzero(positions >= 0)
        starts = self.bounds[positions[matched]]
        sizes = self.bounds[positions[matched] + 1] - starts
        return matched, sizes, concat_ranges(starts, sizes)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier. ``tables`` is in backoff order: words, then n-grams from longest to shortest.

    If ``tables`` holds only the most frequent features, the ``features`` DataFrame holds the rest.
    """

    languages: tuple[str, ...]
    tables: dict[int, _Frequencies]
    features: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        longest_ngram: int = MAX_NGRAM_LENGTH,
        model_size: int = MODEL_SIZE,
    ) -> "LanguageIdentifier":
        """Fit the model by counting the words and n-grams of all documents with a non-null ``lang``.

        At most ``model_size`` (feature, language) pairs are broadcast, at 22 bytes each. The rest stay in a
        DataFrame, so the limit does not affect predictions.
        """
        if longest_ngram < 1 or model_size < 1:
            raise SettingError("longest_ngram and model_size must be positive")
        labelled = documents.where(col("lang").isNotNull()).select(
            col("lang").cast("string"), "text"
        )
        word_counts = map_batches(
            labelled, _count_words, "lang string, text string, uses bigint"
        )
        word_counts = word_counts.groupBy("lang", "text").agg(
            F.sum("uses").alias("uses")
        )
        schema = "lang string, order bigint, key bigint, uses bigint"
        counts = map_batches(
            word_counts, lambda batches: _count_features(batches, longest_ngram), schema
        )
        counts = materialize(
            counts.groupBy("lang", "order", "key").agg(F.sum("uses").alias("uses"))
        )

        max_tables = MAX_LANGUAGES * (longest_ngram + 1)
        totals = counts.groupBy("lang", "order").agg(F.sum("uses")).take(max_tables + 1)
        if len(totals) > max_tables:
            raise TrainingError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(sorted({row.lang for row in totals}))
        # Cap the floor so that an unseen feature scores below a feature seen once, regardless of corpus size.
        floor = min(
            [len(totals) * _FLOOR_PER_TABLE, *(0.5 / total for _, _, total in totals)]
        )
        total_rows = [(*row, languages.index(row.lang)) for row in totals]
        totals = create_local_df(
            documents.sparkSession,
            total_rows,
            "lang string, order bigint, total bigint, language int",
        )
        frequencies = counts.join(broadcast(totals), ["lang", "order"]).withColumn(
            "share", expr("uses / total")
        )
        entry = struct(
            "language", log(col("share") / floor).cast("float").alias("gain")
        )
        entries = sort_array(collect_list(entry))
        tier = F.floor(4 * log2(avg("share")))
        features = materialize(
            frequencies.groupBy("order", "key").agg(
                entries.alias("entries"), tier.alias("tier")
            )
        )
        broadcast_tiers, has_rare = select_tiers_within_limit(
            features, size("entries"), model_size
        )
        frequent = (
            features.where(col("tier").isin(broadcast_tiers)).drop("tier").toArrow()
        )

        orders = (_WORD_NGRAM_ORDER, *range(longest_ngram, 0, -1))
        tables = {
            order: _Frequencies.of_features(frequent.filter(pc.field("order") == order))
            for order in orders
        }
        return cls(
            languages,
            tables,
            features.where(~col("tier").isin(broadcast_tiers)) if has_rare else None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, f"{path}/languages.npz")
        tables = {
            order: _Frequencies(
                **{name: arrays[f"{name}_{order}"] for name in _TABLE_ARRAYS}
            )
            for order in arrays["orders"].tolist()
        }
        features = (
            spark.read.parquet(f"{path}/features") if arrays.get("has_rare") else None
        )
        return cls(tuple(arrays["languages"].tolist()), tables, features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The arrays are written last, so a partial save can't be loaded."""
        if self.features is not None:
            self.features.write.parquet(f"{path}/features")
        tables = self.tables.items()
        arrays = {
            f"{name}_{order}": getattr(table, name)
            for order, table in tables
            for name in _TABLE_ARRAYS
        }
        arrays["has_rare"] = self.features is not None
        save_arrays(
            spark,
            f"{path}/languages.npz",
            languages=self.languages,
            orders=list(self.tables),
            **arrays,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the top probability times the fraction of words matching a known feature.

        Texts with no letters get 'und' with score 0, as do all texts if the model has no languages. Ties resolve to
        the language that sorts first. Texts in an unseen script also get that language, with score 0.
        """
        if self.features is not None:
            return self._predict_by_joins(documents)
        model = documents.sparkSession.sparkContext.broadcast(self)
        fields = {"lang_pred": "string", "score": "double"}
        return add_text_columns(
            documents, lambda texts: model.value._identify(texts), fields
        )

    def keep_identified(
        self, documents: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Return the documents, unchanged, whose language is identified with a score of at least ``min_confidence``."""
        predictions = self.predict(
            documents.select(struct("*").alias("document"), "text")
        )
        is_accepted = (col("lang_pred") != UNDETERMINED) & (
            col("score") >= min_confidence
        )
        return predictions.where(is_accepted).select("document.*")

    def _predict_by_joins(self, documents: DataFrame) -> DataFrame:
        """Score each text's frequent words from the broadcast tables, then look up the rest in ``features``.

        Keys and entries are shuffled as lists, one per stripe (hash bucket of keys). The lookup never shuffles the
        full texts.
        """
        model = documents.sparkSession.sparkContext.broadcast(
            replace(self, features=None)
        )
        digest = sha2(coalesce("text", lit("")), 256)
        texts = documents.select(unhex(digest).alias("digest"), "text")
        packed = materialize(
            map_batches(
                texts,
                lambda batches: model.value._pack(batches),
                "parcel bigint, texts binary",
            )
        )

        packed_bytes = packed.agg(F.sum(octet_length("texts"))).first()[0] or 0
        # Use an odd stripe count so that every bit of a key affects its stripe.
        n_stripes = (
            packed_bytes + _BYTES_PER_FEATURE * self.features.count()
        ) // _BYTES_PER_STRIPE | 1
        requests = map_batches(
            packed,
            lambda batches: model.value._requests(batches, n_stripes),
            _REQUESTS_SCHEMA,
        )
        schema = f"order bigint, stripe bigint, {_ENTRIES_SCHEMA}"
        rare_entries = map_batches(
            self.features,
            lambda batches: _build_stripe_entries(batches, n_stripes),
            schema,
        )
        by_stripe = requests.groupBy(*_STRIPE_KEY).cogroup(
            rare_entries.groupBy(*_STRIPE_KEY)
        )
        responses = by_stripe.applyInArrow(
            _lookup_requested_entries, f"parcel bigint, order bigint, {_ENTRIES_SCHEMA}"
        )

        by_batch = packed.groupBy("parcel").cogroup(responses.groupBy("parcel"))
        schema = "digest binary, lang_pred string, score double"
        join_key = unique_column_name(documents, "digest")
        predictions = by_batch.applyInArrow(
            lambda batch, entries: model.value._identify_parcel(batch, entries), schema
        )
        predictions = predictions.dropDuplicates(["digest"])
        predictions = predictions.select(
            lower(F.hex("digest")).alias(join_key), "lang_pred", "score"
        )
        return join_lookup(
            documents.drop("lang_pred", "score").withColumn(join_key, digest),
            predictions,
            [join_key],
        ).drop(join_key)

    def _pack(self, batches: Batches) -> Batches:
        """Serialize each batch into one row, holding each text's broadcast-word totals and its remaining words.

        The ``parcel`` column is the batch id.
        """
        table = self.tables[_WORD_NGRAM_ORDER]
        for batch_id, batch in enumerate(
            rebatch_by_text_size(batches), first_id_of_task()
        ):
            words = tokenize_letters(batch["text"])
            matched, sizes, entry_idx = table.look_up(_hash_words(words.vocabulary))
            gains = np.zeros((len(self.languages), len(words.vocabulary)), np.float32)
            gains[table.languages[entry_idx], matched.repeat(sizes)] = table.gains[
                entry_idx
            ]
            totals = np.stack([words.sum_per_text(gain) for gain in gains], axis=1)
            rare_idx = np.flatnonzero((~gains.any(axis=0)).take(words.codes))
            columns = {
                "digest": batch["digest"],
                "has_letter": pc.match_substring_regex(batch["text"], r"\pL"),
                "n_words": words.counts,
                "totals": to_list_array(
                    totals.ravel(), len(self.languages) * np.arange(len(batch) + 1)
                ),
                "rare": pc.binary_join(
                    to_list_array(
                        words.vocabulary.take(words.codes[rare_idx]),
                        np.searchsorted(rare_idx, words.bounds),
                    ),
                    " ",
                ),
            }
            yield pa.record_batch(
                {
                    "parcel": [batch_id],
                    "texts": [serialize_batch(pa.record_batch(columns))],
                }
            )

    def _requests(self, batches: Batches, n_stripes: int) -> Batches:
        """Yield lookup requests for the keys missing from ``tables``.

        Each word backs off only as far as the first order with a broadcast match, since later orders are never used.
        """
        for batch in batches:
            for batch_id, payload in zip(batch["parcel"], batch["texts"], strict=True):
                words = tokenize_whitespace(
                    deserialize_batch(payload)["rare"]
                ).vocabulary
                hasher = _NgramHasher(words)
                unmatched = np.arange(len(words))
                for order, table in self.tables.items():
                    keys, word_idx = hasher.features(unmatched, order)
                    is_frequent = table.index.get_indexer(keys) >= 0
                    yield _group_by_stripe(
                        {"parcel": batch_id, "order": order},
                        n_stripes,
                        keys=distinct(keys[~is_frequent]),
                    )
                    unmatched = np.delete(unmatched, word_idx[is_frequent])

    def _identify_parcel(self, packed: pa.Table, responses: pa.Table) -> pa.Table:
        texts = deserialize_batch(packed["texts"][0])
        rare_tables = {
            order: _Frequencies.of_entries(responses.filter(pc.field("order") == order))
            for order in self.tables
        }
        rare_words = tokenize_whitespace(texts["rare"])
        n_words = texts["n_words"].to_numpy()
        totals, n_known = self._sums(rare_words, rare_tables)
        totals += texts["totals"].flatten().to_numpy().reshape(len(texts), -1).T
        predictions = self._verdicts(
            totals, n_words - rare_words.counts + n_known, n_words, texts["has_letter"]
        )
        return pa.table({"digest": texts["digest"], **predictions})

    def _identify(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": np.zeros(len(texts)),
            }
        words = tokenize_letters(texts)
        return self._verdicts(
            *self._sums(words), words.counts, pc.match_substring_regex(texts, r"\pL")
        )

    def _sums(
        self, words: TokenizedTexts, *extra_tables: dict[int, _Frequencies]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total gain per language and text, and the number of words per text matching a known feature."""
        hasher = _NgramHasher(words.vocabulary)
        word_ids = np.arange(len(words.vocabulary))
        chunks = np.array_split(
            word_ids, 1 + len(word_ids) * len(self.languages) // _SCORES_PER_BATCH
        )
        gains = np.hstack(
            [self._word_gains(hasher, chunk, *extra_tables) for chunk in chunks]
        )
        return np.stack(
            [words.sum_per_text(gain) for gain in gains]
        ), words.sum_per_text(gains.any(axis=0))

    def _verdicts(
        self,
        totals: np.ndarray,
        n_known: np.ndarray,
        n_words: np.ndarray,
        has_letter: pa.Array,
    ) -> dict:
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        coverage = n_known / np.maximum(n_words, 1)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(totals.argmax(axis=0)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, probability * coverage, 0.0),
        }

    def _word_gains(
        self,
        hasher: _NgramHasher,
        word_ids: np.ndarray,
        *extra_tables: dict[int, _Frequencies],
    ) -> np.ndarray:
        """Return the mean gain per language and word, using the first backoff order that matches the word."""
        gains = np.zeros((len(self.languages), len(word_ids)), np.float32)
        unmatched = np.arange(len(word_ids))
        for order in self.tables:
            keys, word_idx = hasher.features(word_ids[unmatched], order)
            sums = np.zeros(len(unmatched) * len(self.languages))
            hits = np.zeros(len(unmatched), np.int64)
            for table in (tables[order] for tables in (self.tables, *extra_tables)):
                matched, sizes, entry_idx = table.look_up(keys)
                flat_idx = (
                    np.repeat(word_idx[matched], sizes) * len(self.languages)
                    + table.languages[entry_idx]
                )
                sums += np.bincount(flat_idx, table.gains[entry_idx], len(sums))
                hits += np.bincount(word_idx[matched], minlength=len(hits))
            gains[:, unmatched] = sums.reshape(-1, len(self.languages)).T / np.maximum(
                hits, 1
            )
            unmatched = unmatched[hits == 0]
        return gains


def _hash_words(words: pa.Array) -> np.ndarray:
    return _NgramHasher(words).features(np.arange(len(words)), _WORD_NGRAM_ORDER)[0]


def _group_by_stripe(
    constants: dict, n_stripes: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket ``columns`` by ``keys`` into one row per stripe, with ``constants``, the stripe id and a list per column."""
    stripe_ids = columns["keys"] % n_stripes
    sort_idx = np.argsort(stripe_ids, kind="stable")
    run_starts = find_run_starts(stripe_ids[sort_idx])
    list_columns = {
        name: to_list_array(values[sort_idx], np.append(run_starts, len(sort_idx)))
        for name, values in columns.items()
    }
    constant_columns = {
        name: pa.repeat(value, len(run_starts)) for name, value in constants.items()
    }
    return pa.record_batch(
        {**constant_columns, "stripe": stripe_ids[sort_idx[run_starts]], **list_columns}
    )


def _build_stripe_entries(features: Batches, n_stripes: int) -> Batches:
    for batch in features:
        for order in batch["order"].unique():
            table = _Frequencies.of_features(
                batch.filter(pc.equal(batch["order"], order))
            )
            keys = table.keys.repeat(np.diff(table.bounds))
            yield _group_by_stripe(
                {"order": order},
                n_stripes,
                keys=keys,
                languages=table.languages,
                gains=table.gains,
            )


def _lookup_requested_entries(requests: pa.Table, rare: pa.Table) -> pa.Table:
    """Return one row per request, with the entries in ``rare`` that match its keys."""
    table = _Frequencies.of_entries(rare)
    requested_keys = pc.list_flatten(requests["keys"]).to_numpy()
    matched, sizes, entry_idx = table.look_up(requested_keys)
    key_idx = matched.repeat(sizes)
    offsets = np.searchsorted(
        key_idx, sizes_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())
    )
    columns = {
        "keys": requested_keys[key_idx],
        "languages": table.languages[entry_idx],
        "gains": table.gains[entry_idx],
    }
    list_columns = {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table(
        {"parcel": requests["parcel"], "order": requests["order"], **list_columns}
    )


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        for language in batch["lang"].unique():
            words = tokenize_letters(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "text": words.vocabulary,
                    "uses": counts,
                }
            )


def _count_features(word_counts: Batches, longest_ngram: int) -> Batches:
    for batch in rebatch_by_text_size(word_counts):
        hasher = _NgramHasher(batch["text"])
        languages = batch["lang"].dictionary_encode()
        for order in range(longest_ngram + 1):
            keys, word_idx = hasher.features(np.arange(len(batch)), order)
            counts = pa.table(
                {
                    "lang": languages.indices.take(word_idx),
                    "key": keys,
                    "uses": batch["uses"].take(word_idx),
                }
            )
            totals = counts.group_by(["lang", "key"], use_threads=False).aggregate(
                [("uses", "sum")]
            )
            lang_names = languages.dictionary.take(totals["lang"])
            orders = np.full(len(totals), order)
            columns = {
                "lang": lang_names,
                "order": orders,
                "key": totals["key"],
                "uses": totals["uses_sum"],
            }
            yield from pa.table(columns).to_batches()
