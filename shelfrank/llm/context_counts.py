"""Count next-byte frequencies for each context in a corpus, and join texts with the counts they need.

The counts table grows with the corpus, so only its most frequent contexts are broadcast. If rare contexts remain,
texts are grouped into chunks (identified by the ``parcel`` column) and each chunk looks up its missing contexts in
the table, so the broadcast size limit never affects predictions. Only the lookup responses are shuffled to the
chunks; the chunks themselves are bucketed and need no further shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from shelfrank.llm import context_mixing as mixing
from shelfrank.llm.batches import (
    Batches,
    first_id_of_task,
    map_batches,
    serialize_batch,
    release_memory,
    find_run_starts,
    rebatch_by_text_size,
    deserialize_batch,
)
from shelfrank.llm.tiers import select_tiers_within_limit
from shelfrank.llm.words import to_utf8_bytes
from shelfrank.operators.joins import MAX_BROADCAST_BYTES
from shelfrank.runtime import drop_materialized, materialize, materialize_bucketed

# An entry is a (context, next byte) pair. Its key and its log-odds take eight bytes each.
MAX_BROADCAST_ENTRIES = MAX_BROADCAST_BYTES // 16

_CHUNK_BYTES = 6 << 20
# Texts that need no context lookups don't benefit from batches as large as a chunk.
_UNCHUNKED_BATCH_BYTES = 3 << 20
_TEXT_BYTES_PER_STRIPE = 8 << 20
_MAX_BUFFERED_ENTRIES = 1 << 22
_ENTRIES_PER_BATCH = 1 << 18

_STRIPE_KEY = ("predictor", "stripe")
_PARTIAL_COUNTS_SCHEMA = "predictor bigint, stripe bigint, keys binary, counts binary"
_COUNTS_SCHEMA = (
    "predictor bigint, stripe bigint, tier bigint, keys binary, counts binary"
)
_LOG_ODDS_SCHEMA = "predictor bigint, keys binary, log_odds binary"
_CHUNKS_SCHEMA = "lot bigint, parcel bigint, texts binary, predictor bigint, stripe bigint, keys binary"
_RESPONSES_SCHEMA = (
    "lot bigint, parcel bigint, predictor bigint, keys binary, log_odds binary"
)


@dataclass(frozen=True)
class TextsWithPredictors:
    """Texts and their predictors. The texts are serialized into chunks unless ``frequent`` covers every context."""

    texts: DataFrame
    frequent: Broadcast
    answers: DataFrame | None = None

    def map(
        self,
        compute: Callable[[pa.RecordBatch, mixing.Predictors], pa.RecordBatch],
        schema: str,
        lot: int = 0,
    ) -> DataFrame:
        """Apply ``compute`` to each batch in ``lot``, with predictors covering all of the batch's counted contexts."""
        frequent = self.frequent
        texts = self.texts.filter(col("lot") == lot)

        def process_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_text_size(batches, _UNCHUNKED_BATCH_BYTES):
                yield compute(batch, frequent.value)
                release_memory()

        def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            predictors = tuple(
                map(
                    mixing.Predictor.backed_by,
                    frequent.value,
                    _build_predictors(_decompress_keys(responses)),
                )
            )
            release_memory()
            result = pa.table(compute(deserialize_batch(chunk["texts"][0]), predictors))
            release_memory()
            return result

        if self.answers is None:
            return map_batches(texts, process_batches, schema)
        responses = self.answers.filter(col("lot") == lot)
        return (
            texts.groupBy("parcel")
            .cogroup(responses.groupBy("parcel"))
            .applyInArrow(process_chunk, schema)
        )

    def release(self) -> None:
        """Free the broadcast, chunks and lookup responses. Call only after all :meth:`map` results are computed."""
        self.frequent.destroy()
        if self.answers is not None:
            drop_materialized(self.texts)
            drop_materialized(self.answers)


@dataclass(frozen=True)
class ContextCounts:
    """Exact counts, partitioned by context into ``stripes``. More frequent contexts have a higher ``tier``."""

    table: DataFrame
    stripes: int

    @classmethod
    def count(cls, texts: DataFrame, text_bytes: int) -> "ContextCounts":
        """Count every byte of ASCII-lowercased ``text``. ``text_bytes`` only sizes the stripes and can be approximate."""
        num_stripes = 1 + text_bytes // _TEXT_BYTES_PER_STRIPE
        partial_counts = map_batches(
            texts, lambda batches: _count(batches, num_stripes), _PARTIAL_COUNTS_SCHEMA
        )
        return cls(
            materialize(
                partial_counts.groupBy(*_STRIPE_KEY).applyInArrow(
                    _aggregate_stripe, _COUNTS_SCHEMA
                )
            ),
            num_stripes,
        )

    def predicting(
        self,
        texts: DataFrame,
        left_out: int = 0,
        frequent_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> TextsWithPredictors:
        """Attach predictors to rows with ``text`` and ``lot``, broadcasting at most ``frequent_entries`` entries."""
        tiers, has_rare = select_tiers_within_limit(
            self.table, octet_length("keys") / 8, frequent_entries
        )
        is_frequent = col("tier").isin(tiers)
        num_stripes = self.stripes
        log_odds_df = map_batches(
            self.table.filter(is_frequent),
            lambda rows: _log_odds(rows, left_out),
            _LOG_ODDS_SCHEMA,
        )
        frequent = texts.sparkSession.sparkContext.broadcast(
            _build_predictors(log_odds_df.toArrow())
        )
        release_memory()
        if not has_rare:
            return TextsWithPredictors(texts, frequent)

        sorted_texts = texts.sortWithinPartitions("lot")
        chunks = map_batches(
            sorted_texts,
            lambda batches: _pack(batches, frequent.value, num_stripes),
            _CHUNKS_SCHEMA,
        )
        chunks = materialize_bucketed(chunks, "parcel", int(num_stripes))
        grouped_requests = (
            chunks.filter(col("predictor") >= 0).drop("texts").groupBy(*_STRIPE_KEY)
        )
        cogrouped = grouped_requests.cogroup(
            self.table.filter(~is_frequent).groupBy(*_STRIPE_KEY)
        )
        responses = materialize(
            cogrouped.applyInArrow(
                lambda requests, rare_counts: _lookup_requested_log_odds(
                    requests, rare_counts, left_out
                ),
                _RESPONSES_SCHEMA,
            )
        )
        return TextsWithPredictors(
            chunks.filter(col("predictor") < 0).select("lot", "parcel", "texts"),
            frequent,
            responses,
        )


def _binary_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column into a flat uint64 array."""
    return to_utf8_bytes(column.combine_chunks())[0].view("<u8")


def _cells(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode 64-bit values as a binary array split at ``offsets``. Inverse of :func:`_binary_to_numpy`."""
    buffers = [
        None,
        pa.py_buffer((8 * offsets).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_grouped_batch(
    constants: dict, group_col: str, group_ids: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Build one row per group with the ``constants``, its id in ``group_col``, and its values from each array."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(group_ids[order])
    binary_cols = {
        column: _cells(values[order], np.append(starts, len(order)))
        for column, values in arrays.items()
    }
    constant_cols = {
        column: pa.repeat(value, len(starts)) for column, value in constants.items()
    }
    return pa.record_batch(
        {
            **constant_cols,
            group_col: group_ids[order[starts]].astype(np.int64),
            **binary_cols,
        }
    )


def _count(batches: Batches, num_stripes: int) -> Batches:
    """Pre-aggregate counts map-side, so that an entry occurring in several batches is buffered only once."""
    buffered_counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Batches:
        while buffered_counts:
            release_memory()
            predictor, (keys, counts) = buffered_counts.popitem()
            for start in range(0, len(keys), _ENTRIES_PER_BATCH):
                batch_keys, batch_counts = (
                    values[start : start + _ENTRIES_PER_BATCH]
                    for values in (keys, counts)
                )
                stripe_ids = mixing.assign_stripes(batch_keys, num_stripes)
                yield _build_grouped_batch(
                    {"predictor": predictor},
                    "stripe",
                    stripe_ids,
                    keys=batch_keys,
                    counts=batch_counts,
                )

    for batch in rebatch_by_text_size(batches, _UNCHUNKED_BATCH_BYTES):
        for predictor, entries in enumerate(
            mixing.count_contexts(pc.ascii_lower(batch["text"]))
        ):
            buffered_counts[predictor] = (
                _merge_sorted_counts(*buffered_counts[predictor], *entries)
                if predictor in buffered_counts
                else entries
            )
        if (
            sum(len(keys) for keys, _ in buffered_counts.values())
            >= _MAX_BUFFERED_ENTRIES
        ):
            yield from flush()
    yield from flush()
    release_memory()


def _merge_sorted_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted arrays of unique keys and sum their counts, without re-sorting. Mutates ``counts``."""
    indices = np.searchsorted(keys, other_keys)
    is_new = keys.take(indices, mode="clip") != other_keys
    counts[indices[~is_new]] += other_counts[~is_new]
    return np.insert(keys, indices[is_new], other_keys[is_new]), np.insert(
        counts, indices[is_new], other_counts[is_new]
    )


def _aggregate_stripe(rows: pa.Table) -> pa.Table:
    keys, counts = mixing.sum_by_key(
        _binary_to_numpy(rows["keys"]), _binary_to_numpy(rows["counts"])
    )
    tiers = np.log2(mixing.sum_over_runs(keys >> 8, counts)).astype(np.int64)
    return pa.table(
        _build_grouped_batch(
            {name: rows[name][0] for name in _STRIPE_KEY},
            "tier",
            tiers,
            keys=keys,
            counts=counts,
        )
    )


def _log_odds(batches: Batches, left_out: int) -> Batches:
    for batch in batches:
        for predictor in batch["predictor"].unique():
            rows = pa.table(batch).filter(pc.field("predictor") == predictor)
            keys = _binary_to_numpy(rows["keys"])
            log_odds = mixing.bit_log_odds(
                keys, _binary_to_numpy(rows["counts"]), left_out
            )
            yield pa.record_batch(
                {
                    "predictor": [predictor],
                    "keys": [keys.tobytes()],
                    "log_odds": [log_odds.tobytes()],
                }
            )


def _build_predictors(rows: pa.Table) -> mixing.Predictors:
    # Read the buffers in place: filtering and concatenating in Arrow would make copies that its memory pool retains.
    def read_uint64(column: str, indices: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            b"".join(rows[column][index].as_buffer() for index in indices), "<u8"
        )

    predictors = []
    for predictor in range(mixing.NUM_PREDICTORS):
        row_indices = np.flatnonzero(rows["predictor"].to_numpy() == predictor)
        keys = read_uint64("keys", row_indices)
        order = np.argsort(keys)
        predictors.append(
            mixing.Predictor(
                keys[order],
                read_uint64("log_odds", row_indices)[order]
                .view(np.int8)
                .reshape(-1, 8),
            )
        )
    return tuple(predictors)


def _rebatch_by_lot(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    split_batches = (
        batch.filter(pc.equal(batch["lot"], lot))
        for batch in batches
        for lot in batch["lot"].unique()
    )
    for lot, lot_batches in groupby(
        split_batches, lambda batch: batch["lot"][0].as_py()
    ):
        yield from (
            (lot, batch) for batch in rebatch_by_text_size(lot_batches, _CHUNK_BYTES)
        )


def _pack(batches: Batches, frequent: mixing.Predictors, num_stripes: int) -> Batches:
    """For each chunk, yield one row of serialized texts (predictor -1), then its key lookup requests per stripe."""
    for chunk_id, (lot, batch) in enumerate(
        _rebatch_by_lot(batches), first_id_of_task()
    ):
        row = {
            "lot": lot,
            "parcel": chunk_id,
            "texts": serialize_batch(batch),
            "predictor": -1,
        }
        yield pa.RecordBatch.from_pylist([{**row, "stripe": -1, "keys": b""}])
        for predictor, keys in enumerate(
            mixing.distinct_keys(pc.ascii_lower(batch["text"]))
        ):
            keys = keys[frequent[predictor].lacks(keys)]
            request = {**row, "texts": b"", "predictor": predictor}
            yield _compress_keys(
                _build_grouped_batch(
                    request,
                    "stripe",
                    mixing.assign_stripes(keys, num_stripes),
                    keys=keys,
                )
            )
        release_memory()


def _compress_keys(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compress each row's sorted ``keys``, splitting them into byte planes first because high-order bytes repeat."""
    byte_planes = (
        np.frombuffer(blob, np.uint8).reshape(-1, 8).T.tobytes()
        for blob in rows["keys"].to_pylist()
    )
    codec = pa.Codec("zstd")
    compressed = pa.array(
        [
            len(data).to_bytes(4, "little") + codec.compress(data)
            for data in byte_planes
        ],
        pa.binary(),
    )
    return rows.set_column(rows.schema.get_field_index("keys"), "keys", compressed)


def _decompress_keys(rows: pa.Table) -> pa.Table:
    """Decompress a ``keys`` column written by :func:`_compress_keys`."""
    codec = pa.Codec("zstd")
    byte_planes = (
        codec.decompress(blob[4:], int.from_bytes(blob[:4], "little"))
        for blob in rows["keys"].to_pylist()
    )
    keys = pa.array(
        [
            np.frombuffer(data, np.uint8).reshape(8, -1).T.tobytes()
            for data in byte_planes
        ],
        pa.binary(),
    )
    return rows.set_column(rows.schema.get_field_index("keys"), "keys", keys)


def _lookup_requested_log_odds(
    requests: pa.Table, rare_counts: pa.Table, left_out: int
) -> pa.Table:
    keys, counts = mixing.sum_by_key(
        _binary_to_numpy(rare_counts["keys"]), _binary_to_numpy(rare_counts["counts"])
    )
    requested_keys, offsets = to_utf8_bytes(
        _decompress_keys(requests)["keys"].combine_chunks()
    )
    log_odds = mixing.Predictor(
        keys, mixing.bit_log_odds(keys, counts, left_out)
    ).predict(requested_keys.view("<u8"))
    return requests.drop_columns("stripe").append_column(
        "log_odds", _cells(log_odds, offsets // 8)
    )
