"""Pack documents into fixed-length training sequences with minimal padding.

Long documents are split into full sequences and a remainder. Remainders and short documents are bin-packed into
sequences of nearly equal length by multiway differencing, a few thousand at a time. Batches of that size balance well
enough, so each task packs its own partition and no shuffle is needed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    rpad,
    substring,
    when,
    xxhash64,
)

from shelfrank.errors import SettingError
from shelfrank.llm.batches import (
    Batches,
    sizes_to_offsets,
    first_id_of_task,
    to_list_array,
    map_batches,
    sizes_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from shelfrank.llm.differencing import split_to_balance, partition_within_capacity
from shelfrank.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    TextEncoder,
    pack_token_ids,
)

SEQUENCE_TOKENS = 2048
TARGET_PADDING = 0.004

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    sequence_tokens: int = SEQUENCE_TOKENS,
    target_padding: float = TARGET_PADDING,
) -> DataFrame:
    """Tokenize and pack documents into rows of a unique ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Token ids are unpadded little-endian 32-bit integers. Each piece records its document id, its start position in the
    document, its length, the document's length including the EOS token, and its offset in the sequence. An empty text
    is encoded as just the EOS token.

    Documents are split further as needed to approach ``target_padding``, given as a fraction of the token count. With
    a value of 1 or more, documents that fit in one sequence are never split.
    """
    if sequence_tokens < 1 or target_padding < 0:
        raise SettingError(
            "a sequence needs room for one token at least, and the padding can't be negative"
        )
    # Sorting makes task retries deterministic, and sorting by hash mixes long and short documents.
    texts = documents.select(col("doc_id").cast("bigint"), "text").sortWithinPartitions(
        xxhash64("doc_id"), "text"
    )
    return map_batches(
        texts,
        lambda batches: _pack(batches, encoder, sequence_tokens, target_padding),
        _SEQUENCES_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    piece_token_ids = substring(
        "token_ids",
        (col("offset") * bytes_per_token + 1).cast("int"),
        (col("length") * bytes_per_token).cast("int"),
    )
    return sequences.select(inline("pieces"), "sequence_id", "token_ids").withColumn(
        "token_ids", piece_token_ids
    )


def pad_sequences(
    sequences: DataFrame,
    pad_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    one_length: bool = False
) -> DataFrame:
    """Right-pad ``token_ids`` to ``sequence_tokens`` tokens with ``pad_id``.

    Sequences whose length is a power of two can be batched by length, so they are left unpadded unless ``one_length``
    is set.
    """
    pad_bytes = np.array([pad_id], TOKEN_ID_DTYPE).tobytes()
    current_size = octet_length("token_ids")
    padded_size = greatest(current_size, lit(sequence_tokens * len(pad_bytes)))
    if not one_length:
        padded_size = when(bit_count("n_tokens") == 1, current_size).otherwise(
            padded_size
        )
    return sequences.withColumn(
        "token_ids", rpad("token_ids", padded_size, lit(pad_bytes))
    )


def _plan_sequences(
    doc_tokens: np.ndarray, capacity: int, target_padding: float
) -> tuple[np.ndarray, list[int]]:
    """Return each piece's document index, start and length in sequence order, and the piece count per sequence."""
    full_counts, remainders = np.divmod(doc_tokens, capacity)
    full_pieces = np.stack(
        [
            sizes_to_parent_indices(full_counts),
            concat_ranges(0, full_counts) * capacity,
            np.full(full_counts.sum(), capacity),
        ]
    )
    remainder_docs = np.flatnonzero(remainders)
    sequence_budget = math.ceil(
        (remainders.sum() + target_padding * doc_tokens.sum()) / capacity
    )
    item_indices, starts, lengths = (
        np.array(
            split_to_balance(
                remainders[remainder_docs].tolist(), capacity, sequence_budget
            ),
            int,
        )
        .reshape(-1, 3)
        .T
    )
    remainder_pieces = np.stack(
        [
            remainder_docs[item_indices],
            full_counts[remainder_docs[item_indices]] * capacity + starts,
            lengths,
        ]
    )
    bins = partition_within_capacity(lengths.tolist(), capacity)
    packed_pieces = remainder_pieces[
        :, [piece_index for bin_pieces in bins for piece_index in bin_pieces]
    ]
    return np.hstack([packed_pieces, full_pieces]), [
        *map(len, bins),
        *[1] * full_pieces.shape[1],
    ]


def _pack(
    batches: Batches, encoder: TextEncoder, capacity: int, target_padding: float
) -> Batches:
    next_id = first_id_of_task()
    for batch in rebatch_by_text_size(batches, ENCODE_BATCH_BYTES):
        token_ids, doc_tokens = encoder.encode(batch["text"])
        (doc_indices, starts, lengths), piece_counts = _plan_sequences(
            doc_tokens, capacity, target_padding
        )
        piece_offsets = sizes_to_offsets(lengths)
        sequence_piece_offsets = sizes_to_offsets(piece_counts)
        sequence_token_offsets = piece_offsets[sequence_piece_offsets]
        source_offsets = sizes_to_offsets(doc_tokens)[doc_indices] + starts
        packed_tokens = np.concatenate(
            [
                token_ids[offset : offset + length]
                for offset, length in zip(source_offsets, lengths, strict=True)
            ]
        )
        pieces = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "offset": piece_offsets[:-1]
            - np.repeat(sequence_token_offsets[:-1], piece_counts),
        }
        yield pa.record_batch(
            {
                "sequence_id": next_id + np.arange(len(piece_counts)),
                "n_tokens": np.diff(sequence_token_offsets),
                "token_ids": pack_token_ids(packed_tokens, sequence_token_offsets),
                "pieces": to_list_array(
                    pa.record_batch(pieces).to_struct_array(), sequence_piece_offsets
                ),
            }
        )
        next_id += len(piece_counts)
