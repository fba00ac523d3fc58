"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

If two fingerprints are within Hamming distance ``d``, some value lies within ``ceil(d / 2)`` bits of both. Each distinct
fingerprint therefore generates all its variants within that radius. Equal variants are grouped, and edges are created
between their source fingerprints.

At distance 4 there are 2,081 variants per fingerprint, so they are shuffled in a compact form. A variant's bucket is
its XOR fold into a few bits. Folding is linear, so many bit flips map to the same bucket, and a single (bucket,
fingerprint) row represents all those variants; the receiving task expands them. Every bit affects the bucket, so a large
group of near duplicates spreads over many buckets, which limits skew. Exact duplicates already share one fingerprint.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfrank.errors import SettingError
from shelfrank.llm.batches import (
    Batches,
    compute_text_column,
    map_batches,
    concat_ranges,
    find_run_starts,
    slice_by_size,
    unique_column_name,
)
from shelfrank.llm.components import reduce_to_star_edges, find_component_roots
from shelfrank.operators.joins import salted_join
from shelfrank.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_SUPPORTED_DISTANCE = 6
_MIN_BUCKET_BITS = 12
_VARIANTS_PER_BATCH = 1 << 17
_EMITTED_PER_TASK = 1 << 22
_SHINGLES_PER_BATCH = (1 << 16) - 1
_MAX_BUFFERED_EDGES = 1 << 19


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each document.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest id in
    the connected component; it is null only if every document in the component has a null id.
    """
    fingerprints = materialize(
        documents.select("doc_id", _compute_fingerprints(documents, shingle_words))
    )
    return with_group_minimum(
        fingerprints, "doc_id", "component_id", max_distance
    ).select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Null ids sort last."""
    rank_col = unique_column_name(documents, "rank")
    sort_key = struct(
        isnull("doc_id").alias("last"), "doc_id", xxhash64("text").alias("digest")
    )
    ranked = documents.withColumn(rank_col, sort_key)
    fingerprints = materialize(
        ranked.select(rank_col, _compute_fingerprints(documents, shingle_words))
    )
    grouped = with_group_minimum(fingerprints, rank_col, "first", max_distance)
    retained_keys = materialize(
        grouped.filter(col(rank_col) == col("first")).select(rank_col).distinct()
    )
    # With identical join key types, dropDuplicates reuses the join's partitioning and avoids another shuffle.
    ranked = ranked.withColumn(
        rank_col, col(rank_col).cast(retained_keys.schema[rank_col].dataType)
    )
    return (
        ranked.join(retained_keys.hint("merge"), rank_col)
        .dropDuplicates([rank_col])
        .drop(rank_col)
    )


def with_group_minimum(
    fingerprints: DataFrame,
    value_col: str,
    output_col: str,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` in the connected component of each row's ``fingerprint``."""
    fingerprint_mins = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value_col).alias(output_col))
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprint_mins, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprint_mins.join(roots.hint("merge"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_mins = materialize(
        with_roots.groupBy("root").agg(F.min(output_col).alias(output_col))
    )
    return salted_join(
        fingerprints,
        salted_join(with_roots.drop(output_col), component_mins, ["root"]).drop("root"),
        ["fingerprint"],
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise SettingError(
            f"ball hashing serves distances from 0 to {_MAX_SUPPORTED_DISTANCE}, not {max_distance}"
        )
    radius = math.ceil(max_distance / 2)
    fingerprint_count = fingerprints.count()
    variant_count = fingerprint_count * sum(
        math.comb(_FINGERPRINT_BITS, flip_count) for flip_count in range(radius + 1)
    )
    bucket_bits = max(
        _MIN_BUCKET_BITS, (variant_count // _VARIANTS_PER_BATCH).bit_length()
    )
    bucket_deltas = np.unique(_hamming_ball(radius, bucket_bits)[1]).astype(np.int64)

    base_bucket = lit(0)
    for shift in range(0, _FINGERPRINT_BITS, bucket_bits):
        base_bucket = base_bucket.bitwiseXOR(shiftrightunsigned("fingerprint", shift))
    # Size partitions by output rows, since the explode multiplies the input about a hundredfold.
    partitioned = fingerprints.select("fingerprint").repartition(
        1 + fingerprint_count * len(bucket_deltas) // _EMITTED_PER_TASK, "fingerprint"
    )
    partitioned = partitioned.withColumn(
        "home", base_bucket.bitwiseAND((1 << bucket_bits) - 1)
    )
    exploded = partitioned.withColumn("step", explode(lit(bucket_deltas))).selectExpr(
        "home ^ step AS bucket", "fingerprint"
    )
    shuffled = exploded.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        shuffled,
        lambda batches: _generate_edges(batches, max_distance, bucket_bits),
        "node bigint, other bigint",
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise SettingError(f"a shingle needs one word at least, not {shingle_words}")

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return compute_text_column(documents, compute, "bigint").alias("fingerprint")


def _xor_fold(values: np.ndarray, bucket_bits: int) -> np.ndarray:
    shifted = [values >> shift for shift in range(0, _FINGERPRINT_BITS, bucket_bits)]
    return np.bitwise_xor.reduce(shifted) & ((1 << bucket_bits) - 1)


@lru_cache(maxsize=4)
def _hamming_ball(radius: int, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with at most ``radius`` bits set and their XOR folds, sorted by fold."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    masks = masks[np.argsort(_xor_fold(masks, bucket_bits))]
    return masks, _xor_fold(masks, bucket_bits)


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted rows so that no bucket is split. Each array has a row of buckets and a row of fingerprints."""
    remainder = np.empty((2, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                np.stack([column.to_numpy() for column in batch.columns]).view(
                    np.uint64
                ),
            ]
        )
        complete, remainder = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield remainder


def _generate_variants(
    batches: Batches, radius: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield variants and their source fingerprints, a few complete buckets at a time."""
    masks, folds = _hamming_ball(radius, bucket_bits)
    run_starts = find_run_starts(folds)
    bucket_deltas = folds[run_starts]
    mask_counts = np.diff(run_starts, append=len(folds))
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        delta_indices = np.searchsorted(
            bucket_deltas, buckets ^ _xor_fold(fingerprints, bucket_bits)
        )
        offsets = np.append(find_run_starts(buckets), len(buckets))
        for bucket_slice in slice_by_size(
            np.add.reduceat(mask_counts[delta_indices], offsets[:-1]),
            _VARIANTS_PER_BATCH,
        ):
            rows = slice(offsets[bucket_slice.start], offsets[bucket_slice.stop])
            sources = np.repeat(fingerprints[rows], mask_counts[delta_indices[rows]])
            yield sources ^ masks[
                concat_ranges(
                    run_starts[delta_indices[rows]], mask_counts[delta_indices[rows]]
                )
            ], sources


def _link_collisions(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link fingerprints that share a variant to the one closest to that variant, if within ``max_distance`` of it.

    These star edges preserve connectivity. For an even distance, all fingerprints sharing a variant are within
    ``max_distance`` of each other. For an odd distance, a matching pair shares a variant that is less than the radius
    from one of the two, and any fingerprint that close to the variant is within ``max_distance`` of all the others.
    """
    order = np.argsort(variants)
    sorted_variants = variants[order]
    equals_next = np.append(sorted_variants[1:] == sorted_variants[:-1], False)
    collision_indices = order[equals_next | np.roll(equals_next, 1)]
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    sources = sources[
        np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    ]
    run_starts = find_run_starts(variants)
    centres = np.repeat(sources[run_starts], np.diff(run_starts, append=len(sources)))
    is_near = (np.bitwise_count(sources ^ centres) <= max_distance) & (
        sources != centres
    )
    return np.stack([sources[is_near], centres[is_near]]).view(np.int64)


def _generate_edges(batches: Batches, max_distance: int, bucket_bits: int) -> Batches:
    edge_buffer, edge_count = [], 0
    for variants, sources in _generate_variants(
        batches, math.ceil(max_distance / 2), bucket_bits
    ):
        edge_buffer.append(_link_collisions(variants, sources, max_distance))
        edge_count += edge_buffer[-1].shape[1]
        if edge_count >= _MAX_BUFFERED_EDGES:
            yield pa.record_batch(
                list(reduce_to_star_edges(np.hstack(edge_buffer))), ["node", "other"]
            )
            edge_buffer, edge_count = [], 0
    if edge_count:
        yield pa.record_batch(
            list(reduce_to_star_edges(np.hstack(edge_buffer))), ["node", "other"]
        )
