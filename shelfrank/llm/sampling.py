"""Deterministic sampling of training rows by id hash, independent of partitioning and row order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from shelfrank.errors import SettingError

_HASH_BUCKETS = 1 << 62


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the lowest ``doc_id`` hashes, preserving the input partitioning."""
    if limit < 1:
        raise SettingError(f"a sample needs room for one row at least, not {limit}")
    row_count = df.count()
    if row_count <= limit:
        return df
    hash_bucket = pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS))
    # Sort only the hashes below an overestimate of the cutoff, so the sort size doesn't grow with the table.
    estimated_cutoff = min(
        _HASH_BUCKETS, _HASH_BUCKETS * (limit + 8 * math.isqrt(limit) + 64) // row_count
    )
    lowest_hashes = (
        df.select(hash_bucket.alias("lot"))
        .filter(col("lot") < estimated_cutoff)
        .orderBy("lot")
        .limit(limit + 1)
    )
    num_candidates, max_hash = lowest_hashes.agg(count("*"), F.max("lot")).first()
    return df.filter(
        hash_bucket < (max_hash if num_candidates > limit else estimated_cutoff)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``limit`` documents. Labels other than 0 and 1 are ignored.

    Rows are deduplicated by text and label so that heavily duplicated documents are not overweighted.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("double").isin(0, 1)
    )
    sampled_labels = bounded_sample(
        valid_labels.select("doc_id", col(label_col).cast("int").alias("label")), limit
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
