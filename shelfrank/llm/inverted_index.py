"""A positional inverted index over documents, for exact phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and has one row per term, holding the
term's positions in that segment. Building it requires no shuffle, and posting lists are bounded by the segment size
regardless of term frequency. Each segment has a directory row, keyed by the empty term, with the document offsets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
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
    slice_by_size,
    rebatch_by_text_size,
)
from shelfrank.llm.words import tokenize_alphanumeric
from shelfrank.operators.joins import join_lookup, salted_join
from shelfrank.runtime import materialize, ship_package, create_local_df

SEGMENT_BYTES = 12 << 20
PHRASES_PER_BLOCK = 250_000

_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = "segment bigint, term string, frequency int, positions array<int>, doc_ids array<bigint>"
_MATCHES_SCHEMA = (
    "segment bigint, slot bigint, doc_id bigint, n_words bigint, "
    "matches array<struct<query_id: string, start: bigint, end: bigint>>"
)
_CANDIDATES_PER_BATCH = 1 << 20
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    lowercased = translate(coalesce(text, lit("")), _UPPER_CASE, _UPPER_CASE.lower())
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index backed by the materialized postings of a corpus."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index all documents, writing to a new directory at ``path`` if given, otherwise to an intermediate table."""
        texts = documents.select(col("doc_id").cast("bigint"), "text")
        postings = map_batches(
            texts,
            lambda batches: _build_postings(batches, segment_bytes),
            _POSTINGS_SCHEMA,
        )
        if path is None:
            return cls(materialize(postings))
        postings.write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index previously written to ``path``."""
        ship_package(spark)
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Search for phrases (``query_id``, ``terms``). Return every document's ``doc_id``, ``n_words`` and ``matches``.

        A phrase matches where its terms appear in order, with at most ``slop`` intervening words in total. Each
        occurrence of its rarest term yields the shortest matching span around it: the query id as a string, and the
        word offsets ``start`` (0-based) and ``end`` (exclusive). An empty phrase matches nothing.

        Each phrase is routed only to the segments that contain its rarest term. A task holds one segment's posting
        lists and at most roughly ``phrases_per_block`` phrases in memory at a time.
        """
        if slop < 0:
            raise SettingError(f"slop can't be negative: {slop}")
        distinct_phrases = phrases.select(
            col("query_id").cast("string"), "terms"
        ).distinct()
        phrases_with_id = materialize(
            distinct_phrases.withColumn("phrase", monotonically_increasing_id())
        )
        num_blocks = max(1, math.ceil(phrases_with_id.count() / phrases_per_block))
        phrase_terms = phrases_with_id.select(
            "phrase", posexplode("terms").alias("offset", "term")
        )
        query_terms = (
            phrase_terms.select("term")
            .union(
                create_local_df(
                    phrases.sparkSession, [(_DIRECTORY_TERM,)], "term string"
                )
            )
            .distinct()
        )
        query_postings = join_lookup(
            self.postings, query_terms.withColumn("wanted", lit(True)), ["term"]
        ).filter("wanted")

        term_segments = materialize(
            query_postings.select("term", "segment", "frequency").filter(
                col("term") != _DIRECTORY_TERM
            )
        )
        probes = salted_join(
            term_segments,
            phrases_with_id.join(
                _find_rarest_terms(phrase_terms, term_segments), "phrase"
            ),
            ["term"],
        )
        block = pmod(F.hash("phrase"), lit(num_blocks)).alias("block")
        probes = probes.select("segment", block, "query_id", "terms", "anchor")

        replicated_postings = query_postings.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        cogrouped = replicated_postings.groupBy("segment", "block").cogroup(
            probes.groupBy("segment", "block")
        )
        block_matches = cogrouped.applyInArrow(
            lambda postings, block_probes: _search_segment(
                postings, block_probes, slop
            ),
            _MATCHES_SCHEMA,
        )
        matches = sort_array(array_distinct(flatten(collect_list("matches")))).alias(
            "matches"
        )
        return (
            block_matches.groupBy("segment", "slot", "doc_id", "n_words")
            .agg(matches)
            .drop("segment", "slot")
        )


def _find_rarest_terms(phrase_terms: DataFrame, term_segments: DataFrame) -> DataFrame:
    """Return each phrase's ``term`` with the lowest corpus frequency, and its offset in the phrase as ``anchor``."""
    term_counts = term_segments.groupBy("term").agg(F.sum("frequency").alias("total"))
    sort_key = struct(coalesce("total", lit(0)), "offset", "term")
    rarest_terms = (
        join_lookup(phrase_terms, term_counts, ["term"])
        .groupBy("phrase")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return rarest_terms.select(
        "phrase", "rarest.term", col("rarest.offset").alias("anchor")
    )


def _build_postings(batches: Batches, segment_bytes: int) -> Batches:
    for segment, batch in enumerate(
        rebatch_by_text_size(batches, segment_bytes), first_id_of_task()
    ):
        words = tokenize_alphanumeric(batch["text"])
        positions_by_term = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        ).astype(np.int32)
        sizes = np.append(np.bincount(words.codes), len(words.bounds))
        yield pa.record_batch(
            {
                "segment": np.full(len(sizes), segment),
                "term": pa.concat_arrays(
                    [words.vocabulary, pa.array([_DIRECTORY_TERM])]
                ),
                "frequency": sizes.astype(np.int32),
                "positions": to_list_array(
                    np.append(positions_by_term, words.bounds.astype(np.int32)),
                    sizes_to_offsets(sizes),
                ),
                "doc_ids": to_list_array(
                    batch["doc_id"], np.append(np.zeros(len(sizes), int), len(batch))
                ),
            }
        )


class _PostingLists:
    """Posting lists packed into one sorted array of (list id, position), so a single binary search covers them all."""

    def __init__(self, positions: pa.ListArray) -> None:
        self.sizes = pc.list_value_length(positions).to_numpy()
        self.bounds = sizes_to_offsets(self.sizes)
        self.positions = positions.flatten().to_numpy().astype(np.int64)
        self._keys = np.concatenate(
            [
                [-1 << 32],
                (sizes_to_parent_indices(self.sizes) << 32) + self.positions,
                [len(self.sizes) << 32],
            ]
        )

    def first_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first entry at or after a position, or a value far past the segment if there is none."""
        return self._keys[np.searchsorted(self._keys, (list_ids << 32) + positions)] - (
            list_ids << 32
        )

    def last_before(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's last entry before a position, or a value far before the segment if there is none."""
        return self._keys[
            np.searchsorted(self._keys, (list_ids << 32) + positions) - 1
        ] - (list_ids << 32)


def _search_segment(postings: pa.Table, probes: pa.Table, slop: int) -> pa.Table:
    directory_row = pc.index(postings["term"], _DIRECTORY_TERM).as_py()
    doc_offsets = (
        postings["positions"][directory_row].values.to_numpy().astype(np.int64)
    )
    posting_lists = _PostingLists(postings["positions"].combine_chunks())

    terms = probes["terms"].combine_chunks()
    phrase_lengths = pc.list_value_length(terms).to_numpy()
    list_ids = (
        pc.index_in(terms.flatten(), postings["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    phrase_offsets = sizes_to_offsets(phrase_lengths)
    anchors = probes["anchor"].to_numpy()
    spans = [np.empty((3, 0), np.int64)]
    for length in np.unique(phrase_lengths):
        probe_rows = np.flatnonzero(phrase_lengths == length)
        phrases = list_ids[phrase_offsets[probe_rows, None] + np.arange(length)]
        has_all_terms = (phrases >= 0).all(axis=1)
        probe_rows = probe_rows[has_all_terms]
        phrases = phrases[has_all_terms]
        for batch in slice_by_size(
            posting_lists.sizes[
                list_ids[phrase_offsets[probe_rows] + anchors[probe_rows]]
            ],
            _CANDIDATES_PER_BATCH,
        ):
            phrase_idx, start, end = _intersect_postings(
                posting_lists, phrases[batch], anchors[probe_rows[batch]], slop
            )
            spans.append(np.stack([probe_rows[batch][phrase_idx], start, end]))

    probe_idx, start, end = np.concatenate(spans, axis=1)
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    valid_idx = np.flatnonzero(end <= doc_offsets[slot + 1])
    valid_idx = valid_idx[np.argsort(slot[valid_idx])]
    doc_start = doc_offsets[slot[valid_idx]]
    matches = pa.StructArray.from_arrays(
        [
            probes["query_id"].combine_chunks().take(probe_idx[valid_idx]),
            start[valid_idx] - doc_start,
            end[valid_idx] - doc_start,
        ],
        ["query_id", "start", "end"],
    )
    slots = np.arange(len(doc_offsets) - 1)
    return pa.table(
        {
            "segment": pa.repeat(postings["segment"][0], len(slots)),
            "slot": slots,
            "doc_id": postings["doc_ids"][directory_row].values,
            "n_words": np.diff(doc_offsets),
            "matches": to_list_array(
                matches,
                sizes_to_offsets(np.bincount(slot[valid_idx], minlength=len(slots))),
            ),
        }
    )


def _intersect_postings(
    posting_lists: _PostingLists, phrases: np.ndarray, anchors: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's phrase index, start and end. ``phrases`` has one equal-length row of list ids per phrase."""
    num_phrases, length = phrases.shape
    anchor_lists = phrases[np.arange(num_phrases), anchors]
    phrase_idx = sizes_to_parent_indices(posting_lists.sizes[anchor_lists])
    anchor_pos = posting_lists.positions[
        concat_ranges(
            posting_lists.bounds[anchor_lists], posting_lists.sizes[anchor_lists]
        )
    ]

    # Intersect the shortest lists first, since they prune the most candidates.
    for offsets in np.argsort(posting_lists.sizes[phrases], axis=1).T:
        expected_pos = anchor_pos + (offsets - anchors)[phrase_idx]
        is_near = (
            posting_lists.first_from(
                phrases[phrase_idx, offsets[phrase_idx]], expected_pos - slop
            )
            <= expected_pos + slop
        )
        phrase_idx = phrase_idx[is_near]
        anchor_pos = anchor_pos[is_near]
    if slop == 0:
        return (
            phrase_idx,
            anchor_pos - anchors[phrase_idx],
            anchor_pos - anchors[phrase_idx] + length,
        )

    # All terms are within range. Check their order by expanding from the anchor to each term's nearest occurrence.
    start, end = anchor_pos, anchor_pos + 1
    for step in range(1, length):
        has_left = anchors[phrase_idx] >= step
        has_right = anchors[phrase_idx] + step < length
        start[has_left] = posting_lists.last_before(
            phrases[phrase_idx[has_left], anchors[phrase_idx[has_left]] - step],
            start[has_left],
        )
        end[has_right] = (
            posting_lists.first_from(
                phrases[phrase_idx[has_right], anchors[phrase_idx[has_right]] + step],
                end[has_right],
            )
            + 1
        )
        within_slop = end - start <= length + slop
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return phrase_idx, start, end
