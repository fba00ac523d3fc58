"""Line-level deduplication across documents, using an index that supports incremental inserts and deletes.

A line's key is its 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. Blank lines have no key. Tables
store the exact document frequency of each key, and sharded cuckoo filters store the common keys. Lines are checked
against the filters first, so only a small set of candidates is looked up in the exact counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfrank.errors import SettingError
from shelfrank.llm.batches import (
    byte_lengths,
    compute_text_column,
    to_list_array,
    find_run_starts,
    unique_column_name,
)
from shelfrank.llm.cuckoo import CuckooFilter
from shelfrank.operators.joins import join_lookup, salted_join
from shelfrank.runtime import materialize, ship_package, create_local_df

MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20

# The two 64-bit halves of the hash: "high" selects the shard, and "low" the position in that shard's filter.
_KEY_COLUMNS = ["high", "low"]
_LINES_TYPE = "array<struct<line_no: int, high: bigint, low: bigint>>"
_TABLE_SCHEMAS = {
    "references": "doc_id bigint, high bigint, low bigint",
    "count_changes": "high bigint, low bigint, documents bigint",
    "filters": "shard bigint, members bigint, tags binary",
}
_SETTINGS_SCHEMA = "min_documents int, shards int, keys_per_shard int"


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in each document. Updates return a new index and only append count deltas.

    ``references`` has one row per document and key, and ``count_changes`` sums to each key's document frequency.
    ``filters`` contains the keys found in at least ``min_documents`` documents. Rows with the same id are treated as
    one document, as are all rows with a null id.
    """

    references: DataFrame
    count_changes: DataFrame
    filters: DataFrame
    min_documents: int
    shards: int
    keys_per_shard: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = MIN_DOCUMENTS,
        shards: int = 32,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> "LineIndex":
        """Create an empty index. The shard count doubles whenever the average shard exceeds ``keys_per_shard`` keys."""
        if min(min_documents, shards, keys_per_shard) < 1:
            raise SettingError(
                "min_documents, shards and keys_per_shard must be positive"
            )
        ship_package(spark)
        tables = (
            create_local_df(spark, [], schema) for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, min_documents, shards, keys_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        ship_package(spark)
        tables = (
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, *spark.read.parquet(f"{folder}/settings").first())

    def save(self, folder: str) -> None:
        """Write the index to a new folder, compacting the deltas into one count per key."""
        for name, table in zip(
            _TABLE_SCHEMAS, (self.references, self.counts(), self.filters), strict=True
        ):
            table.write.parquet(f"{folder}/{name}")
        settings = [(self.min_documents, self.shards, self.keys_per_shard)]
        create_local_df(
            self.filters.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.parquet(f"{folder}/settings")

    def counts(self) -> DataFrame:
        """Return the exact ``documents`` count per key, omitting keys whose count is zero."""
        return _sum_count_changes(self.count_changes).filter("documents > 0")

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Return a new index that includes the lines of ``documents``. Inserts are idempotent."""
        lines = documents.select(
            col("doc_id").cast("bigint"),
            inline(compute_text_column(documents, _hash_lines, _LINES_TYPE)),
        )
        incoming_refs = lines.drop("line_no").distinct()
        existing_refs = self.references
        join_condition = [
            incoming_refs[name].eqNullSafe(existing_refs[name])
            for name in incoming_refs.columns
        ]
        new_refs = materialize(
            incoming_refs.join(existing_refs, join_condition, "left_anti")
        )
        return replace(self, references=existing_refs.unionByName(new_refs))._counting(
            new_refs, 1
        )

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Return a new index without the given documents, matched by ``doc_id``."""
        deleted_ids = materialize(documents.select(col("doc_id").alias("deleted")))
        is_deleted = col("doc_id").eqNullSafe(col("deleted"))
        remaining_refs, deleted_refs = (
            self.references.join(deleted_ids, is_deleted, how)
            for how in ("left_anti", "left_semi")
        )
        return replace(self, references=remaining_refs)._counting(deleted_refs, -1)

    def drop_common_lines(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove the index's common lines from ``documents``, adding ``n_lines`` (before removal) and ``n_dropped``.

        Texts are split and rejoined on line feeds. A null text counts as one empty line and stays null. A text whose
        lines are all removed becomes an empty string.
        """
        version_col, dropped_col, lines_col = (
            unique_column_name(documents, name)
            for name in ("version", "dropped", "lines")
        )
        versioned = documents.withColumn(
            version_col, struct("doc_id", xxhash64("text").alias("digest"))
        )
        candidates = materialize(
            self._passing_lines(
                versioned.select(version_col, "text"), max_broadcast_bytes
            )
        )
        # Look up the exact count once per distinct key, and join only the few false positives back to the lines.
        false_positives = (
            candidates.select(*_KEY_COLUMNS)
            .distinct()
            .join(self._common(self._changes_of(candidates)), _KEY_COLUMNS, "left_anti")
        )
        confirmed = join_lookup(
            candidates, false_positives.withColumn("mistaken", lit(True)), _KEY_COLUMNS
        ).filter("mistaken IS NULL")
        lines_to_drop = materialize(
            confirmed.groupBy(version_col).agg(
                collect_set("line_no").alias(dropped_col)
            )
        )

        split_df = versioned.join(lines_to_drop, version_col, "left").withColumn(
            lines_col, split(coalesce("text", lit("")), "\n")
        )
        retained_line_nos = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        cleaned_text = array_join(
            transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
        )
        output_columns = {
            "text": when(col(dropped_col).isNull(), col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": size(lines_col).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
        }
        return split_df.withColumns(output_columns).drop(
            version_col, dropped_col, lines_col
        )

    def _passing_lines(self, texts: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return the lines that match the filters. Broadcast small filters; otherwise shuffle distinct keys by shard."""
        version_col = texts.columns[0]
        if (
            self.filters.agg(F.sum(octet_length("tags"))).first()[0] or 0
        ) <= max_broadcast_bytes:
            filters_by_shard = {
                row.shard: CuckooFilter.from_bytes(row.tags)
                for row in self.filters.collect()
            }
            filters, shards = (
                texts.sparkSession.sparkContext.broadcast(filters_by_shard),
                self.shards,
            )
            candidates = compute_text_column(
                texts,
                lambda batch: _filter_candidate_lines(
                    _hash_lines(batch), filters.value, shards
                ),
                _LINES_TYPE,
            )
            return texts.select(version_col, inline(candidates))

        lines = materialize(
            texts.select(
                version_col,
                inline(compute_text_column(texts, _hash_lines, _LINES_TYPE)),
            )
        )
        num_replicas = 1 + lines.count() // (self.shards * self.keys_per_shard)
        keys = (
            lines.select(*_KEY_COLUMNS)
            .distinct()
            .select(
                *_KEY_COLUMNS,
                self._shard(),
                pmod("low", lit(num_replicas)).alias("copy"),
            )
        )
        filters = self.filters.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1).cast("bigint")))
        )
        cogrouped = keys.groupBy("shard", "copy").cogroup(
            filters.groupBy("shard", "copy")
        )
        return salted_join(
            lines,
            cogrouped.applyInArrow(_probe_shard, "high bigint, low bigint"),
            _KEY_COLUMNS,
            "left_semi",
        )

    def _counting(self, references: DataFrame, sign: int) -> "LineIndex":
        """Increment or decrement the counts for ``references``, and update filters for keys that cross the threshold."""
        deltas = materialize(
            references.groupBy(*_KEY_COLUMNS).agg(
                (sign * count("*")).alias("documents")
            )
        )
        previous_counts = _sum_count_changes(
            self._changes_of(deltas)
        ).withColumnRenamed("documents", "before")
        count_before = coalesce("before", lit(0))
        crosses_threshold = (count_before >= self.min_documents) != (
            count_before + col("documents") >= self.min_documents
        )
        changed_keys = materialize(
            deltas.join(previous_counts, _KEY_COLUMNS, "left")
            .filter(crosses_threshold)
            .select(*_KEY_COLUMNS)
        )
        updated = replace(self, count_changes=self.count_changes.unionByName(deltas))

        num_common_keys = (
            self.filters.agg(F.sum("members")).first()[0] or 0
        ) + sign * changed_keys.count()
        while num_common_keys > updated.shards * self.keys_per_shard:
            updated = replace(updated, shards=2 * updated.shards)
        if updated.shards > self.shards:
            return replace(
                updated, filters=updated._built_filters(updated.count_changes)
            )
        return replace(updated, filters=updated._edited_filters(changed_keys, sign))

    def _edited_filters(self, changed_keys: DataFrame, sign: int) -> DataFrame:
        """Insert or delete keys in their shards, rebuilding any shard that overflows from the exact counts."""
        cogrouped = (
            changed_keys.select("low", self._shard())
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        updated = materialize(
            cogrouped.applyInArrow(
                lambda keys, stored: _update_shard(keys, stored, sign),
                _TABLE_SCHEMAS["filters"],
            )
        )
        overflowed = updated.filter("tags IS NULL")
        if overflowed.isEmpty():
            return updated
        overflowed_deltas = self.count_changes.select("*", self._shard()).join(
            overflowed, "shard", "left_semi"
        )
        return updated.filter("tags IS NOT NULL").unionByName(
            self._built_filters(overflowed_deltas)
        )

    def _built_filters(self, count_changes: DataFrame) -> DataFrame:
        keys = self._common(count_changes).select("low", self._shard())
        return materialize(
            keys.groupBy("shard").applyInArrow(_build_shard, _TABLE_SCHEMAS["filters"])
        )

    def _changes_of(self, keys: DataFrame) -> DataFrame:
        return self.count_changes.join(
            keys.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_semi"
        )

    def _common(self, count_changes: DataFrame) -> DataFrame:
        return (
            _sum_count_changes(count_changes)
            .filter(col("documents") >= self.min_documents)
            .select(*_KEY_COLUMNS)
        )

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards)).alias("shard")


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least ``min_documents`` documents."""
    return (
        LineIndex.empty(documents.sparkSession, min_documents)
        .insert(documents)
        .drop_common_lines(documents)
    )


def _sum_count_changes(count_changes: DataFrame) -> DataFrame:
    return count_changes.groupBy(*_KEY_COLUMNS).agg(
        F.sum("documents").alias("documents")
    )


def _hash_lines(texts: pa.Array) -> pa.ListArray:
    """Return the line number and key of every non-blank line in each text."""
    line_lists = pc.split_pattern(pc.ascii_lower(texts), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    offsets = line_lists.offsets.to_numpy()
    non_blank = np.flatnonzero(byte_lengths(lines))
    digests = b"".join(
        map(
            xxh3_128_digest,
            lines.cast(pa.binary()).to_numpy(zero_copy_only=False)[non_blank],
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    line_no = (
        non_blank - offsets[np.searchsorted(offsets, non_blank, "right") - 1]
    ).astype(np.int32)
    return to_list_array(
        pa.StructArray.from_arrays([line_no, high, low], ["line_no", *_KEY_COLUMNS]),
        np.searchsorted(non_blank, offsets),
    )


def _filter_candidate_lines(
    hashed_lines: pa.ListArray, filters: Mapping[int, CuckooFilter], shards: int
) -> pa.ListArray:
    lines = hashed_lines.flatten()
    shard_ids = lines.field("high").to_numpy() % shards
    hashes = _to_unsigned_hashes(lines.field("low"))
    sort_order = np.argsort(shard_ids)
    is_candidate = np.zeros(len(lines), bool)
    for line_indices in np.split(sort_order, find_run_starts(shard_ids[sort_order]))[
        1:
    ]:
        if (shard_filter := filters.get(shard_ids[line_indices[0]])) is not None:
            is_candidate[line_indices] = shard_filter.contains(hashes[line_indices])
    return to_list_array(
        lines.filter(is_candidate),
        np.searchsorted(np.flatnonzero(is_candidate), hashed_lines.offsets.to_numpy()),
    )


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return keys.select(_KEY_COLUMNS).slice(0, 0)
    return keys.select(_KEY_COLUMNS).filter(
        CuckooFilter.from_bytes(stored["tags"][0].as_py()).contains(
            _to_unsigned_hashes(keys["low"])
        )
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    return _shard_row(
        keys["shard"][0].as_py(),
        len(keys),
        CuckooFilter.holding(np.sort(_to_unsigned_hashes(keys["low"]))),
    )


def _update_shard(keys: pa.Table, stored: pa.Table, sign: int) -> pa.Table:
    if not len(stored):
        return _build_shard(keys)
    (stored_row,) = stored.to_pylist()
    shard_filter = CuckooFilter.from_bytes(stored_row["tags"])
    hashes = np.sort(_to_unsigned_hashes(keys["low"]))
    if sign < 0:
        shard_filter.delete(hashes)
    elif stored_row["members"] + len(
        keys
    ) > shard_filter.buckets.size or not shard_filter.insert(hashes):
        shard_filter = None
    return _shard_row(
        stored_row["shard"], stored_row["members"] + sign * len(keys), shard_filter
    )


def _shard_row(
    shard: int, num_keys: int, shard_filter: CuckooFilter | None
) -> pa.Table:
    filter_bytes = pa.array([shard_filter and shard_filter.to_bytes()], pa.binary())
    return pa.table({"shard": [shard], "members": [num_keys], "tags": filter_bytes})


def _to_unsigned_hashes(low: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return low.to_numpy().view(np.uint64)
