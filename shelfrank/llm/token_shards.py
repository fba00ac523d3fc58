"""Store a corpus as a single stream of token ids, in ascending ``doc_id`` order, in Re-Pair compressed shards.

A store consists of two Parquet folders, which Spark's commit protocol keeps consistent across task retries. ``shards``
has one row per shard, with its document ids and lengths and its serialized :class:`Grammar`. ``parts`` has one row per
write task, with its starting token offset. ``parts`` is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelfrank.llm.batches import (
    Batches,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    slice_by_size,
    rebatch_by_text_size,
)
from shelfrank.llm.grammar import Grammar
from shelfrank.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    TextEncoder,
    pack_token_ids,
)
from shelfrank.runtime import create_local_df

SHARD_TOKENS = 1 << 20

_SHARDS_SCHEMA = "part bigint, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, grammar binary"
_PARTS_SCHEMA = "part bigint, part_start bigint"

# Rows are large, so check the writer's buffer size after every row and keep row groups small for readers.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


@dataclass(frozen=True)
class TokenStore:
    """Compressed token shards, each with its ``start`` offset in the full token stream."""

    shards: DataFrame

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: TextEncoder,
        folder: str,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize the documents and write them to a new ``folder`` in shards of up to ``shard_tokens`` tokens.

        Documents are never split; one that exceeds the limit gets its own shard. Null ids sort first, and rows with
        the same id are ordered by the XXH64 hash of their text.
        """
        spark = documents.sparkSession
        texts = documents.select(
            col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
        )
        # Extra range keys let the rows of a skewed id, even identical ones, be split across partitions.
        tiebreakers = {"digest": xxhash64("text"), "origin": spark_partition_id()}
        partitioned = texts.withColumns(tiebreakers).repartitionByRange(
            "doc_id", *tiebreakers
        )
        ordered = partitioned.sortWithinPartitions("doc_id", "digest", "text").drop(
            *tiebreakers
        )
        shards = map_batches(
            ordered,
            lambda batches: _compress_shards(batches, encoder, shard_tokens),
            _SHARDS_SCHEMA,
        )
        shards.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/shards")

        written_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        part_sizes = dict(
            sorted(written_shards.groupBy("part").agg(F.sum("n_tokens")).collect())
        )
        part_starts = zip(
            part_sizes, accumulate(part_sizes.values(), initial=0), strict=False
        )
        create_local_df(spark, part_starts, _PARTS_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/parts"
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a store created by :meth:`write`."""
        parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts"))
        shards = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{folder}/shards")
            .join(parts, "part")
        )
        return cls(
            shards.withColumn("start", col("part_start") + col("start")).drop(
                "part", "part_start"
            )
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (packed little-endian uint32) per document."""
        return map_batches(
            self.shards,
            _decode,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Decode only the tokens in ``[start, stop)``, returning ``start`` and ``token_ids`` per overlapping shard."""

        def decode(batches: Batches) -> Batches:
            for shard in _iter_rows(batches):
                span_start = max(start, shard["start"])
                ids = Grammar.from_bytes(shard["grammar"]).decode(
                    span_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {
                        "start": [span_start],
                        "token_ids": [ids.astype(TOKEN_ID_DTYPE).tobytes()],
                    }
                )

        overlapping = self.shards.filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        return map_batches(
            overlapping.select("start", "grammar"),
            decode,
            "start bigint, token_ids binary",
        )


def _compress_shards(
    batches: Batches, encoder: TextEncoder, shard_tokens: int
) -> Batches:
    start = 0
    for batch in rebatch_by_text_size(batches, ENCODE_BATCH_BYTES):
        ids, sizes = encoder.encode(batch["text"])
        offsets = sizes_to_offsets(sizes)
        for rows in slice_by_size(sizes, shard_tokens):
            shard_ids = ids[offsets[rows.start] : offsets[rows.stop]]
            list_offsets = [0, rows.stop - rows.start]
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(shard_ids)],
                    "doc_ids": to_list_array(batch["doc_id"][rows], list_offsets),
                    "doc_tokens": to_list_array(sizes[rows], list_offsets),
                    "grammar": [Grammar.compress(shard_ids).to_bytes()],
                }
            )
            start += len(shard_ids)


def _decode(batches: Batches) -> Batches:
    for shard in _iter_rows(batches):
        offsets = sizes_to_offsets(shard["doc_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pack_token_ids(
                    Grammar.from_bytes(shard["grammar"]).decode(), offsets
                ),
            }
        )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
